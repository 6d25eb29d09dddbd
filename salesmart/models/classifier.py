"""Logistic regression shared by the loss and churn models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from salesmart.sources.scratch import materialize, temporary_tables

_NUM_HASHED_FEATURES = 4096


@temporary_tables()
def with_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Fit on ``train_df`` and add the probability that ``label_col`` is true to ``scoring_df``.

    String features are hashed, so null and unseen values need no vocabulary. If either class is
    missing from the training data, no model is fitted and every row gets the smoothed base rate.
    """
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    labelled = materialize(
        train_df.select(*feature_cols, col(label_col).cast("double").alias("label"))
    )
    num_rows, num_positives = labelled.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if num_positives in (0, num_rows):
        return scoring_df.withColumn(
            output_col, lit((num_positives + 1) / (num_rows + 2))
        )
    model = LogisticRegression(regParam=1e-4, maxIter=50, tol=1e-4).fit(
        hasher.transform(labelled)
    )
    scored = model.transform(hasher.transform(scoring_df))
    return scored.select(
        *scoring_df.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )

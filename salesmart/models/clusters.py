"""Customer clustering by purchase behaviour, independent of the declared segments."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expm1, greatest, lit, log1p

from salesmart.analytics.customers import customer_behaviour

BEHAVIOUR_FEATURES = ("recency_days", "orders", "revenue")


def _log_scale(col_name: str) -> Column:
    """Log-transform a column so that outliers such as a walk-in account do not dominate scaling."""
    return log1p(greatest(col(col_name).cast("double"), lit(0.0)))


def cluster_customers(
    lines: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each customer to a k-means ``cluster`` by standardized recency, orders and revenue.

    If every feature is constant, a case Spark's k-means rejects, all customers go in one cluster.
    """
    customers = customer_behaviour(lines)
    log_features = {f"log_{name}": _log_scale(name) for name in BEHAVIOUR_FEATURES}
    features_df = customers.withColumns(log_features)
    if not any(
        features_df.agg(*(F.min(name) < F.max(name) for name in log_features)).first()
    ):
        return customers.withColumn("cluster", lit(0))
    stages = [
        VectorAssembler(inputCols=list(log_features), outputCol="point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=0.005, predictionCol="cluster"
        ),
    ]
    assignments = Pipeline(stages=stages).fit(features_df).transform(features_df)
    return assignments.select(*customers.columns, "cluster")


def cluster_centres(assignments: DataFrame) -> DataFrame:
    """Return each cluster's size and its centroid in the original units (days, orders, revenue)."""
    centroid = (
        F.round(expm1(avg(_log_scale(name))), 1).alias(name)
        for name in BEHAVIOUR_FEATURES
    )
    summary = assignments.groupBy("cluster").agg(
        count("*").alias("customers"), *centroid
    )
    return summary.orderBy("cluster")

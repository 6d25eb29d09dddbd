"""Customer churn prediction."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    median,
    when,
)

from salesmart.models.classifier import with_probability
from salesmart.sources.scratch import materialize

_MONTHS_PER_YEAR = 12


def churn_scores(lines: DataFrame, cutoff: date, months: int = 6) -> DataFrame:
    """Predict the churn probability of each customer known at ``cutoff``.

    Churn means placing no order in the next ``months``. The model trains on customer snapshots
    from ``months``, one year and two years before the cutoff, whose labels are already known. Each
    period has its own baseline churn rate, so customers are scored against every period and the
    median is used. This captures seasonality while staying robust to one-off events. ``churned``
    is the observed outcome for the prediction period and is not used in training.
    """
    if not 0 < months <= _MONTHS_PER_YEAR:
        raise ValueError("the period must be 1 to 12 months")
    order_date = col("order_date")
    as_of = col("as_of")
    months_back = col("months_back")
    days_ago = when(order_date < as_of, datediff(as_of, order_date))

    def log_order_days(lookback_days: int) -> Column:
        return log1p(count_if(days_ago <= lookback_days))

    features = {
        "recency": log1p(F.min(days_ago)),
        "recency_years": F.min(days_ago) / 365,
        "tenure": log1p(F.max(days_ago)),
        "days_ever": log1p(count(days_ago)),
        "days_in_year": log_order_days(365),
        "days_in_half_year": log_order_days(182),
        "period": months_back.cast("string"),
    }
    in_label_window = (order_date >= as_of) & (order_date < add_months(as_of, months))
    periods = sorted({months, _MONTHS_PER_YEAR, 2 * _MONTHS_PER_YEAR})
    order_days = lines.select("customer_id", order_date).dropna().distinct()
    snapshots = materialize(
        order_days.withColumn("months_back", explode(lit([0, *periods])))
        .withColumn("as_of", add_months(lit(cutoff), -months_back))
        .groupBy("customer_id", months_back)
        .agg(
            F.min(days_ago).alias("recency_days"),
            (~bool_or(in_label_window)).alias("churned"),
            *(feature.alias(name) for name, feature in features.items()),
        )
        .dropna(subset=["recency_days"])
    )
    train_df = snapshots.filter(months_back > 0)
    current_df = snapshots.filter(months_back == 0)
    scoring_df = current_df.withColumn("period", explode(lit([*map(str, periods)])))
    scored = with_probability(
        train_df, scoring_df, list(features), "churned", "churn_probability"
    )
    return (
        scored.groupBy("customer_id", "recency_days", "churned")
        .agg(median("churn_probability").alias("churn_probability"))
        .select("customer_id", "recency_days", "churn_probability", "churned")
    )

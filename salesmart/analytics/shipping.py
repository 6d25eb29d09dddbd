"""Shipping delay statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, when


def shipping_delays(lines: DataFrame) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum days to ship, by ship mode and region.

    Lines missing either date, or shipped before the order date, are counted as invalid. Lines are
    pre-aggregated into a histogram, so each window partition has at most one row per delay value.
    """
    group_cols = ["ship_mode", "region"]
    delay = datediff("ship_date", "order_date")
    days = col("days")
    valid_count = when(days.isNotNull(), col("count")).otherwise(0)
    histogram = lines.groupBy(
        *group_cols, when(delay >= 0, delay).alias("days")
    ).count()
    cumulative_histogram = histogram.withColumns(
        {
            "seen": F.sum(valid_count).over(
                Window.partitionBy(*group_cols).orderBy(days)
            ),
            "valid_total": F.sum(valid_count).over(Window.partitionBy(*group_cols)),
        }
    )
    percentiles = (
        F.min(when(col("seen") * 100 >= col("valid_total") * percentile, days)).alias(
            name
        )
        for name, percentile in {"median_days": 50, "p95_days": 95}.items()
    )
    return cumulative_histogram.groupBy(*group_cols).agg(
        F.sum(valid_count).alias("valid_lines"),
        F.sum(col("count") - valid_count).alias("invalid_lines"),
        *percentiles,
        F.max(days).alias("max_days"),
    )

"""Approximate aggregates using bounded-size sketches: one scan, no shuffle of keys or values."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    struct,
    when,
    xxhash64,
)

from salesmart.operators.joins import union_all
from salesmart.operators.summaries import summarize
from salesmart.schema import SOURCE_AMOUNT, Star

# 2**14 HyperLogLog (HLL) registers give a standard error of 0.8%.
_DISTINCT_REGISTER_BITS = 14
# This KLL sketch size keeps the quantile rank error near 0.1%.
_QUANTILE_SKETCH_SIZE = 4000
# Tracking this many values keeps the frequency error within 0.04% of the row count.
_MAX_TRACKED_VALUES = 10_000


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch, hashing first because it supports few types and skips empty strings."""
    hashed = when(isnotnull(column), xxhash64(column))
    return hll_sketch_agg(hashed, _DISTINCT_REGISTER_BITS)


def approx_column_cardinality(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    column_stats = [
        {
            "column_name": name,
            "non_null": count(name),
            "approx_distinct": hll_sketch_estimate(_distinct_sketch(name)),
        }
        for name in df.columns
    ]
    return summarize(df, column_stats)


def monthly_sketches(star: Star) -> DataFrame:
    """Return the line count and mergeable HLL sketches of orders and customers for each month."""
    return (
        star.facts.join(star.dates, "date_id")
        .groupBy("year", "month")
        .agg(
            count("*").alias("lines"),
            _distinct_sketch("order_id").alias("orders"),
            _distinct_sketch("customer_id").alias("customers"),
        )
    )


def approx_distinct_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and total distinct orders and customers from ``monthly_sketches``."""
    return sketches.rollup("year", "month").agg(
        F.sum("lines").alias("lines"),
        hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
    )


def approx_amount_quantiles(
    lines: DataFrame,
    group_by: Sequence[str] = ("segment", "category"),
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute approximate percentiles of line amounts per group.

    Amounts are scaled to integer ten-thousandths for the sketch, so each result exactly matches
    an input amount.
    """
    scale_unit = Decimal(1).scaleb(-SOURCE_AMOUNT.scale)
    scaled_sales = (col("sales") * 10**SOURCE_AMOUNT.scale).cast("long")
    quantiles = [
        struct(
            lit(percentile).alias("percentile"),
            kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100)).alias(
                "units"
            ),
        )
        for percentile in percentiles
    ]
    amount = (col("units") * scale_unit).cast(SOURCE_AMOUNT)
    return (
        lines.dropna(subset=["sales"])
        .groupBy(*group_by)
        .agg(
            count("*").alias("lines"),
            kll_sketch_agg_bigint(scaled_sales, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select(*group_by, "lines", inline(array(*quantiles)))
        .select(*group_by, "percentile", "lines", amount.alias("amount"))
    )


def heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find values in at least ``min_share`` of a column's non-null rows, with estimated counts.

    The threshold is 10% below ``min_share``. This margin exceeds the estimation error, which
    prevents false negatives.
    """
    threshold = 0.9 * min_share
    num_candidates = int(1 / threshold) + 1
    max_tracked = max(_MAX_TRACKED_VALUES, int(50 / min_share))

    def find_column_heavy_hitters(column: str) -> DataFrame:
        value = col(column).cast("string")
        top_k = call_function(
            "approx_top_k", value, lit(num_candidates), lit(max_tracked)
        )
        return (
            df.filter(value.isNotNull())
            .agg(top_k.alias("top"), count("*").alias("column_lines"))
            .select(
                lit(column).alias("column_name"),
                inline("top").alias("key_value", "approx_lines"),
                "column_lines",
            )
            .filter(col("approx_lines") >= col("column_lines") * threshold)
        )

    return union_all(find_column_heavy_hitters(column) for column in columns)

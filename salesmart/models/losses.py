"""Discount models: loss probability per line and break-even discount per sub-category."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    regr_intercept,
    regr_slope,
    when,
)

from salesmart.analytics.pricing import is_loss
from salesmart.models.classifier import with_probability

# Margin slopes at or above this threshold have no meaningful break-even discount.
_FLAT_SLOPE_THRESHOLD = -0.000001


def loss_classifier(lines: DataFrame, cutoff: date) -> DataFrame:
    """Return the loss probability and actual outcome of each line on or after ``cutoff``.

    A null or out-of-range discount carries no pricing information, so such lines get a separate
    loss rate for each sub-category.
    """
    is_valid_discount = coalesce(col("discount").between(0, 1), lit(False))
    features = {
        "rebate": when(is_valid_discount, col("discount").cast("double")).otherwise(
            0.0
        ),
        "product_range": concat_ws(
            "/", "sub_category", is_valid_discount.cast("string")
        ),
        "category": col("category"),
        "region": col("region"),
        "segment": col("segment"),
    }
    features_df = (
        lines.withColumns(features)
        .select("row_id", "order_date", *features, is_loss().alias("is_loss"))
        .distinct()
    )
    train_df = features_df.filter(col("order_date") < cutoff).dropna(subset=["is_loss"])
    scoring_df = features_df.filter(col("order_date") >= cutoff)
    scored = with_probability(
        train_df, scoring_df, list(features), "is_loss", "loss_probability"
    )
    return scored.select("row_id", "loss_probability", "is_loss")


def discount_margin_model(lines: DataFrame) -> DataFrame:
    """Regress margin on discount per sub-category (OLS) and compute the break-even discount."""
    discount = col("discount")
    slope = col("slope")
    margin = col("profit").cast("double") / col("sales").cast("double")
    discounts_vary = F.min(discount) < F.max(discount)
    return (
        lines.dropna(subset=["sub_category", "profit"])
        .filter((col("sales") > 0) & discount.between(0, 1))
        .select("row_id", "sub_category", discount, margin.alias("margin"))
        .distinct()
        .groupBy("sub_category")
        .agg(
            count("*").alias("lines"),
            when(discounts_vary, regr_intercept("margin", discount)).alias("intercept"),
            when(discounts_vary, regr_slope("margin", discount)).alias("slope"),
        )
        .withColumn(
            "break_even_discount",
            when(slope < _FLAT_SLOPE_THRESHOLD, -col("intercept") / slope),
        )
    )

"""Monthly revenue forecasting for many series with a shared trend and seasonality.

Most series are too sparse to estimate their own seasonality, so total revenue is forecast and
allocated top-down. Each series blends its allocation with its own forecast, using a credibility
weight based on its line count. Every historical line is included at its actual amount: old lines
are not dropped and outliers are not clipped.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    ln,
    percentile,
    try_divide,
    when,
    zeroifnull,
)

from salesmart.functions.dates import month_number
from salesmart.functions.money import total
from salesmart.sources.scratch import materialize

_MONTHS_PER_YEAR = 12
# A month's weight is multiplied by this factor for each year of age.
_YEARLY_DECAY = 0.7
# Line count in a calendar month at which a series' own forecast gets a 50% weight.
_CREDIBILITY_LINES = 5000
# Log weight of other calendar months, so low that they only matter if the target has no history.
_OUT_OF_SEASON = -50.0


def _compute_forecast_factors(history: DataFrame, months: int) -> DataFrame:
    """Compute the ``factor`` applied to each past ``month`` when forecasting each month ``ahead``.

    A forecast is the exponentially weighted mean of the same calendar month in earlier years, each
    adjusted by the shared annual growth rate. That rate is the median year-over-year growth across
    months, which is robust to an outlier month. Weights and growth are computed in log space to
    avoid overflow when dates span centuries. The result has one row per pair of months, regardless
    of the number of lines or series.
    """
    month = col("month")
    revenue = col("revenue")
    log_growth = col("growth")
    global_window = Window.partitionBy()
    horizon_window = Window.partitionBy("ahead")
    prior_year_revenue = F.max(revenue).over(
        Window.orderBy(month).rangeBetween(-_MONTHS_PER_YEAR, -_MONTHS_PER_YEAR)
    )
    years = (col("ahead") - month) / _MONTHS_PER_YEAR
    season_penalty = when(years == floor(years), 0.0).otherwise(_OUT_OF_SEASON)
    log_factor = season_penalty + years * (
        math.log(_YEARLY_DECAY) + least(log_growth, lit(0.0))
    )
    log_weight = log_factor - years * log_growth
    factor = exp(log_factor - col("largest")) / F.sum(
        exp(log_weight - col("largest"))
    ).over(horizon_window)
    return (
        history.groupBy(month)
        .agg(F.sum(revenue).alias("revenue"))
        .withColumn("change", ln(revenue) - ln(prior_year_revenue))
        .withColumn("growth", zeroifnull(percentile("change", 0.5).over(global_window)))
        .withColumn("ahead", _months_ahead(months))
        .withColumn("largest", F.max(log_weight).over(horizon_window))
        .select(month, "ahead", factor.alias("factor"))
    )


def _months_ahead(months: int) -> Column:
    return explode(lit(list(range(months))))


def revenue_forecast(
    lines: DataFrame,
    cutoff: date,
    months: int = 6,
    series: Sequence[str] = ("region", "sub_category"),
) -> DataFrame:
    """Return ``forecast`` and ``actual`` revenue per series for the ``months`` from ``cutoff``."""
    if cutoff.day != 1:
        raise ValueError("the cutoff must be the first day of a month")
    month, revenue = col("month"), col("revenue")
    monthly = materialize(
        lines.dropna(subset=["order_date", *series, "sales"])
        .groupBy(
            *series,
            (month_number("order_date") - month_number(lit(cutoff))).alias("month"),
        )
        .agg(F.sum("sales").alias("actual"), count("*").alias("lines"))
    ).withColumn("revenue", col("actual").cast("double"))
    history = monthly.filter(month < 0)
    weighted_history = history.join(
        broadcast(_compute_forecast_factors(history, months)), "month"
    ).select(*series, "ahead", (revenue * col("factor")).alias("own"), "lines")
    levels = (
        history.groupBy(*series)
        .agg(
            F.sum(revenue * F.pow(lit(_YEARLY_DECAY), -month / _MONTHS_PER_YEAR)).alias(
                "level"
            )
        )
        .withColumn("ahead", _months_ahead(months))
    )
    actuals = monthly.filter(month.between(0, months - 1)).select(
        *series, month.alias("ahead"), "actual"
    )
    components = (
        levels.unionByName(weighted_history, allowMissingColumns=True)
        .unionByName(actuals, allowMissingColumns=True)
        .groupBy(*series, "ahead")
        .agg(
            F.sum("level").alias("level"),
            *(zeroifnull(F.sum(name)).alias(name) for name in ("own", "lines")),
            total("actual").alias("actual"),
        )
        .dropna(subset=["level"])
    )
    allocation_ratios = components.groupBy("ahead").agg(
        zeroifnull(try_divide(F.sum("own"), F.sum("level"))).alias("per_level")
    )
    credibility = col("lines") / (col("lines") + _CREDIBILITY_LINES)
    blended = credibility * col("own") + (1 - credibility) * col("level") * col(
        "per_level"
    )
    return components.join(broadcast(allocation_ratios), "ahead").select(
        *series,
        add_months(lit(cutoff), "ahead").alias("month_start"),
        greatest(blended, lit(0.0)).alias("forecast"),
        "actual",
    )

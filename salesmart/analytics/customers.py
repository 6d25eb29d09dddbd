"""Customer analytics: order history, RFM scores and cohort retention."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, lit, min_by

from salesmart.analytics.trends import revenue_per_period
from salesmart.functions.dates import month_number, month_start
from salesmart.functions.money import AMOUNT, money_sum, percent, total
from salesmart.operators.ordering import OrderedGroups, exact_quantiles
from salesmart.schema import Star
from salesmart.sources.scratch import materialize

_SCORE_LEVELS = 5


def _filter_attributable_lines(lines: DataFrame) -> DataFrame:
    return lines.dropna(subset=["customer_id", "order_id", "order_date"])


def order_history(lines: DataFrame) -> DataFrame:
    """Return each customer's orders with sequence number, days since previous and running revenue.

    A walk-in account's history can be as large as a whole table, so it is split across many tasks
    to handle the skew.
    """
    orders = (
        _filter_attributable_lines(lines)
        .groupBy("customer_id", "order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            count("*").alias("lines"),
            total("sales").alias("revenue"),
        )
    )
    history = (
        OrderedGroups.of(orders, ["customer_id"], ["order_date", "order_id"])
        .running_sums(order_no=lit(1), revenue_to_date=col("revenue"))
        .neighbours("order_date")
    )
    gap_days = datediff("order_date", "previous_order_date")
    return history.rows.select(
        *orders.columns,
        "order_no",
        gap_days.alias("days_since_previous"),
        "revenue_to_date",
    )


def customer_behaviour(lines: DataFrame) -> DataFrame:
    """Return recency, order count and revenue per customer, as of the latest order in the data."""
    customers = materialize(
        _filter_attributable_lines(lines)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            count_distinct("order_id").alias("orders"),
            total("sales").alias("revenue"),
        )
    )
    recency = datediff(customers.agg(F.max("last_order")).scalar(), "last_order")
    return customers.select(
        "customer_id", recency.alias("recency_days"), "orders", "revenue"
    )


def customer_rfm(lines: DataFrame) -> DataFrame:
    """Score each customer's recency, frequency and monetary value from 1 to 5 by quintile.

    A value exceeds the k-th quintile if and only if at least k fifths of customers rank strictly
    lower, so twelve exact cut points replace three global rankings.
    """
    customers = customer_behaviour(lines)
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("orders"),
        "monetary_score": col("revenue"),
    }
    metric_values = customers.withColumns(
        {name: metric.cast(AMOUNT) for name, metric in metrics.items()}
    ).unpivot([], list(metrics), "score", "merit")
    probabilities = {
        f"cut_{level}": Fraction(level, _SCORE_LEVELS)
        for level in range(1, _SCORE_LEVELS)
    }
    quintiles = exact_quantiles(
        metric_values, ["score"], "merit", **probabilities
    ).select("score", *probabilities)
    cut_points = {name: points for name, *points in quintiles.collect()}
    return customers.withColumns(
        {
            name: sum(
                ((metric > cut).cast("int") for cut in cut_points.get(name, [])), lit(1)
            )
            for name, metric in metrics.items()
        }
    )


def cohort_retention(star: Star) -> DataFrame:
    """Compute monthly retention for cohorts defined by segment and month of first purchase."""
    cohort_key = ["segment", "cohort_month"]
    first_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    cohort_age = month_number("month_start") - month_number("cohort_month")
    cohort_size = min_by("active_customers", "months_since").over(
        Window.partitionBy(*cohort_key)
    )
    return (
        revenue_per_period(
            star, "customer_id", month_start("full_date").alias("month_start")
        )
        .withColumn("cohort_month", first_month)
        .join(star.customers, "customer_id")
        .groupBy(*cohort_key, cohort_age.alias("months_since"))
        .agg(
            count("*").alias("active_customers"), money_sum("revenue").alias("revenue")
        )
        .withColumn("cohort_size", cohort_size)
        .select(
            *cohort_key,
            "months_since",
            "active_customers",
            "cohort_size",
            percent(col("active_customers"), col("cohort_size")).alias("retention_pct"),
            "revenue",
        )
    )

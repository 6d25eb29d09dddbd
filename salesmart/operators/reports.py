"""Sales reports built on the star schema.

Reports exclude facts with no matching row in a dimension they use. Where the measures allow it,
facts are pre-aggregated by foreign key before the dimension join, so the join handles one row per
key regardless of key skew or dimension size. Time-based window functions operate on one row per
month or year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    lag,
    max_by,
    min_by,
)

from salesmart.functions.money import growth_pct, money_sum, percent, ratio
from salesmart.operators.described import DescribedFacts
from salesmart.operators.joins import salted_join
from salesmart.schema import Star
from salesmart.sources.scratch import materialize


def facts_with_revenue(star: Star) -> DataFrame:
    """Return the facts with ``sales_amount`` renamed to ``revenue``, the name used in reports."""
    return star.facts.withColumnRenamed("sales_amount", "revenue")


def money_totals() -> list[Column]:
    """Return revenue and profit sums that keep their column names to allow re-aggregation."""
    return [money_sum("revenue").alias("revenue"), money_sum("profit").alias("profit")]


def totals_by(
    star: Star, join_key: str, dimension: DataFrame, *attributes: str
) -> DataFrame:
    """Aggregate revenue and profit by attributes of one dimension."""
    totals_per_key = facts_with_revenue(star).groupBy(join_key).agg(*money_totals())
    return (
        totals_per_key.join(dimension, join_key)
        .groupBy(*attributes)
        .agg(*money_totals())
    )


def _revenue_over_time(star: Star, *period_cols: str) -> DataFrame:
    return totals_by(star, "date_id", star.dates, *period_cols).drop("profit")


def global_kpis(star: Star, described: DescribedFacts | None = None) -> DataFrame:
    """Return total revenue, total profit and the order count.

    Orders are counted in a separate subquery so that only their IDs are shuffled, without the sums.
    """
    order_count = star.facts.agg(count_distinct("order_id")).scalar()
    amounts = facts_with_revenue(described.summed_star() if described else star)
    return amounts.agg(*money_totals()).withColumn("orders", order_count)


def region_category_totals(star: Star) -> DataFrame:
    """Return line count, revenue and profit per sales region and product category."""
    return (
        facts_with_revenue(star)
        .join(star.regions, "region_id")
        .groupBy("region", "product_id")
        .agg(count("*").alias("lines"), *money_totals())
        .join(star.products, "product_id")
        .groupBy("region", "category")
        .agg(F.sum("lines").alias("lines"), *money_totals())
    )


def sales_by_region_category(star: Star) -> DataFrame:
    """Return revenue and profit per sales region and product category, highest revenue first."""
    totals = region_category_totals(star).drop("lines")
    return totals.orderBy(desc("revenue"), "region", "category")


def monthly_revenue(star: Star) -> DataFrame:
    """Return revenue for each month with sales, in chronological order."""
    return _revenue_over_time(star, "year", "month", "month_name").orderBy(
        "year", "month"
    )


def top_products(star: Star, n: int = 10) -> DataFrame:
    """Return the top ``n`` product names by revenue, combining IDs that share a name."""
    totals_by_name = totals_by(star, "product_id", star.products, "product_name").drop(
        "profit"
    )
    return totals_by_name.orderBy(desc("revenue"), "product_name").limit(n)


def top_customers(star: Star, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by revenue with order counts, grouped by name and segment.

    Ranking uses revenue alone, so only the top customers' order IDs are shuffled for counting.
    """
    group_cols = ["customer_name", "segment"]
    sort_cols = [desc("revenue"), *group_cols]
    customer_revenue = totals_by(star, "customer_id", star.customers, *group_cols).drop(
        "profit"
    )
    top_n = customer_revenue.orderBy(*sort_cols).limit(n)
    top_customer_ids = materialize(star.customers.join(broadcast(top_n), group_cols))
    return (
        star.facts.join(top_customer_ids, "customer_id")
        .groupBy(*group_cols, "revenue")
        .agg(count_distinct("order_id").alias("orders"))
        .orderBy(*sort_cols)
        .limit(n)
    )


def _with_segment(star: Star) -> DataFrame:
    orders = star.facts.select("customer_id", "order_id", "sales_amount")
    return salted_join(
        orders, star.customers.select("customer_id", "segment"), "customer_id"
    )


def basket_by_segment(star: Star, described: DescribedFacts | None = None) -> DataFrame:
    """Return average revenue per line and per order by segment, highest line average first."""
    revenue = F.sum("sales_amount")
    lines = described.lines_with("customer_id") if described else _with_segment(star)
    return (
        lines.groupBy("segment")
        .agg(
            ratio(revenue, count("*")).alias("avg_line_amount"),
            ratio(revenue, count_distinct("order_id")).alias("avg_order_amount"),
        )
        .orderBy(desc("avg_line_amount"), "segment")
    )


def _revenue_growth(star: Star, *period_cols: str) -> DataFrame:
    previous_revenue = lag("revenue").over(Window.orderBy(*period_cols))
    series = _revenue_over_time(star, *period_cols)
    return series.withColumn(
        "growth_pct", growth_pct(col("revenue"), previous_revenue)
    ).orderBy(*period_cols)


def growth_mom(star: Star) -> DataFrame:
    """Return monthly revenue and growth over the previous month with sales; gaps are not filled."""
    return _revenue_growth(star, "year", "month")


def growth_yoy(star: Star) -> DataFrame:
    """Return yearly revenue and growth over the previous year with sales, even if incomplete."""
    return _revenue_growth(star, "year")


def filter_top_n_by_revenue(
    df: DataFrame, partition_cols: list[str], n: int
) -> DataFrame:
    """Keep the rows ranked in the top ``n`` by revenue within each group; ties share a rank.

    Spark applies the limit in each task before the shuffle, so no task receives an entire group.
    """
    rank = F.rank().over(Window.partitionBy(*partition_cols).orderBy(desc("revenue")))
    return df.withColumn("category_rank", rank).filter(col("category_rank") <= n)


def top_products_per_category(star: Star, n: int = 3) -> DataFrame:
    """Return the top ``n`` product names by revenue in each category, including ties."""
    totals_by_name = totals_by(
        star, "product_id", star.products, "category", "product_name"
    )
    ranked = filter_top_n_by_revenue(totals_by_name.drop("profit"), ["category"], n)
    return ranked.orderBy("category", "category_rank", "product_name")


def moving_average(star: Star, periods: int = 3) -> DataFrame:
    """Return monthly revenue and its moving average over the last ``periods`` months with sales."""
    window = Window.orderBy("year", "month").rowsBetween(1 - periods, Window.currentRow)
    moving_avg = ratio(F.sum("revenue").over(window), count("revenue").over(window))
    series = _revenue_over_time(star, "year", "month")
    return series.withColumn("moving_avg", moving_avg).orderBy("year", "month")


def period_growth(
    star: Star, start_year: int | None = None, end_year: int | None = None
) -> DataFrame:
    """Return revenue growth from the first to the last year with sales, within optional bounds."""
    yearly_revenue = _revenue_over_time(star, "year")
    if start_year is not None:
        yearly_revenue = yearly_revenue.filter(col("year") >= start_year)
    if end_year is not None:
        yearly_revenue = yearly_revenue.filter(col("year") <= end_year)
    return yearly_revenue.agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        min_by("revenue", "year").alias("first_revenue"),
        max_by("revenue", "year").alias("last_revenue"),
    ).withColumn("growth_pct", growth_pct(col("last_revenue"), col("first_revenue")))


def loss_making_subcategories(star: Star) -> DataFrame:
    """Return sub-categories with negative total profit, largest loss first."""
    totals = totals_by(star, "product_id", star.products, "sub_category")
    return totals.filter(col("profit") < 0).orderBy("profit", "sub_category")


def customer_share_by_segment(star: Star) -> DataFrame:
    """Return each segment's customer count and share, including customers without sales."""
    segment_counts = star.customers.groupBy("segment").agg(
        count("*").alias("customers")
    )
    total_customers = segment_counts.agg(F.sum("customers")).scalar()
    return segment_counts.withColumn(
        "share_pct", percent(col("customers"), total_customers, places=1)
    )


# The ten standard reports, keyed by name.
REPORTS = {
    report.__name__: report
    for report in (
        global_kpis,
        sales_by_region_category,
        monthly_revenue,
        top_products,
        top_customers,
        basket_by_segment,
        growth_mom,
        growth_yoy,
        top_products_per_category,
        moving_average,
    )
}

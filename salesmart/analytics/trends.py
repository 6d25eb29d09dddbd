"""Revenue trends: seasonality, year-to-date totals, revenue bridge and rolling windows.

Facts are aggregated by period first, so window partition size is bounded by the period count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    explode,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)

from salesmart.functions.money import AMOUNT, MONEY, growth_pct, money_sum, ratio, total
from salesmart.operators.joins import salted_join
from salesmart.schema import Star


def revenue_per_period(
    star: Star, key_col: str, *period_cols: Column | str
) -> DataFrame:
    """Aggregate revenue by a fact column and the given date dimension columns."""
    dated_df = star.facts.join(star.dates, "date_id")
    return dated_df.groupBy(key_col, *period_cols).agg(
        money_sum("sales_amount").alias("revenue")
    )


def seasonality_index(star: Star) -> DataFrame:
    """Compute each calendar month's average revenue relative to its category's monthly average.

    Months without sales are excluded from both averages.
    """
    by_category = Window.partitionBy("category")
    revenue = col("revenue")
    periods = col("periods")
    monthly_avg = F.sum(revenue).over(by_category).cast("double") / F.sum(periods).over(
        by_category
    )
    # Most products sell once or twice a month, so pre-aggregating would not reduce the shuffle.
    sales_df = star.facts.select("product_id", "date_id", "sales_amount")
    return (
        salted_join(
            sales_df, star.products.select("product_id", "category"), "product_id"
        )
        .join(star.dates, "date_id")
        .groupBy("category", "month")
        .agg(
            count_distinct("year").alias("periods"),
            money_sum("sales_amount").alias("revenue"),
        )
        .select(
            "category",
            "month",
            periods,
            ratio(revenue, periods).alias("avg_revenue"),
            try_divide(revenue.cast("double") / periods, monthly_avg).alias(
                "seasonal_index"
            ),
        )
    )


def year_to_date(star: Star) -> DataFrame:
    """Compute monthly revenue, year-to-date revenue and year-over-year growth per product."""
    ytd_window = Window.partitionBy("product_id", "year").orderBy("month")
    yoy_window = (
        Window.partitionBy("product_id", "month").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        revenue_per_period(star, "product_id", "year", "month")
        .repartition("product_id")
        .withColumns(
            {
                "ytd_revenue": F.sum("revenue").over(ytd_window),
                "prior_year_revenue": F.max("revenue").over(yoy_window),
            }
        )
        .withColumn("growth_pct", growth_pct(col("revenue"), col("prior_year_revenue")))
    )


def revenue_bridge(star: Star) -> DataFrame:
    """Break down each segment's year-over-year revenue change by customer activity.

    ``revenue = prior_revenue + gained - lost + expansion - contraction``. To avoid a self-join,
    each customer-year is exploded into two rows: that year's revenue and the next year's baseline.
    """
    current, prior = col("now"), col("before")
    year_offset = col("years_on")
    by_year = Window.partitionBy("year")
    components = {
        "prior_revenue": prior,
        "gained": when(prior.isNull(), current),
        "lost": when(current.isNull(), prior),
        "expansion": when(current > prior, current - prior),
        "contraction": when(current < prior, prior - current),
        "revenue": current,
    }
    return (
        revenue_per_period(star, "customer_id", "year")
        .join(star.customers, "customer_id")
        .withColumn("years_on", explode(lit([0, 1])))
        .groupBy("customer_id", "segment", (col("year") + year_offset).alias("year"))
        .agg(
            F.max(when(year_offset == 0, col("revenue"))).alias("now"),
            F.max(when(year_offset == 1, col("revenue"))).alias("before"),
        )
        .groupBy("segment", "year")
        .agg(
            *(total(expr, MONEY).alias(name) for name, expr in components.items()),
            count(current).alias("active_now"),
            count(prior).alias("active_before"),
        )
        .withColumn(
            "both_years_traded",
            (F.max("active_now").over(by_year) > 0)
            & (F.max("active_before").over(by_year) > 0),
        )
        .filter("both_years_traded")
        .select("segment", "year", *components)
    )


def rolling_active_customers(lines_df: DataFrame, days: int = 30) -> DataFrame:
    """Compute rolling revenue and distinct customers over ``days``, per region and order date.

    Avoids exploding each order line into every window it falls in. A purchase keeps its customer
    active until it leaves the window or the customer buys again, so the distinct count is a
    running sum of +1 and -1 events.
    """
    day = col("day")
    next_purchase = lead(day).over(
        Window.partitionBy("region", "customer_id").orderBy(day)
    )
    has_customer = isnotnull("customer_id").cast("int")
    start_event = struct(day, has_customer.alias("change"), "revenue")
    end_event = struct(
        col("until").alias("day"),
        (-has_customer).alias("change"),
        lit(None).alias("revenue"),
    )
    cumulative_window = Window.partitionBy("region").orderBy(day)
    rolling_window = cumulative_window.rangeBetween(1 - days, Window.currentRow)
    return (
        lines_df.dropna(subset=["region", "order_date"])
        .groupBy("region", "customer_id", unix_date("order_date").alias("day"))
        .agg(total("sales").alias("revenue"))
        .withColumn("until", least(day + days, next_purchase))
        .select("region", inline(array(start_event, end_event)))
        .groupBy("region", day)
        .agg(F.sum("revenue").alias("revenue"), F.sum("change").alias("change"))
        .select(
            "region",
            date_from_unix_date(day).alias("order_date"),
            F.sum("revenue")
            .over(rolling_window)
            .cast(AMOUNT)
            .alias(f"revenue_{days}d"),
            F.sum("change").over(cumulative_window).alias(f"customers_{days}d"),
            isnotnull("revenue").alias("has_orders"),
        )
        .filter("has_orders")
        .drop("has_orders")
    )

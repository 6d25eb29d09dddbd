"""Loss analysis and price outlier detection."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, when

from salesmart.functions.money import MONEY, round_to_cents, percent, total
from salesmart.operators.joins import salted_join
from salesmart.operators.ordering import exact_quantiles
from salesmart.sources.scratch import materialize


def is_loss() -> Column:
    """Return a predicate for lines whose unrounded profit is negative."""
    return col("profit") < 0


def _loss_revenue() -> Column:
    return total(when(is_loss(), col("sales")))


def loss_exposure(lines: DataFrame) -> DataFrame:
    """Return the number of loss-making lines and their share of total lines and revenue."""
    loss_count = count_if(is_loss())
    return lines.agg(
        loss_count.alias("loss_lines"),
        percent(loss_count, count("*"), places=1).alias("line_share_pct"),
        percent(_loss_revenue(), total("sales"), places=1).alias("revenue_share_pct"),
    )


def loss_by_discount(lines: DataFrame) -> DataFrame:
    """Aggregate losses and margin by category, segment and discount."""
    return (
        lines.groupBy("category", "segment", "discount")
        .agg(
            count("*").alias("lines"),
            count_if(is_loss()).alias("loss_lines"),
            total("sales").alias("revenue"),
            total("profit").alias("profit"),
            _loss_revenue().alias("loss_revenue"),
        )
        .withColumn("margin_pct", percent(col("profit"), col("revenue")))
    )


def price_outliers(lines: DataFrame, factor: int = 3, min_lines: int = 5) -> DataFrame:
    """Find lines whose unit list price is over ``factor`` times above or below the product median.

    Products with fewer than ``min_lines`` priced lines have no reliable median and are skipped.
    Spark divides these narrow decimals at scale 19, so rounding to cents is unaffected.
    """
    sales = col("sales")
    quantity = col("quantity")
    discount = col("discount")
    price = col("unit_price")
    median = col("median_price")
    units_paid = (quantity * (1 - discount)).cast("decimal(14,4)")
    unit_prices = materialize(
        lines.dropna(subset=["product_id"])
        .filter((sales >= 0) & (quantity > 0) & (discount >= 0) & (discount < 1))
        .select(
            "row_id",
            "product_id",
            round_to_cents(sales / units_paid).cast(MONEY).alias("unit_price"),
        )
        .distinct()
    )
    medians = exact_quantiles(
        unit_prices, ["product_id"], "unit_price", median_price=Fraction(1, 2)
    )
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        salted_join(
            unit_prices,
            materialize(medians.filter(col("values") >= min_lines)),
            "product_id",
        )
        .select("row_id", "product_id", price, median, direction.alias("direction"))
        .dropna(subset=["direction"])
    )

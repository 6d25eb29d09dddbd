"""Analytical queries over the stored warehouse and the cleaned extract."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.analytics import (
    baskets,
    catalogue,
    customers,
    pricing,
    rollups,
    shipping,
    sketches,
    trends,
)
from salesmart.sources.releases import publish_tables
from salesmart.sources.scratch import scratch_folder
from salesmart.sources.tables import read_star, read_table


def _read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def loss_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure exposure to loss-making sales."""
    return pricing.loss_exposure(_read_order_lines(spark, data_dir))


def loss_by_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down losses by category, segment and discount."""
    return pricing.loss_by_discount(_read_order_lines(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose price is an outlier for their product."""
    return pricing.price_outliers(_read_order_lines(spark, data_dir))


def shipping_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typical and worst-case days to ship, by ship mode and region."""
    return shipping.shipping_delays(_read_order_lines(spark, data_dir))


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales through the geography hierarchy, from postal code to grand total."""
    return rollups.geography_rollup(read_star(spark, data_dir))


def product_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales through the product hierarchy, from product name to grand total."""
    return rollups.product_rollup(read_star(spark, data_dir))


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches and estimate distinct orders and customers from them alone."""
    table_name = "monthly_sketches"
    monthly_sketches = sketches.monthly_sketches(read_star(spark, data_dir))
    release = publish_tables(
        {table_name: monthly_sketches}, scratch_folder(spark, "sketches")
    )
    return sketches.approx_distinct_rollup(release.read(table_name))


def seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonality index for each category and calendar month."""
    return trends.seasonality_index(read_star(spark, data_dir))


def year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's year-to-date performance with the prior year."""
    return trends.year_to_date(read_star(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each segment's revenue growth to new and existing customers."""
    return trends.revenue_bridge(read_star(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 30-day revenue and active customers by region and day."""
    return trends.rolling_active_customers(_read_order_lines(spark, data_dir))


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's orders in sequence."""
    return customers.order_history(_read_order_lines(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for the loyalty programme."""
    return customers.customer_rfm(_read_order_lines(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention by monthly acquisition cohort and segment."""
    return customers.cohort_retention(read_star(spark, data_dir))


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes: the top 80% of revenue, the next 15%, and the rest."""
    return catalogue.product_abc(read_star(spark, data_dir).facts)


def product_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name history of each product ID."""
    return catalogue.product_name_history(_read_order_lines(spark, data_dir))


def renamed_product_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how keeping only each product's earliest name distorts revenue by product name."""
    return catalogue.renamed_product_impact(_read_order_lines(spark, data_dir))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product IDs linked by shared names, for catalogue deduplication."""
    return catalogue.product_identity_groups(_read_order_lines(spark, data_dir))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-purchased product pairs for cross-selling."""
    return baskets.basket_pairs(baskets.Baskets.of(_read_order_lines(spark, data_dir)))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets that could be sold as product bundles."""
    return baskets.find_frequent_itemsets(
        baskets.Baskets.of(_read_order_lines(spark, data_dir))
    )


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's co-purchase centrality, for comparison with its own margin."""
    return baskets.product_centrality(
        baskets.Baskets.of(_read_order_lines(spark, data_dir))
    )

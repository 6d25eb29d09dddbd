"""Queries that build individual star schema tables from an extract."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import modelling
from salesmart.operators.checks import check_lookups
from salesmart.plans.findings import report_findings
from salesmart.sources.tables import read_star, read_table


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from order dates, with surrogate keys and calendar attributes."""
    return modelling.date_dimension(read_table(spark, data_dir, "order_lines"))


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each customer in the branch extract, for conflict resolution."""
    versions = modelling.customer_dimension(read_table(spark, data_dir, "branch_lines"))
    return modelling.with_version_count(versions, "customer_id")


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from each product's first-seen attributes."""
    return modelling.product_dimension(read_table(spark, data_dir, "order_lines"))


def region_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region dimension from delivery addresses, with surrogate keys."""
    return modelling.region_dimension(read_table(spark, data_dir, "order_lines"))


def sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table from the extract without applying quality gates."""
    return modelling.build_star(read_table(spark, data_dir, "order_lines")).facts


def lookup_warehouse_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up date and region keys for new lines. The ``lookup_findings`` view counts misses."""
    lines = read_table(spark, data_dir, "order_lines")
    star = read_star(spark, data_dir)
    keyed_lines = modelling.lookup_keys(lines, star.dates, star.regions)
    report_findings(
        "lookup",
        {"lines without a key": check_lookups(keyed_lines).select("violations")},
    )
    return keyed_lines.select("row_id", "date_id", "region_id", "unmatched")

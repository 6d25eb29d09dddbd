"""Business reports over the stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import reports
from salesmart.plans import dashboard, reporting
from salesmart.sources.scratch import scratch_folder
from salesmart.sources.tables import read_star


def global_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, total profit and order count."""
    return reports.global_kpis(read_star(spark, data_dir))


def sales_by_region_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and profit by region and category."""
    return reports.sales_by_region_category(read_star(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for each month with sales."""
    return reports.monthly_revenue(read_star(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling product names."""
    return reports.top_products(read_star(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers and their order frequency."""
    return reports.top_customers(read_star(spark, data_dir))


def basket_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average line value and average order value by segment."""
    return reports.basket_by_segment(read_star(spark, data_dir))


def growth_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month revenue growth."""
    return reports.growth_mom(read_star(spark, data_dir))


def growth_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year revenue growth."""
    return reports.growth_yoy(read_star(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products in each category. Ties share a rank."""
    return reports.top_products_per_category(read_star(spark, data_dir))


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-month moving average of monthly revenue."""
    return reports.moving_average(read_star(spark, data_dir))


def period_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue growth over the warehouse's full date range."""
    return reports.period_growth(read_star(spark, data_dir))


def loss_making_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loss-making sub-categories for pricing review."""
    return reports.loss_making_subcategories(read_star(spark, data_dir))


def customer_share_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's share of the customer base."""
    return reports.customer_share_by_segment(read_star(spark, data_dir))


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten standard reports and return each written table's row count and revenue."""
    root = scratch_folder(spark, "reports")
    return reporting.report_totals(
        reporting.publish_reports(read_star(spark, data_dir), root)
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all management dashboard metrics."""
    root = scratch_folder(spark, "dashboard")
    return dashboard.refresh_dashboard(read_star(spark, data_dir), root)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the KPIs for every combination of dashboard filters."""
    return dashboard.refresh_cube(
        read_star(spark, data_dir), scratch_folder(spark, "dashboard")
    )

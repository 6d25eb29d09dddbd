"""Models trained on the cleaned extract. Lines from ``cutoff`` onward are held out for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmart.models import churn, clusters, forecast, losses, recommendations
from salesmart.plans.findings import report_findings
from salesmart.sources.tables import read_table

CUTOFF = date(2025, 1, 1)


def loss_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability of a loss for each held-out order line."""
    return losses.loss_classifier(read_table(spark, data_dir, "order_lines"), cutoff)


def discount_margin_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the break-even discount for each sub-category."""
    return losses.discount_margin_model(read_table(spark, data_dir, "order_lines"))


def revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast six months of revenue by region and sub-category."""
    return forecast.revenue_forecast(read_table(spark, data_dir, "order_lines"), cutoff)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to clusters. The ``cluster_findings`` view holds centroids and sizes."""
    assignments = clusters.cluster_customers(read_table(spark, data_dir, "order_lines"))
    report_findings("cluster", {"cluster": clusters.cluster_centres(assignments)})
    return assignments


def churn_scores(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each customer's probability of churn (no orders in the next six months)."""
    return churn.churn_scores(read_table(spark, data_dir, "order_lines"), cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend five new products to each customer."""
    lines = read_table(spark, data_dir, "order_lines")
    return recommendations.product_recommendations(lines, cutoff)

"""Data profiling queries for the raw export and the cleaned extract."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.analytics import sketches
from salesmart.operators import profiling
from salesmart.plans import exploration
from salesmart.schema import LINE_TYPES, TEXT
from salesmart.sources.tables import read_table

# Attributes that each business key must uniquely determine to serve as a dimension key.
_FUNCTIONAL_DEPENDENCIES = {
    "customer_id": ("customer_name", "segment"),
    "product_id": ("product_name", "category", "sub_category"),
}
_CATEGORICAL_COLUMNS = (
    "ship_mode",
    "segment",
    "country",
    "region",
    "category",
    "sub_category",
)
_MEASURES = ("sales", "quantity", "discount", "profit")


def explore_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw column types, nulls and lengths. The ``export_findings`` view lists anomalies."""
    return exploration.profile_export(read_table(spark, data_dir, "raw_lines"))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape of the raw export."""
    return profiling.table_shape(read_table(spark, data_dir, "raw_lines"))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the raw export."""
    return profiling.preview(read_table(spark, data_dir, "raw_lines"))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in the branch extract."""
    return profiling.null_counts(read_table(spark, data_dir, "branch_lines"))


def max_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return maximum string lengths in the branch extract, for sizing warehouse columns."""
    text_columns = [name for name, data_type in LINE_TYPES.items() if data_type == TEXT]
    return profiling.max_lengths(
        read_table(spark, data_dir, "branch_lines"), text_columns
    )


def postal_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw postal codes by length. Short codes have lost a leading zero."""
    return profiling.length_histogram(
        read_table(spark, data_dir, "raw_lines"), "postal_code"
    )


def short_postal_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten example locations with short postal codes."""
    return exploration.short_postal_examples(read_table(spark, data_dir, "raw_lines"))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates and re-entered lines in the raw export."""
    return profiling.duplicate_lines(read_table(spark, data_dir, "raw_lines"))


def dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer and product IDs with conflicting attribute values."""
    return profiling.dependency_violations(
        read_table(spark, data_dir, "raw_lines"), _FUNCTIONAL_DEPENDENCIES
    )


def product_name_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return twenty example ID-name pairs for product IDs with multiple names."""
    lines = read_table(spark, data_dir, "order_lines")
    examples = profiling.dependency_examples(lines, "product_id", "product_name")
    return examples.withColumnRenamed("value_count", "name_count")


def extract_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the extract's control totals for post-load reconciliation."""
    return profiling.extract_summary(read_table(spark, data_dir, "order_lines"))


def column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed categorical values and numeric ranges for the data dictionary."""
    return profiling.column_domains(
        read_table(spark, data_dir, "order_lines"), _CATEGORICAL_COLUMNS, _MEASURES
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to help choose keys and dimensions."""
    return sketches.approx_column_cardinality(
        read_table(spark, data_dir, "order_lines")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of order line amounts by segment and category."""
    return sketches.approx_amount_quantiles(read_table(spark, data_dir, "order_lines"))


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, products and postal codes that appear in at least 0.5% of order lines."""
    lines = read_table(spark, data_dir, "order_lines")
    return sketches.heavy_hitters(lines, ["customer_id", "product_id", "postal_code"])

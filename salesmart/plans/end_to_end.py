"""End-to-end pipeline: clean source files, load and publish the warehouse, then report on it."""

from pyspark.sql import DataFrame

from salesmart.operators.reports import region_category_totals
from salesmart.plans.file_cleaning import clean_files
from salesmart.plans.loading import load_warehouse


def run_pipeline(
    file_lines: DataFrame, clean_dir: str, warehouse_root: str
) -> DataFrame:
    """Clean and load the files, then return line count, revenue and profit by region and category.

    A failed stage raises, so downstream stages never run on stale data.
    """
    cleaned = clean_files(file_lines, clean_dir)
    release = load_warehouse(file_lines.sparkSession, cleaned.path, warehouse_root)
    return region_category_totals(release.star)

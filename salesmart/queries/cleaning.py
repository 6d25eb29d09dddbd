"""Queries that read and clean raw exports."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.cleaning import clean_sales, lines_per_day
from salesmart.plans.file_cleaning import clean_files
from salesmart.sources.csv import (
    read_clean_csv,
    split_fields,
    split_files_into_lines,
    write_clean_csv,
)
from salesmart.sources.scratch import scratch_folder
from salesmart.sources.tables import ensure_parallelism, read_table


def read_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the raw files into string fields, keeping malformed lines intact."""
    files = read_table(spark, data_dir, "raw_files")
    return split_fields(split_files_into_lines(files)).drop("file_name")


def clean_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw files and return the lines written for the accepted files."""
    files = read_table(spark, data_dir, "raw_files")
    cleaned = clean_files(split_files_into_lines(files), scratch_folder(spark, "clean"))
    return cleaned.lines.drop("line_no")


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw lines to their target types and list the columns that failed to parse."""
    return clean_sales(read_table(spark, data_dir, "raw_lines"))


def order_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw lines by order date and date format."""
    return lines_per_day(read_table(spark, data_dir, "raw_lines"))


def clean_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the branch extract to CSV and read it back as a loader would."""
    path = scratch_folder(spark, "extract")
    write_clean_csv(
        ensure_parallelism(read_table(spark, data_dir, "branch_lines")), path
    )
    return read_clean_csv(spark, path)

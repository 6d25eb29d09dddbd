"""Data quality reports for extracts and the stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import quality
from salesmart.operators.checks import check_against_source
from salesmart.operators.cleaning import select_renamed
from salesmart.operators.modelling import build_star
from salesmart.plans.quarantine import QUARANTINED_LINES, quarantine
from salesmart.schema import Star
from salesmart.sources.scratch import scratch_folder
from salesmart.sources.tables import read_star, read_table

_CHECK_RESULT_COLUMNS = ("check_name", "subject", "violations", "passed")


def _with_staged_facts(spark: SparkSession, data_dir: str) -> Star:
    star = read_star(spark, data_dir)
    staged = read_table(spark, data_dir, "staged_facts")
    return star.with_tables(fact_sales=star.facts.unionByName(staged))


def preload_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the branch extract against each pre-load quality gate."""
    return quality.check_preload_gates(
        read_table(spark, data_dir, "branch_lines")
    ).select(*_CHECK_RESULT_COLUMNS)


def source_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the branch extract against each cleaning rule."""
    report = quality.source_rule_checks(read_table(spark, data_dir, "branch_lines"))
    return report.withColumnRenamed("check_name", "rule").drop("subject", "observed")


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the branch extract's violations per constraint, with the first failing row ID."""
    report = quality.check_extract_constraints(
        read_table(spark, data_dir, "branch_lines")
    )
    renamed_columns = {"check_name": "constraint_type", "subject": "column_name"}
    passthrough_columns = {
        name: name for name in ("violations", "first_row_id", "passed")
    }
    return select_renamed(report, renamed_columns | passthrough_columns)


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines in the branch extract and return them with their failure reasons."""
    lines = read_table(spark, data_dir, "branch_lines")
    release = quarantine(lines, scratch_folder(spark, "quarantine"))
    return release.read(QUARANTINED_LINES).select("row_id", "order_id", "reasons")


def unexpected_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelt and unknown categorical values in the branch extract."""
    return quality.unexpected_labels(read_table(spark, data_dir, "branch_lines"))


def reconcile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the branch extract with its fact rows by month."""
    return quality.reconcile_load(read_table(spark, data_dir, "branch_lines"))


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that facts built from the main extract match its row count and revenue."""
    lines = read_table(spark, data_dir, "order_lines")
    return check_against_source(lines, build_star(lines).facts).select(
        *_CHECK_RESULT_COLUMNS, "observed"
    )


def grain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear more than once in an order."""
    return quality.grain_violations(read_table(spark, data_dir, "order_lines"))


def audit_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all quality checks on the stored and staged facts against the current extract."""
    source = read_table(spark, data_dir, "order_lines")
    return quality.audit_warehouse(_with_staged_facts(spark, data_dir), source).select(
        *_CHECK_RESULT_COLUMNS
    )


def warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all integrity constraints on the stored tables and staged facts."""
    report = quality.check_constraints(_with_staged_facts(spark, data_dir))
    return report.select("table_name", *_CHECK_RESULT_COLUMNS)


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned foreign keys in the staged facts, with the affected revenue."""
    staged = read_table(spark, data_dir, "staged_facts")
    return quality.find_orphan_facts(
        read_star(spark, data_dir).with_tables(fact_sales=staged)
    )

"""Clean raw export files into a single typed UTF-8 extract."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from salesmart.analytics.pricing import loss_exposure
from salesmart.operators import profiling
from salesmart.operators.cleaning import clean_sales, refused_files, with_fault
from salesmart.operators.quality import source_rule_checks
from salesmart.plans.findings import report_findings
from salesmart.schema import LINE_COLUMNS
from salesmart.session import run_concurrently
from salesmart.sources.csv import (
    LINEAGE_HEADERS,
    read_clean_csv,
    split_fields,
    write_clean_csv,
)
from salesmart.sources.releases import open_release
from salesmart.sources.scratch import materialize, temporary_tables

REJECTED_FILES = "refused_files"
FINDINGS = "cleaning_findings"


@dataclass(frozen=True)
class CleanedFiles:
    """Cleaning result: the extract directory, lines read from it, rejected files and findings."""

    path: str
    lines: DataFrame
    refused: DataFrame
    findings: DataFrame


@temporary_tables()
def clean_files(file_lines: DataFrame, output_dir: str) -> CleanedFiles:
    """Clean numbered file lines into ``<output_dir>/lines``, overwriting previous output.

    A file with any invalid line is rejected entirely, since a partial load would go unnoticed.
    The ``refused_files`` table under ``output_dir`` lists those files and the rejection reasons.
    Anomalous dates and measures are only reported, in the ``cleaning_findings`` table in the same
    directory; the load's quality gates determine whether they are accepted.
    """
    spark = file_lines.sparkSession
    lines_path = f"{output_dir}/lines"
    checked_lines = materialize(with_fault(clean_sales(split_fields(file_lines))))
    draft = open_release(spark, output_dir).draft()
    draft.replace({REJECTED_FILES: refused_files(checked_lines)})
    rejected_files = draft.read(REJECTED_FILES)
    accepted_lines = checked_lines.join(rejected_files, "file_id", "left_anti").select(
        *LINEAGE_HEADERS, *LINE_COLUMNS
    )
    run_concurrently(
        spark,
        [
            lambda: write_clean_csv(accepted_lines, lines_path),
            lambda: draft.replace(
                {FINDINGS: _findings(accepted_lines, rejected_files).coalesce(1)}
            ),
        ],
    )
    lines = read_clean_csv(spark, lines_path, with_origin=True)
    return CleanedFiles(
        lines_path, lines, rejected_files, draft.publish().read(FINDINGS)
    )


def _findings(lines: DataFrame, rejected_files: DataFrame) -> DataFrame:
    names_per_product = {"product_id": ["product_name"]}
    findings = {
        "refused": rejected_files.groupBy("reason").agg(count("*").alias("files")),
        "rules": source_rule_checks(lines).select("check_name", "violations"),
        "extract": profiling.extract_summary(lines),
        "losses": loss_exposure(lines),
        "products with several names": profiling.dependency_violations(
            lines, names_per_product
        ),
    }
    return report_findings("cleaning", findings)

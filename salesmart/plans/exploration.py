"""Profile a raw export before deciding how to clean it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnull

from salesmart.operators import profiling
from salesmart.plans.findings import report_findings
from salesmart.schema import LINE_COLUMNS, POSTAL_WIDTH
from salesmart.sources.csv import split_fields
from salesmart.sources.scratch import materialize


def short_postal_examples(raw_lines: DataFrame) -> DataFrame:
    """Return the first few locations whose postal code is one character too short."""
    location_cols = ["state", "city", "postal_code"]
    return profiling.length_examples(
        raw_lines, "postal_code", POSTAL_WIDTH - 1, show=location_cols
    )


def profile_export(raw_lines: DataFrame, **extra_findings: DataFrame) -> DataFrame:
    """Return an export's column profile and report common issues in ``export_findings``."""
    names_per_customer = {"customer_id": ["customer_name"]}
    numbered = raw_lines.withColumn("row_id", raw_lines["row_id"].try_cast("long"))
    findings = {
        "first lines": profiling.preview(numbered),
        "postal code lengths": profiling.length_histogram(raw_lines, "postal_code"),
        "short postal codes": short_postal_examples(numbered),
        "copies of whole rows": profiling.duplicate_row_count(raw_lines),
        "customers with several names": profiling.dependency_violations(
            raw_lines, names_per_customer
        ),
    }
    report_findings("export", extra_findings | findings)
    return profiling.column_profile(raw_lines)


def profile_export_files(file_lines: DataFrame) -> DataFrame:
    """Run ``profile_export`` on well-formed file lines and report the malformed line count."""
    parsed_lines = materialize(split_fields(file_lines))
    well_formed = parsed_lines.filter(isnull("malformed_line")).select(*LINE_COLUMNS)
    return profile_export(
        well_formed, malformed=parsed_lines.agg(count("malformed_line").alias("lines"))
    )

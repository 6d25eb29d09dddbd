"""Full load: validate an extract, write the star schema, audit it and publish atomically."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from salesmart.operators.checks import enforce_report, enforce_results
from salesmart.operators.modelling import DIMENSION_BUILDERS, loaded_facts, sales_fact
from salesmart.operators.quality import (
    BUSINESS_KEYS,
    check_dimension_gate,
    check_line_gates,
    audit_load,
)
from salesmart.schema import FACT_SALES, LINE_COLUMNS, STAR_TABLES, Star
from salesmart.session import run_concurrently
from salesmart.sources.csv import has_lineage_columns, read_clean_csv
from salesmart.sources.releases import Draft, Release, open_release
from salesmart.sources.scratch import materialize, temporary_tables

log = logging.getLogger(__name__)

DIMENSIONS_WRITTEN = "dimensions written"
FACTS_WRITTEN = "facts written"

# Called after each step above with the unpublished draft. Raising an exception aborts the load.
ProgressCallback = Callable[[str, Draft], None]


def log_progress(step: str, draft: Draft) -> None:
    log.info("release %d: %s", draft.number, step)


def create_warehouse(spark: SparkSession, root: str) -> Release:
    """Return the warehouse under ``root``, creating five empty typed tables if none exists."""
    release = open_release(spark, root)
    if release.tables:
        return release
    draft = release.draft()
    for spec in STAR_TABLES:
        draft.create(spec.name, spec.schema)
    return draft.publish()


def publish_star(
    star: Star, root: str, audit: Callable[[Star], DataFrame] | None = None
) -> Release:
    """Replace the warehouse with prebuilt tables if the written copy passes ``audit``, if given."""
    draft = open_release(star.facts.sparkSession, root).draft()
    draft.replace(star.tables())
    if audit:
        enforce_report(audit(draft.star), "audit")
    return draft.publish()


@temporary_tables()
def stage_dimensions(draft: Draft, lines: DataFrame) -> list[Row]:
    """Write the four dimensions to a draft and return the results of all quality gates.

    Dimension gates read the written tables to avoid computing each dimension twice.
    """

    def write_and_check(table_name: str) -> list[Row]:
        draft.replace({table_name: DIMENSION_BUILDERS[table_name](lines)})
        return (
            check_dimension_gate(draft.read(table_name), table_name).collect()
            if table_name in BUSINESS_KEYS
            else []
        )

    tasks = [partial(write_and_check, table_name) for table_name in DIMENSION_BUILDERS]
    return sum(
        run_concurrently(
            draft.spark, [lambda: check_line_gates(lines).collect(), *tasks]
        ),
        [],
    )


@temporary_tables()
def _stage_facts(
    draft: Draft, lines: DataFrame, build_facts: Callable[..., DataFrame]
) -> None:
    dimensions = draft.star
    draft.replace(
        {FACT_SALES.name: build_facts(lines, dimensions.dates, dimensions.regions)}
    )


def stage_star(lines: DataFrame, root: str) -> Draft:
    """Stage the five tables built from ``lines`` as the next release, without enforcing gates."""
    draft = open_release(lines.sparkSession, root).draft()
    stage_dimensions(draft, lines)
    _stage_facts(draft, lines, sales_fact)
    return draft


def audit_and_publish(draft: Draft, lines: DataFrame) -> Release:
    """Check the written tables against their source, log the results, and publish if all pass."""
    enforce_report(audit_load(draft.star, lines), "audit")
    return draft.publish()


def load_lines(
    lines: DataFrame, root: str, on_progress: ProgressCallback = log_progress
) -> Release:
    """Rebuild the warehouse star schema from ``lines``, which should already be materialized.

    Raises ``QualityError`` if a quality gate or the audit fails. After any failure, readers
    continue to see the previous release. Quality gates are enforced before any fact rows are
    written.
    """
    draft = create_warehouse(lines.sparkSession, root).draft()
    enforce_results(stage_dimensions(draft, lines), "gates")
    on_progress(DIMENSIONS_WRITTEN, draft)
    _stage_facts(draft, lines, loaded_facts)
    on_progress(FACTS_WRITTEN, draft)
    return audit_and_publish(draft, lines)


def read_extract(
    spark: SparkSession, path: str, line_breaks: bool = False
) -> DataFrame:
    """Read a clean CSV extract with a ``row_id`` that reflects source order.

    Line numbers restart in each file, so a multi-file extract is ordered by file, then by line
    number. Encoding both in one wide decimal avoids a sort.
    """
    if not has_lineage_columns(spark, path):
        return read_clean_csv(spark, path, line_breaks=line_breaks)
    global_row_id = col("file_id").cast("decimal(19,0)") * 10**15 + col("line_no")
    lines = read_clean_csv(spark, path, with_origin=True, line_breaks=line_breaks)
    return lines.withColumn("row_id", global_row_id).select(*LINE_COLUMNS)


def materialize_extract(
    spark: SparkSession, path: str, line_breaks: bool = False
) -> DataFrame:
    """Materialize the result of ``read_extract`` for reuse across steps and loads."""
    return materialize(read_extract(spark, path, line_breaks))


@temporary_tables()
def load_warehouse(
    spark: SparkSession,
    source: str | DataFrame,
    root: str,
    on_progress: ProgressCallback = log_progress,
    line_breaks: bool = False,
) -> Release:
    """Load the clean CSV extract at ``source``. It is parsed once; all steps then read Parquet.

    If ``line_breaks`` is false (no multiline values), even one large file is parsed in parallel.
    To reuse a parsed extract across loads, pass ``materialize_extract``'s result as ``source``.
    """
    lines = (
        source
        if isinstance(source, DataFrame)
        else materialize_extract(spark, source, line_breaks)
    )
    return load_lines(lines, root, on_progress)

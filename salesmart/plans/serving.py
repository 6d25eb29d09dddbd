"""Serve the reports, dashboard metrics and cube to BI tools through stable view names."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from salesmart.analytics.rollups import dashboard_cube
from salesmart.operators.described import DescribedFacts
from salesmart.operators.joins import union_all
from salesmart.operators.reports import REPORTS
from salesmart.plans.dashboard import CUBE, build_visuals_from_reports
from salesmart.plans.reporting import build_reports, fact_sums, output_totals
from salesmart.schema import Star
from salesmart.session import run_concurrently
from salesmart.sources.releases import Release, open_release
from salesmart.sources.scratch import temporary_tables

REFRESH_METRICS = "dashboard_refresh"
OUTPUTS = (*REPORTS, CUBE, REFRESH_METRICS)


@temporary_tables()
def serve_reports(star: Star, root: str, database: str) -> Release:
    """Publish all ``OUTPUTS`` of a star under ``root`` and create ``<database>.<output>`` views.

    Views are updated only after every output is written, so a failed run leaves the previous views
    in place. Dashboard metrics are read from the written reports to avoid recomputation. The cube
    is built concurrently, and all three share one join of the facts to the dimensions.
    """
    draft = open_release(star.facts.sparkSession, root).draft()
    precompute_tasks = [
        partial(DescribedFacts.of, star),
        partial(fact_sums, star, ["product_id"]),
    ]
    enriched_facts, sums = run_concurrently(draft.spark, precompute_tasks)
    sums["date_id"] = enriched_facts.summed_star("date_id")

    def write_cube() -> None:
        draft.replace({CUBE: dashboard_cube(star, enriched_facts)})

    def write_reports_and_metrics() -> None:
        draft.replace(build_reports(star, sums=sums, described=enriched_facts))
        written_reports = {name: draft.read(name) for name in REPORTS}
        metrics = build_visuals_from_reports(
            written_reports, star, sums, enriched_facts
        )
        draft.replace({REFRESH_METRICS: metrics.hint("rebalance")})

    run_concurrently(draft.spark, [write_cube, write_reports_and_metrics])
    release = draft.publish()
    release.create_views(database)
    return release


def served_totals(spark: SparkSession, database: str) -> DataFrame:
    """Return each output's row count and total revenue, read through its catalog view."""
    escaped_database = database.replace("`", "``")
    outputs = {name: spark.table(f"`{escaped_database}`.{name}") for name in OUTPUTS}
    revenue = when(col("measure") == "revenue", col("value"))
    outputs[REFRESH_METRICS] = outputs[REFRESH_METRICS].withColumn("revenue", revenue)
    return union_all(output_totals(name, df) for name, df in outputs.items())

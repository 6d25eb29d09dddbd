"""Simulate an interrupted load on real storage to verify that readers never see partial writes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.checks import QualityError
from salesmart.operators.inventory import table_figures
from salesmart.plans.loading import (
    DIMENSIONS_WRITTEN,
    load_warehouse,
    log_progress,
    materialize_extract,
)
from salesmart.schema import Star
from salesmart.sources.releases import Draft, open_release
from salesmart.sources.scratch import materialize, temporary_tables

log = logging.getLogger(__name__)

_TABLE_STATS_COLUMNS = ("table_name", "row_count", "max_key", "revenue", "checksum")


class LoadInterrupted(Exception):
    """Raised to interrupt a load deliberately."""


def stop_before_facts(step: str, draft: Draft) -> None:
    if step == DIMENSIONS_WRITTEN:
        raise LoadInterrupted(f"release {draft.number} stopped with {step}")


def find_mismatched_tables(
    left: Star | DataFrame, right: Star | DataFrame
) -> list[str]:
    """Return the names of tables whose row count or checksum differs between two warehouses.

    Pass a warehouse's materialized ``table_figures`` instead of its ``Star`` to avoid a rescan.
    """
    table_stats = (
        table_figures(side) if isinstance(side, Star) else side
        for side in (left, right)
    )
    left_stats, right_stats = (
        stats.select("table_name", "row_count", "checksum") for stats in table_stats
    )
    return sorted(row.table_name for row in left_stats.exceptAll(right_stats).collect())


def simulate_restart(
    spark: SparkSession, source: str, root: str
) -> dict[str, DataFrame]:
    """Run an interrupted load, restart it, then rerun it to check idempotency.

    The runs share only the parsed extract; each runs its own quality gates and builds its own
    tables. Returns the published tables' statistics per run. Raises if the rerun changed any table.
    """
    callbacks = {
        "stopped": stop_before_facts,
        "restarted": log_progress,
        "rerun": log_progress,
    }
    stats_by_run = {}
    with temporary_tables():
        lines = materialize_extract(spark, source)
        for name, on_progress in callbacks.items():
            try:
                load_warehouse(spark, lines, root, on_progress)
            except (LoadInterrupted, QualityError) as exc:
                log.warning("run '%s' published nothing: %s", name, exc)
            stats_by_run[name] = table_figures(open_release(spark, root).star).select(
                *_TABLE_STATS_COLUMNS
            )
    materialized_stats = {
        name: materialize(stats_by_run[name]) for name in ("restarted", "rerun")
    }
    if changed_tables := find_mismatched_tables(*materialized_stats.values()):
        raise RuntimeError(
            f"loading the same extract again changed {', '.join(changed_tables)}"
        )
    return stats_by_run | materialized_stats

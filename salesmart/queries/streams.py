"""Replay stored feeds through the streaming jobs, with restarts, and return their output tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from salesmart.plans.corrections import current_lines
from salesmart.sources.releases import Release
from salesmart.sources.scratch import scratch_folder
from salesmart.sources.tables import read_star, read_table
from salesmart.streaming import intake, lines, sessions, totals
from salesmart.streaming.feeds import StreamJob, replay, upload_time


def _replay_changes(spark: SparkSession, data_dir: str, job: StreamJob) -> Release:
    changes = read_table(spark, data_dir, "line_changes")
    return replay(changes, upload_time(), job, scratch_folder(spark, "stream"))


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger of ingested export files."""
    files = read_table(spark, data_dir, "raw_files")
    release = replay(
        files, col("file_id"), intake.ingest_files, scratch_folder(spark, "stream")
    )
    return release.read(intake.FILE_LEDGER).drop("file_name")


def stream_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate outcome for each change event."""
    release = _replay_changes(spark, data_dir, intake.gate_changes)
    accepted = release.read(intake.ACCEPTED_CHANGES).withColumn(
        "outcome", lit(intake.ACCEPTED)
    )
    outcomes = accepted.unionByName(release.read(intake.QUARANTINED_CHANGES))
    return outcomes.select("change_id", "row_id", "outcome")


def stream_current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current, non-deleted order lines at the end of the feed."""
    return current_lines(_replay_changes(spark, data_dir, lines.track_lines))


def stream_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by region and category, net of corrections and deletes."""
    return _replay_changes(spark, data_dir, lines.track_net_revenue).read(
        lines.NET_REVENUE
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue by region for on-time and late-arriving events."""
    return _replay_changes(spark, data_dir, totals.track_daily_revenue).read(
        totals.DAILY_REVENUE
    )


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-selling products by category for each seven-day window."""
    return _replay_changes(spark, data_dir, totals.track_top_products).read(
        totals.TOP_PRODUCTS
    )


def stream_dimension_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich new order lines with attributes from the stored dimensions."""
    job = partial(intake.enrich_lines, star=read_star(spark, data_dir))
    return _replay_changes(spark, data_dir, job).read(intake.ENRICHED_LINES)


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase sessions."""
    return _replay_changes(spark, data_dir, sessions.track_sessions).read(
        sessions.SESSIONS
    )


def stream_quick_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines corrected or cancelled within a day of entry."""
    release = _replay_changes(spark, data_dir, intake.pair_quick_corrections)
    return release.read(intake.QUICK_CORRECTIONS)


def stream_product_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product IDs that appear with multiple names in the feed."""
    release = _replay_changes(spark, data_dir, totals.watch_product_names)
    return release.read(totals.PRODUCT_CONFLICTS)

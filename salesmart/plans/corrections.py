"""Apply a change feed to stored tables, rewriting only the affected partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from salesmart.functions.dates import month_start
from salesmart.operators import changes as feed
from salesmart.sources.releases import Draft, Release, open_release, partition_labels
from salesmart.sources.scratch import temporary_tables

LINE_VERSIONS = "line_versions"
MONTHLY_SUMMARY = "monthly_product_summary"


@temporary_tables()
def publish_lines(lines: DataFrame, root: str) -> Release:
    """Publish an extract as the target table for change feed merges."""
    draft = open_release(lines.sparkSession, root).draft()
    versions = feed.lines_to_versions(lines)
    draft.replace_parts(LINE_VERSIONS, versions, feed.line_bucket(), clustered=True)
    return draft.publish()


def merge_changes(draft: Draft, changes: DataFrame) -> set[str]:
    """Merge changes into a draft's lines, and return the buckets that were rewritten."""
    draft.create(LINE_VERSIONS, feed.changes_to_versions(changes).schema)
    buckets = partition_labels(changes, feed.line_bucket())
    merged = feed.merge_versions(draft.read(LINE_VERSIONS, buckets), changes)
    draft.replace_parts(
        LINE_VERSIONS, merged, feed.line_bucket(), buckets, clustered=True
    )
    return buckets


def apply_changes(changes: DataFrame, root: str) -> Release:
    """Atomically merge a change feed into the stored lines. Idempotent and order-independent."""
    draft = open_release(changes.sparkSession, root).draft()
    merge_changes(draft, changes)
    return draft.publish()


def current_lines(release: Release, buckets: set[str] | None = None) -> DataFrame:
    """Return non-deleted lines, each with its last applied ``change_id``, if any."""
    return feed.drop_tombstones(release.read(LINE_VERSIONS, buckets))


def publish_monthly_summary(lines: DataFrame, root: str) -> Release:
    """Fully rebuild and publish the monthly product summary, partitioned by month."""
    draft = open_release(lines.sparkSession, root).draft()
    draft.replace_parts(
        MONTHLY_SUMMARY, feed.monthly_product_summary(lines), col("month_start")
    )
    return draft.publish()


def refresh_changed_months(
    lines: DataFrame, changes: DataFrame, root: str
) -> DataFrame:
    """Recompute the summary of ``lines`` for the months affected by ``changes``.

    Returns the full published summary; ``rewritten`` flags the rows for those months.
    """
    affected_months = partition_labels(
        feed.get_affected_dates(lines, changes), month_start("order_date")
    )

    def is_affected(month: Column) -> Column:
        return month.isin(
            [lit(label).cast("date") for label in sorted(affected_months)]
        )

    earliest_month = lit(min(affected_months, default=None)).cast("date")
    recent_lines = feed.apply_line_changes(lines, changes).filter(
        col("order_date") >= earliest_month
    )
    summary = feed.monthly_product_summary(
        recent_lines.filter(is_affected(month_start("order_date")))
    )
    draft = open_release(lines.sparkSession, root).draft()
    draft.replace_parts(MONTHLY_SUMMARY, summary, col("month_start"), affected_months)
    published = draft.publish().read(MONTHLY_SUMMARY)
    return published.withColumn("rewritten", is_affected(col("month_start")))

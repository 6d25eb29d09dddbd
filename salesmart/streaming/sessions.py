"""Sessionize customer purchases by inactivity gap.

Spark's ``session_window`` would either drop late lines or emit all sessions with every batch, and
it sorts a customer's lines in one task. Instead, lines are pre-aggregated into tumbling windows of
the gap's length, since lines in one window always belong to the same session. This leaves at most
a few rows per customer per hour, regardless of volume, to merge with the stored sessions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, to_date, trunc, when
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.money import total
from salesmart.sources.releases import Draft, hash_bucket, partition_labels
from salesmart.sources.scratch import materialize
from salesmart.streaming.feeds import deduplicated_inserts
from salesmart.streaming.sink import start_release_sink, resolve_bucket_count

SESSIONS = "customer_sessions"


def _aggregate_sessions(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("lines").alias("lines"),
        total("revenue").alias("revenue"),
    ).select("customer_id", "session_start", "session_end", "lines", "revenue")


def slot_sessions(purchases: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate purchases into partial sessions per customer and ``gap``-length tumbling window."""
    single_line_sessions = purchases.select(
        "customer_id",
        col("changed_at").alias("session_start"),
        col("changed_at").alias("session_end"),
        lit(1).alias("lines"),
        col("sales").alias("revenue"),
    )
    time_window = F.window(
        "session_start", f"{gap // timedelta(microseconds=1)} microseconds"
    )
    return _aggregate_sessions(single_line_sessions.groupBy("customer_id", time_window))


def merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each customer's sessions that overlap or are at most ``gap`` apart."""
    start = col("session_start")
    window = Window.partitionBy("customer_id").orderBy(start)
    last_activity = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_start = when(last_activity.isNull() | (start > last_activity + gap), start)
    labelled = sessions.withColumn("opens", new_start).withColumn(
        "opened", F.max("opens").over(window)
    )
    return _aggregate_sessions(labelled.groupBy("customer_id", "opened"))


def _session_partition(timestamp: Column, buckets: int) -> Column:
    week = trunc(to_date(timestamp), "week")
    return concat_ws("_", hash_bucket("customer_id", buckets), week)


def _candidate_partitions(existing: set[str], affected: set[str]) -> set[str]:
    """Return each affected bucket's existing partitions from its earliest affected week onwards.

    Session length is unbounded, so any later week may contain an overlapping session.
    """
    first_week = dict(sorted((label.split("_") for label in affected), reverse=True))
    return {
        f"{bucket}_{week}"
        for bucket, week in (label.split("_") for label in existing)
        if bucket in first_week and week >= first_week[bucket]
    }


def _upsert_sessions(
    draft: Draft, purchases: DataFrame, gap: timedelta, buckets: int
) -> None:
    start = col("session_start")
    end = col("session_end")
    incoming = slot_sessions(purchases, gap)
    partition_expr = _session_partition(end, buckets)
    draft.create(SESSIONS, incoming.schema)
    time_bounds = incoming.groupBy(col("customer_id").alias("buyer")).agg(
        (F.min(start) - gap).alias("earliest"), (F.max(end) + gap).alias("latest")
    )
    overlaps = (end >= col("earliest")) & (start <= col("latest"))
    join_condition = (col("customer_id") == col("buyer")) & overlaps

    affected = partition_labels(incoming, _session_partition(start - gap, buckets))
    candidates = draft.read(
        SESSIONS, _candidate_partitions(draft.parts(SESSIONS), affected)
    )
    matched = candidates.join(time_bounds, join_condition, "left_semi")
    merged = materialize(merge_sessions(matched.unionByName(incoming), gap))
    partitions = partition_labels(matched.unionByName(merged), partition_expr)
    unchanged = draft.read(SESSIONS, partitions).join(
        time_bounds, join_condition, "left_anti"
    )
    draft.replace_parts(
        SESSIONS, unchanged.unionByName(merged), partition_expr, partitions
    )


def track_sessions(
    changes: DataFrame,
    root: str,
    gap: timedelta = timedelta(minutes=30),
    buckets: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain all sessions, including open ones. A late line can merge two stored sessions.

    Sessions are partitioned by customer bucket and end week. A batch merges only the sessions
    within ``gap`` of each customer's incoming time range, and rewrites only their partitions.
    """

    def upsert_batch(draft: Draft, batch_df: DataFrame) -> None:
        _upsert_sessions(draft, batch_df, gap, resolve_bucket_count(draft, buckets))

    customer_changes = changes.dropna(subset=["customer_id"])
    return start_release_sink(
        deduplicated_inserts(customer_changes, "customer_id", "changed_at", "sales"),
        root,
        upsert_batch,
        every,
    )

"""Shared streaming sink that publishes each micro-batch as one release, exactly once."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from salesmart.session import SHUFFLE_PARTITIONS, fixed_partition_count, settings
from salesmart.sources.folders import Folder
from salesmart.sources.releases import Draft, Release, open_release
from salesmart.sources.scratch import materialize, temporary_tables

ApplyBatch = Callable[[Draft, DataFrame], object]

# State grows with the feed, so store it on disk rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Avoid preallocating megabytes of disk per state store partition on every start.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_SETTINGS_LOCK = Lock()


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query, applying defaults for state store settings that the session has not set.

    A query copies the session config when it starts, so the original config is then restored.
    """
    with _SETTINGS_LOCK:
        conf = {
            key: spark.conf.get(key, None) or default
            for key, default in _STATE_SETTINGS.items()
        }
        conf[SHUFFLE_PARTITIONS] = str(fixed_partition_count(spark))
        with settings(spark, conf):
            return writer.start()


def resolve_bucket_count(draft: Draft, requested: int | None) -> int:
    """Return the bucket count fixed by the first batch, by default one per shuffle partition."""
    return draft.layout.setdefault(
        "buckets", requested or fixed_partition_count(draft.spark)
    )


@temporary_tables()
def publish_batch(
    release: Release, apply_batch: ApplyBatch, batch_df: DataFrame, batch_id: int
) -> Release:
    """Apply one micro-batch to a release idempotently.

    Spark replays the last batch after a crash. The release records its batch ID, so the replay is
    not applied again, but it is still computed to commit the streaming state. Materializing the
    batch also lets ``apply_batch`` read it repeatedly, with adaptive query execution.
    """
    if release.batch_id is not None and batch_id < release.batch_id:
        raise RuntimeError(
            f"the saved progress of {release.root} is older than its tables"
        )
    materialized_df = materialize(batch_df, release.spark)
    if batch_id == release.batch_id:
        return release
    draft = release.draft()
    apply_batch(draft, materialized_df)
    draft.batch_id = batch_id
    return draft.publish()


def start_release_sink(
    stream: DataFrame,
    root: str,
    apply_batch: ApplyBatch,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that updates the tables under ``root``, resuming from the last checkpoint.

    With a trigger interval such as ``every="1 minute"`` the query keeps running. Otherwise it
    processes the available data and stops.
    """
    release, checkpoint_dir = (
        open_release(stream.sparkSession, root),
        f"{root}/progress",
    )
    if (
        release.batch_id is not None
        and not Folder(release.spark, checkpoint_dir).exists()
    ):
        raise RuntimeError(f"the saved progress of {root} is missing")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal release
        release = publish_batch(release, apply_batch, batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    return _start_query(stream.sparkSession, writer)

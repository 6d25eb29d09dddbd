"""Streaming file sources, change deduplication and replay of stored feeds."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_diff, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from salesmart.schema import LINE_CHANGES_SCHEMA
from salesmart.sources.csv import scanned_file_name
from salesmart.sources.releases import Release, open_release
from salesmart.sources.scratch import scratch_folder

StreamJob = Callable[[DataFrame, str], StreamingQuery]

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_FILES_PER_BATCH = 10_000


def read_inbox(
    spark: SparkSession,
    inbox: str,
    schema: StructType = LINE_CHANGES_SCHEMA,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using the given schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox)


def read_export_inbox(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream the ``file_id``, ``file_name`` and ``path`` of each new file in a directory.

    File contents are not read, and the number of files per micro-batch is capped.
    """
    reader = spark.readStream.format("binaryFile").option(
        "maxFilesPerTrigger", _FILES_PER_BATCH
    )
    files = reader.schema(_BINARY_FILE_SCHEMA).load(inbox)
    metadata = files.select(
        "path", "_metadata.file_path", scanned_file_name().alias("file_name")
    )
    return metadata.select(inbox_file_id().alias("file_id"), "file_name", "path")


def inbox_file_id() -> Column:
    return xxhash64("file_path")


def deduplicate_within_batches(changes: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``change_id`` and the given columns, deduplicated by ID within each Arrow batch.

    Streaming ``dropDuplicates`` has no map-side combine, so a POS terminal that keeps resending one
    change would overload a single task. Spark has no stateless operator for this, so each Arrow
    batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["change_id"], return_index=True)[1])

    projected = changes.select("change_id", *columns)
    return projected.mapInArrow(deduplicate_batches, projected.schema)


def deduplicate_changes(changes: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``change_id`` and the given columns, deduplicated by ID across the stream.

    Uses a single state store.
    """
    return deduplicate_within_batches(changes, *columns).dropDuplicates(["change_id"])


def deduplicated_inserts(changes: DataFrame, *columns: str) -> DataFrame:
    """Return the insert events, deduplicated by ``change_id``."""
    return deduplicate_changes(changes.filter(col("change_type") == "insert"), *columns)


def upload_time() -> Column:
    """Return ``sent_at`` in epoch seconds, for use as the arrival order of a replay."""
    return timestamp_diff("SECOND", lit("1970-01-01").cast("timestamp_ntz"), "sent_at")


def replay(
    feed: DataFrame, arrival: Column, job: StreamJob, root: str, num_batches: int = 3
) -> Release:
    """Replay a stored feed through a streaming job and return the final release under ``root``.

    The feed is split into ``num_batches`` batches of roughly equal size, ordered by the numeric
    ``arrival`` column. The job stops after each batch and resumes from its checkpoint, as a
    scheduled job would. Use a new ``root`` for every replay.
    """
    spark = feed.sparkSession
    inbox = scratch_folder(spark, "inbox")
    probabilities = [i / num_batches for i in range(1, num_batches)]
    bounds = feed.select(arrival.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    batch_index = sum(((arrival > bound).cast("int") for bound in bounds), lit(0))
    for i in range(len(bounds) + 1):
        feed.filter(batch_index == i).write.mode("append").parquet(inbox)
        job(read_inbox(spark, inbox, feed.schema), root).awaitTermination()
    return open_release(spark, root)

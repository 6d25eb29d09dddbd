"""Helpers for running Arrow code on executors in batches of bounded size."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import wraps
from operator import length_hint
from pathlib import Path
from typing import Any, ParamSpec
from weakref import WeakSet
from zipfile import ZIP_DEFLATED, ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmart.session import fixed_partition_count, settings
from salesmart.sources.folders import Folder
from salesmart.sources.scratch import materialize_with_cleanup, scratch_folder

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, Any]
Arguments = ParamSpec("Arguments")

_ROW_OVERHEAD_BYTES = 64
_INPUT_BYTES, _OUTPUT_BYTES = 4 << 20, 1 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_EARLY_SHUFFLE_CLEANUP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to executors, and cap the Arrow batch size unless already configured.

    At Spark's default batch size, text batches leave hundreds of megabytes of off-heap buffers.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _INPUT_BYTES)
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(__file__).parents[1]
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Folder(spark, scratch_folder(spark, "code"))
        folder.create_file("salesmart-tasks.zip", buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri}/salesmart-tasks.zip")
    _prepared_contexts.add(spark.sparkContext)


def stored_result(
    transform: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a multi-step transform to run eagerly and keep only its result on disk.

    Each step's shuffle files are deleted as soon as its table is written, so peak disk usage is
    that of the largest step. The transform's first argument must be a DataFrame.
    """

    @wraps(transform)
    def wrapper(df: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        with settings(df.sparkSession, _EARLY_SHUFFLE_CLEANUP):
            return materialize_with_cleanup(lambda: transform(df, *args, **kwargs))

    return wrapper


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that takes non-empty batches and yields column dicts."""
    prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        outputs = func(batch for batch in batches if len(batch))
        return _coalesce_small_batches(
            pa.RecordBatch.from_pydict(columns, arrow_schema) for columns in outputs
        )

    return df.mapInArrow(process_partition, spark_schema)


def map_rows(
    df: DataFrame, func: Callable[[Batches], Iterable[dict]], schema: str
) -> DataFrame:
    """Like ``map_batches``, for a function that yields one row at a time."""

    def to_columns(rows: list[dict]) -> Columns:
        return {name: [row[name] for row in rows] for name in rows[0]}

    def process_partition(batches: Batches) -> Iterator[Columns]:
        buffer, buffered_bytes = [], 0
        for row in func(batches):
            buffer.append(row)
            buffered_bytes += _ROW_OVERHEAD_BYTES + sum(map(length_hint, row.values()))
            if buffered_bytes >= _OUTPUT_BYTES:
                yield to_columns(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield to_columns(buffer)

    return map_batches(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Columns | None],
    schema: str,
) -> DataFrame:
    """Group by an integer key and apply ``func`` to each group. The caller must bound group sizes.

    Unlike ``applyInArrow``, this sends many small groups to Python in one batch.
    """

    def process_partition(batches: Batches) -> Iterable[Columns]:
        return filter(None, map(func, _iter_groups(batches, key)))

    partitioned_df = df.repartition(
        fixed_partition_count(df.sparkSession), key
    ).sortWithinPartitions(key)
    return map_batches(partitioned_df, process_partition, schema)


def limit_batch_bytes(
    batches: Batches, column: str, max_bytes: int = 1 << 20
) -> Batches:
    """Split batches to about ``max_bytes`` of a text column each. One long text may exceed this."""
    for batch in batches:
        yield from sliced(
            batch, pc.binary_length(batch[column]).fill_null(0).to_numpy(), max_bytes
        )


def sliced(
    batch: pa.RecordBatch, row_sizes: np.ndarray, max_bytes: int
) -> list[pa.RecordBatch]:
    """Split a batch into evenly sized slices of about ``max_bytes``, based on ``row_sizes``."""
    ends = np.cumsum(row_sizes + _ROW_OVERHEAD_BYTES)
    return _split_by_label(batch, (ends - 1) * round(ends[-1] / max_bytes) // ends[-1])


def _split_by_label(batch: pa.RecordBatch, labels: np.ndarray) -> list[pa.RecordBatch]:
    offsets = [0, *(np.flatnonzero(labels[1:] != labels[:-1]) + 1).tolist(), len(batch)]
    return [batch.slice(start, end - start) for start, end in zip(offsets, offsets[1:])]


def _iter_groups(batches: Batches, key: str) -> Batches:
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        groups = _split_by_label(batch, batch[key].to_numpy())
        yield from groups[:-1]
        carryover = groups[-1:]
    yield from carryover


def _coalesce_small_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += (
            batch.get_total_buffer_size() + _ROW_OVERHEAD_BYTES * batch.num_columns
        )
        if buffered_bytes >= _OUTPUT_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)

"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss, allows column pruning downstream,
and gives the optimizer accurate size statistics for choosing join strategies.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from salesmart.session import is_local
from salesmart.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Must be set outside local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-"))
    return spark.sparkContext.getCheckpointDir()


class _TempFolder(Folder):
    """A new temporary folder that is deleted on application exit unless discarded earlier."""

    def __init__(self, spark: SparkSession, purpose: str):
        super().__init__(
            spark, f"{shared_folder(spark)}/salesmart-{purpose}-{uuid4().hex}"
        )
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def discard(self) -> None:
        self._files.cancelDeleteOnExit(self._location)
        self._files.delete(self._location, True)


_temp_folders: ContextVar[list[_TempFolder]] = ContextVar("temporary_tables")
_folder_by_table: WeakKeyDictionary[DataFrame, _TempFolder] = WeakKeyDictionary()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that is deleted on application exit, and return its path."""
    return _TempFolder(spark, purpose).path


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write ``rows`` to temporary Parquet files and read them back, in ``spark`` if set."""
    spark = spark or rows.sparkSession
    folder = _TempFolder(spark, "table")
    _temp_folders.get([]).append(folder)
    rows.write.mode("append").parquet(folder.path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _folder_by_table[materialized_df] = folder
    return materialized_df


def free_materialized(*tables: DataFrame) -> None:
    """Delete the files backing DataFrames from ``materialize``. They cannot be read afterwards."""
    for df in tables:
        _folder_by_table.pop(df).discard()


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete all tables materialized within the block or decorated job.

    Use this around work that writes its results, since DataFrames built on those tables cannot be
    read after the block exits.
    """
    folders: list[_TempFolder] = []
    token = _temp_folders.set(folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for folder in folders:
            folder.discard()


def materialize_with_cleanup(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate tables it created."""
    with temporary_tables():
        result_df = materialize(build_fn())
        _temp_folders.get().remove(_folder_by_table[result_df])
    _temp_folders.get([]).append(_folder_by_table[result_df])
    return result_df

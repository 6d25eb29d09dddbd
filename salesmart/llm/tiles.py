"""Pairwise comparison within buckets of any size, without materializing the pairs as rows.

A large bucket is hash-partitioned into blocks. Each pair of blocks forms one *tile*, which a task
processes as a matrix of bounded size. A cheap first pass over a tile records candidate pairs as one
bitmap per member; only members of a candidate pair are then joined with their full data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, expr, lit, sequence, sign, when

from salesmart.llm.arrays import to_binary_column, to_matrix
from salesmart.llm.skew import hash_to_block, with_group_values
from salesmart.llm.tasks import Columns

CANDIDATE_SCHEMA = "tile long, node long, slot int, partners binary"


def replicate_to_tiles(
    members_df: DataFrame, load: Column, settled: Column | None = None
) -> DataFrame:
    """Replicate rows with ``bucket`` and ``node`` to their tiles, adding ``tile`` and ``side``.

    ``load`` is the fraction of a block's capacity that a row uses. A bucket's ``settled`` members
    need not be compared with each other, so their blocks are paired only with unsettled blocks.
    """
    settled = lit(False) if settled is None else settled
    sized_df = with_group_values(
        members_df,
        ["bucket"],
        "node",
        having=col("load") > 1,
        load=F.sum(load),
        open_blocks=ceil(F.sum(when(settled, 0).otherwise(load))),
        settled_blocks=ceil(F.sum(when(settled, load).otherwise(0))),
    ).fillna({"open_blocks": 1, "settled_blocks": 0})

    open_blocks = col("open_blocks")
    in_settled_block = settled & (col("settled_blocks") > 0)
    block = when(
        in_settled_block, open_blocks + hash_to_block("node", "settled_blocks")
    ).otherwise(hash_to_block("node", open_blocks))
    num_tiles = when(in_settled_block, open_blocks).otherwise(
        open_blocks + col("settled_blocks")
    )
    return (
        sized_df.filter(open_blocks > 0)
        .withColumn("block", block)
        .withColumn("other", explode(sequence(lit(0), num_tiles - 1)))
        .select(
            *members_df.columns,
            expr("xxhash64(bucket, least(block, other), greatest(block, other))").alias(
                "tile"
            ),
            sign(col("block") - col("other")).cast("byte").alias("side"),
        )
        .drop("bucket")
    )


def tile_pair_mask(tile: pa.RecordBatch) -> np.ndarray:
    """Return a boolean matrix of the pairs assigned to this tile, each once, lower node first."""
    nodes = tile["node"].to_numpy()
    sides = tile["side"].to_numpy()
    return (nodes[:, None] < nodes) & (sides[:, None] == -sides)


def marks(
    tile: pa.RecordBatch, left_rows: np.ndarray, right_rows: np.ndarray
) -> Columns | None:
    """Build a ``CANDIDATE_SCHEMA`` row per member of the given pairs, or None without pairs."""
    if not len(left_rows):
        return None
    members = np.union1d(left_rows, right_rows)
    adjacency = np.zeros((len(members), len(members)), bool)
    adjacency[
        np.searchsorted(members, left_rows), np.searchsorted(members, right_rows)
    ] = True
    return {
        "tile": tile["tile"].take(members),
        "node": tile["node"].take(members),
        "slot": np.arange(len(members)),
        "partners": to_binary_column(np.packbits(adjacency | adjacency.T, axis=1)),
    }


def candidate_pair_mask(batch: pa.RecordBatch) -> np.ndarray:
    """Return a boolean matrix of the candidate pairs among rows of one tile, lower node first."""
    nodes = batch["node"].to_numpy()
    slots = batch["slot"].to_numpy()
    adjacency = np.unpackbits(to_matrix(batch["partners"]), axis=1).view(bool)
    return adjacency[:, slots] & (nodes[:, None] < nodes)

"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to give equal blocks the same integer id
(``name``). Adjacent ids are then paired and each pair is assigned an id, until one id is left per
document. Ids come from comparing contents, so two documents share an id only if their texts are
equal: hash collisions cannot merge them. The texts are shuffled once; later levels shuffle two
integers per pair and halve the row count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    spark_partition_id,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from salesmart.llm.documents import WHITESPACE_CHARS, text_key, select_texts
from salesmart.llm.skew import with_group_values
from salesmart.llm.tasks import Batches, Columns, map_batches, stored_result
from salesmart.operators.joins import union_all
from salesmart.sources.scratch import materialize

_DOCUMENT_KEY = ["doc_id", "text_key"]
_RANK_BITS = 32


def _rank_partition(batches: Batches) -> Iterator[Columns]:
    """Dense-rank the values of a sorted partition, starting from 1.

    Also emits an ``edge`` row per distinct value in the partition's first and last ``route``.
    """
    prev_value = pa.nulls(1, pa.binary())
    rank = 0
    first_key = None
    boundary_rows: list[dict] = []
    for batch in batches:
        values, keys = batch["value"].cast(pa.binary()), batch["route"].to_numpy()
        is_new = pc.not_equal(
            values, pa.concat_arrays([prev_value, values[:-1]])
        ).fill_null(True)
        is_new = is_new.to_numpy(zero_copy_only=False)
        ranks = rank + np.cumsum(is_new)
        value_ids = batch["slice"].to_numpy().astype(np.int64) << _RANK_BITS | ranks
        yield dict(zip(batch.schema.names, batch)) | {
            "name": value_ids,
            "edge": pa.nulls(len(batch)),
        }

        first_key = keys[0] if first_key is None else first_key
        boundary_keys = [first_key, keys[-1]]
        boundary_rows = [
            row for row in boundary_rows if row["route"] in boundary_keys
        ] + [
            {"route": keys[i], "name": [value_ids[i]], "edge": [values[i].as_py()]}
            for i in np.flatnonzero(is_new & np.isin(keys, boundary_keys))
        ]
        prev_value, rank = values[-1:], ranks[-1]
    yield from (
        dict.fromkeys(batch.schema.names, [None]) | row for row in boundary_rows
    )


def assign_value_ids(df: DataFrame, partition_key: Column) -> DataFrame:
    """Replace the binary ``value`` column with an integer id, ``name``, per distinct value.

    Rows are sorted by ``partition_key``, any integer derived from the value alone, then by value.
    The key only keeps the range bounds small; it does not determine equality. Range partitions are
    balanced, even if that splits a run of equal values, and each partition assigns ids on its own.
    Values that may span partitions are then remapped to their smallest id. Every row also gets a
    unique ``row`` id.
    """
    passthrough_df = df.drop("value")
    sorted_df = (
        df.withColumns({"route": partition_key, "origin": spark_partition_id()})
        .repartitionByRange("route", xxhash64(*passthrough_df.columns, "origin"))
        .sortWithinPartitions("route", "value")
        .withColumn("slice", spark_partition_id())
    )
    schema = f"{passthrough_df.schema.toNullable().toDDL()}, name long, edge binary"
    ranked_df = materialize(
        map_batches(sorted_df, _rank_partition, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    min_id = F.min("name").over(Window.partitionBy("edge")).alias("lowest")
    id_mapping = ranked_df.filter(col("edge").isNotNull()).select("name", min_id)
    return (
        ranked_df.filter(col("edge").isNull())
        .join(broadcast(id_mapping), "name", "left")
        .select(
            *passthrough_df.columns, "row", coalesce("lowest", "name").alias("name")
        )
    )


def _normalise_whitespace(text_col: str) -> Column:
    """Collapse whitespace runs to one space and encode as UTF-8. The regex skips single spaces."""
    return regexp_replace(
        text_col, rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " "
    ).cast("binary")


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Split each text into blocks at ``position`` 0 to ``last``. Block 0 holds the text digest."""
    position = col("position")
    return (
        select_texts(docs)
        .select("doc_id", text_key(), _normalise_whitespace("text").alias("bytes"))
        .withColumn("last", expr(f"int((length(bytes) - 1) DIV {block_bytes:d})"))
        .withColumn("position", explode(sequence(lit(0), "last")))
        .select(
            *_DOCUMENT_KEY,
            "last",
            "position",
            when(position == 0, sha2("bytes", 256)).alias("text_sha256"),
            substring("bytes", position * block_bytes + 1, block_bytes).alias("value"),
        )
    )


def _pair_adjacent_ids(level_ids: DataFrame) -> DataFrame:
    """Concatenate adjacent ids into the next level's values, padding an unpaired id with 0."""
    left, right = (
        unhex(lpad(F.hex(F.max(expr(f"if(position % 2 = {side}, name, 0)"))), 16, "0"))
        for side in (0, 1)
    )
    parent_cols = [
        shiftright(column, 1).alias(column) for column in ("last", "position")
    ]
    return level_ids.groupBy(*_DOCUMENT_KEY, *parent_cols).agg(
        concat(left, right).alias("value")
    )


@stored_result
def find_exact_duplicates(docs: DataFrame, /, block_bytes: int = 2048) -> DataFrame:
    """Group rows of ``doc_id`` and ``text`` whose texts are equal after whitespace normalisation.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's smallest id),
    ``group_size``, ``kept``, ``text_sha256`` of the normalised text, and ``text_key``.

    A null text is treated as empty. Exactly one row per group is kept, even among identical rows;
    its id is null only if every id in the group is null.
    """
    partition_key = xxhash64("value")
    blocks = level_ids = assign_value_ids(
        _split_into_blocks(docs, block_bytes), partition_key
    )
    max_level = (blocks.agg(F.max("last")).first()[0] or 0).bit_length()
    content_id_dfs = []
    for level in range(max_level + 1):
        if level:
            level_ids = assign_value_ids(
                _pair_adjacent_ids(level_ids.filter("last > 0")), partition_key
            )
        content_id = (col("name") * (max_level + 1) + level).alias("final_name")
        content_id_dfs.append(
            level_ids.filter("last = 0").select(*_DOCUMENT_KEY, content_id)
        )

    doc_rows = blocks.filter("position = 0").select(
        *_DOCUMENT_KEY, "text_sha256", "row"
    )
    combined_df = doc_rows.unionByName(
        union_all(content_id_dfs), allowMissingColumns=True
    )
    docs_with_content_id = with_group_values(
        combined_df.withColumn("document", struct(*_DOCUMENT_KEY)),
        ["document"],
        "row",
        identity=F.max("final_name"),
    ).filter(col("row").isNotNull())

    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *_DOCUMENT_KEY, "row")
    grouped_df = with_group_values(
        materialize(docs_with_content_id.select(*doc_rows.columns, "identity")),
        ["identity"],
        "row",
        first=F.min(sort_key),
        group_size=count("*"),
    )
    return grouped_df.select(
        "doc_id",
        col("first.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("first.row")).alias("kept"),
        "text_sha256",
        "text_key",
    )

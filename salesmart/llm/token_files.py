"""Token ids stored as fixed-length sequences in Arrow stream files, for training data loaders.

``shards/*.arrows`` hold the documents concatenated in ``doc_id`` order and split into sequences:

===================  ====================================================================
``input_ids``        Fixed-size list of 16-bit ids, or 32-bit ids for a larger vocabulary
``attention_mask``   Fixed-size list of bits; false on the padding at the end of a shard
``doc_ids``          The documents that end in this sequence
``doc_ends``         The end offset of each of those documents within the sequence
===================  ====================================================================

Any Arrow reader can stream a shard. The ``manifest`` table also stores each record batch's offset,
so ``TokenSequences`` can seek to any sequence without reading or copying the others.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from salesmart.llm.arrays import (
    to_binary_column,
    to_list_column,
    offsets_to_row_indices,
    unpack_column,
)
from salesmart.llm.documents import text_key, select_texts
from salesmart.llm.files import create_file, open_file
from salesmart.llm.tasks import (
    Batches,
    Columns,
    limit_batch_bytes,
    map_batches,
    map_rows,
)
from salesmart.llm.tokens import BATCH_BYTES, broadcast_vocabulary, encoder_for
from salesmart.session import fixed_partition_count
from salesmart.sources.folders import Folder

_SHARD_SCHEMA = (
    "shard int, file string, tokens long, sequences long,"
    " batch_sequences array<long>, batch_offsets array<long>"
)


class _ShardWriter:
    """Packs a stream of documents into sequences and records the offset of each record batch."""

    def __init__(
        self, sink: pa.NativeFile, length: int, id_dtype: type[np.unsignedinteger]
    ):
        self._sink, self._length = sink, length
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_dtype), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            }
        )
        self._stream = pa.ipc.new_stream(sink, self._schema)
        self._ids = np.empty(0, id_dtype)
        self._doc_ids = pa.array([], pa.int64())
        self._doc_ends = np.empty(0, np.int64)
        self.summary = {
            "tokens": 0,
            "sequences": 0,
            "batch_sequences": [],
            "batch_offsets": [],
        }

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._doc_ends = np.concatenate([self._doc_ends, offsets[1:] + len(self._ids)])
        self._ids = np.concatenate([self._ids, ids.astype(self._ids.dtype)])
        self._write(len(self._ids) // self._length * self._length)

    def close(self) -> None:
        self._write(len(self._ids))
        self._stream.close()

    def _write(self, num_tokens: int) -> None:
        if not num_tokens:
            return
        padding = (0, -num_tokens % self._length)
        ids = np.pad(self._ids[:num_tokens], padding)
        mask = np.pad(np.ones(num_tokens, bool), padding)
        list_offsets = np.searchsorted(
            self._doc_ends, np.arange(0, len(ids) + 1, self._length), "right"
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(ids, self._length),
            pa.FixedSizeListArray.from_arrays(mask, self._length),
            to_list_column(self._doc_ids, list_offsets),
            to_list_column(
                ((self._doc_ends - 1) % self._length + 1).astype(np.int32), list_offsets
            ),
        ]
        # The stream does not write its schema until the first batch is written.
        self.summary["batch_offsets"].append(
            self._sink.tell() or self._schema.serialize().size
        )
        self.summary["batch_sequences"].append(self.summary["sequences"])
        self._stream.write_batch(pa.record_batch(columns, schema=self._schema))
        self.summary["tokens"] += num_tokens
        self.summary["sequences"] += len(ids) // self._length
        self._ids = self._ids[num_tokens:]
        self._doc_ids = self._doc_ids[list_offsets[-1] :]
        self._doc_ends = self._doc_ends[list_offsets[-1] :] - num_tokens


def write_token_files(
    docs_df: DataFrame,
    path: str,
    length: int,
    end_id: int,
    tokenizer_path: str | None = None,
) -> None:
    """Encode ``doc_id`` and ``text`` into sequences of ``length`` token ids, one shard per task.

    Every document ends with ``end_id``; a null or empty text encodes to that id alone. Null
    ``doc_id`` values sort first. Rows with a duplicate ``doc_id`` are all written, ordered by text
    hash. Fails if the output folder already has a manifest.
    """
    folder_uri = Folder(docs_df.sparkSession, path).uri
    vocabulary = broadcast_vocabulary(docs_df.sparkSession, tokenizer_path)

    def write_shard(batches: Batches) -> Iterator[dict]:
        if (first_batch := next(batches, None)) is None:
            return
        encoder = encoder_for(vocabulary.value)
        id_dtype = np.uint16 if max(encoder.size - 1, end_id) < 1 << 16 else np.uint32
        file_name, sink = create_file(folder_uri, "shards", ".arrows")
        with sink:
            writer = _ShardWriter(sink, length, id_dtype)
            for batch in limit_batch_bytes(
                chain([first_batch], batches), "text", BATCH_BYTES
            ):
                writer.add(batch["doc_id"], *encoder.encode(batch["text"], end_id))
            writer.close()
        yield {
            "shard": first_batch["shard"][0].as_py(),
            "file": file_name,
            **writer.summary,
        }

    sort_keys = ["doc_id", "text_key", "origin"]
    sorted_df = (
        select_texts(docs_df)
        .select("*", text_key(), spark_partition_id().alias("origin"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text", spark_partition_id().alias("shard"))
    )
    cumulative_window = Window.orderBy("shard")
    manifest_df = map_rows(sorted_df, write_shard, _SHARD_SCHEMA).withColumns(
        {
            "first_token": F.sum("tokens").over(cumulative_window) - col("tokens"),
            "first_sequence": F.sum("sequences").over(cumulative_window)
            - col("sequences"),
        }
    )
    manifest_df.write.parquet(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per shard, with its file and its token and sequence counts and offsets."""
    return spark.read.parquet(f"{path}/manifest")


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the shards back as documents with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, excluding padding. ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    folder_uri = Folder(spark, path).uri

    def read_shard(file_name: str, start: int) -> Iterator[Columns]:
        carryover = np.empty(0, "<u4")
        with open_file(folder_uri, file_name) as source:
            for batch in pa.ipc.open_stream(source):
                ends, list_offsets = unpack_column(batch["doc_ends"])
                ends = (
                    ends
                    + offsets_to_row_indices(list_offsets)
                    * batch["input_ids"].type.list_size
                )
                doc_offsets = np.concatenate([[0], ends + len(carryover)])
                unpadded_ids = (
                    batch["input_ids"]
                    .flatten()
                    .filter(batch["attention_mask"].flatten())
                )
                ids = np.concatenate([carryover, unpadded_ids.to_numpy()], dtype="<u4")
                yield {
                    "doc_id": batch["doc_ids"].flatten(),
                    "start": start + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids": to_binary_column(ids, doc_offsets),
                }
                carryover, start = ids[doc_offsets[-1] :], start + doc_offsets[-1]

    def read_shards(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from read_shard(shard["file"], shard["first_token"])

    shards_df = read_manifest(spark, path).select("file", "first_token")
    partitioned_df = shards_df.repartitionByRange(
        fixed_partition_count(spark), "first_token"
    )
    return map_batches(
        partitioned_df,
        read_shards,
        "doc_id long, start long, n_tokens long, ids binary",
    )


class TokenSequences(Sequence):
    """Random access to the ids and mask of every sequence, as views of the memory-mapped files.

    Spark is needed only to read the manifest; instances can be sent to data loader workers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path).uri
        self._shards = read_manifest(spark, path).toArrow().sort_by("shard").to_pylist()

    def __len__(self) -> int:
        return sum(
            shard["first_sequence"] + shard["sequences"] for shard in self._shards[-1:]
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        index = range(len(self))[index]
        next_shard_index = bisect_right(
            self._shards, index, key=lambda shard: shard["first_sequence"]
        )
        shard = self._shards[next_shard_index - 1]
        index -= shard["first_sequence"]
        batch_index = bisect_right(shard["batch_sequences"], index) - 1
        with open_file(self._folder, shard["file"]) as source:
            schema = pa.ipc.read_schema(pa.ipc.read_message(source))
            source.seek(shard["batch_offsets"][batch_index])
            batch = pa.ipc.read_record_batch(pa.ipc.read_message(source), schema)
        row = index - shard["batch_sequences"][batch_index]
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

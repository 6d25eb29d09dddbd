"""TF-IDF weights of word shingles, with document frequencies counted over the whole corpus.

A corpus has as many shingles as words, so they are never exploded into Spark rows. Texts are
partitioned into *chunks* and the shingle hash range into *buckets*; the number of each scales with
the corpus, so their sizes stay bounded. Each chunk sends each bucket one packed array of its
distinct shingles with their partial counts, and receives the global counts in the same order. A
shingle that occurs in every document therefore costs only one entry per chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod

from salesmart.llm.arrays import (
    to_binary_column,
    counts_to_offsets,
    concat_ranges,
    mix_hash64,
    unpack_column,
)
from salesmart.llm.tasks import Batches, Columns, limit_batch_bytes, map_batches
from salesmart.llm.words import Words
from salesmart.session import fixed_partition_count

_TEXT_BYTES_PER_CHUNK = 4 << 20
_TEXT_BYTES_PER_BUCKET = 8 << 20
# A bucket holds about 2 ** 20 shingles, so this many low-order hash bytes distinguish them.
_SHUFFLED_HASH_BYTES = 6


class _Postings(NamedTuple):
    """A chunk's (text, shingle, frequency) postings. ``shingles`` indexes sorted ``distinct``."""

    distinct: np.ndarray
    texts: np.ndarray
    shingles: np.ndarray
    frequencies: np.ndarray


def _hash_words(batches: Batches, width: int) -> Iterator[Columns]:
    """Deduplicate texts within a task and yield their 32-bit word hashes, padded to ``width``."""
    seen: set[int] = set()
    for batch in limit_batch_bytes(batches, "text"):
        nodes = batch["node"].to_numpy().tolist()
        unseen_rows = {node: row for row, node in enumerate(nodes) if node not in seen}
        seen.update(unseen_rows)
        batch = batch.take(pa.array(unseen_rows.values(), pa.int64()))
        words = Words(batch["text"].to_pylist())
        counts = np.diff(words.bounds)
        offsets = counts_to_offsets(np.maximum(counts, width))
        padded = np.zeros(offsets[-1], np.uint32)
        padded[concat_ranges(offsets[:-1], counts)] = words.hashes >> 32
        columns = {"node": batch["node"], "words": to_binary_column(padded, offsets)}
        yield {name: column.filter(counts > 0) for name, column in columns.items()}


def _unpack_numeric(
    column: pa.ChunkedArray, dtype: type[np.number]
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = unpack_column(column.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _build_postings(chunk: pa.Table, width: int) -> _Postings:
    words, offsets = _unpack_numeric(chunk["words"], np.uint32)
    hashes = np.zeros(len(words) - width + 1, np.uint64)
    for shift in range(width):
        hashes = mix_hash64(hashes + words[shift : shift + len(hashes)])
    counts = np.diff(offsets) - width + 1
    distinct, shingles = np.unique(
        hashes[concat_ranges(offsets[:-1], counts)], return_inverse=True
    )
    shingles += np.repeat(np.arange(len(counts)) << 32, counts)
    pairs, frequencies = np.unique(shingles, return_counts=True)
    return _Postings(distinct, pairs >> 32, pairs & 0xFFFFFFFF, frequencies)


def _compute_partial_counts(chunk: pa.Table, width: int, buckets: int) -> pa.Table:
    postings = _build_postings(chunk, width)
    bucket, sizes = np.unique(
        (postings.distinct >> 32) * buckets >> 32, return_counts=True
    )
    offsets = counts_to_offsets(sizes)
    low_bytes = (
        postings.distinct.astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, :_SHUFFLED_HASH_BYTES]
    )
    return pa.table(
        {
            "chunk": pa.repeat(chunk["chunk"][0], len(bucket)),
            "bucket": bucket.astype(np.int32),
            "hashes": to_binary_column(
                low_bytes.ravel(), offsets * _SHUFFLED_HASH_BYTES
            ),
            "counts": to_binary_column(
                np.bincount(postings.shingles).astype(np.float32), offsets
            ),
        }
    )


def _merge_partial_counts(bucket: pa.Table) -> pa.Table:
    counts, offsets = _unpack_numeric(bucket["counts"], np.float32)
    hashes = np.zeros((len(counts), 8), np.uint8)
    hashes[:, :_SHUFFLED_HASH_BYTES] = _unpack_numeric(bucket["hashes"], np.uint8)[
        0
    ].reshape(-1, _SHUFFLED_HASH_BYTES)
    shingles = np.unique(hashes.view(np.uint64).ravel(), return_inverse=True)[1]
    totals = np.bincount(shingles, counts).astype(np.float32)[shingles]
    return bucket.select(["chunk", "bucket"]).append_column(
        "counts", to_binary_column(totals, offsets)
    )


def _compute_tfidf_weights(
    chunk: pa.Table,
    totals: pa.Table,
    width: int,
    num_texts: int,
    idf_floor: float,
    min_shared: float,
) -> pa.Table:
    postings = _build_postings(chunk, width)
    doc_freqs = _unpack_numeric(totals.sort_by("bucket")["counts"], np.float32)[0][
        postings.shingles
    ]
    idf = 1 - np.log1p(doc_freqs) / np.log1p(num_texts)
    weights = postings.frequencies * (idf_floor + (1 - idf_floor) * idf)
    total_weight = np.bincount(postings.texts, weights)
    unshared_weight = np.bincount(postings.texts, weights * (doc_freqs == 1))
    text_mask = total_weight - unshared_weight >= min_shared * total_weight

    posting_mask = text_mask[postings.texts] & (doc_freqs > 1)
    sizes = np.bincount(postings.texts[posting_mask], minlength=len(chunk))[text_mask]
    nodes = chunk["node"].to_numpy()[text_mask]
    starts = counts_to_offsets(sizes)[:-1]
    shingles = np.insert(
        postings.distinct[postings.shingles[posting_mask]], starts, nodes.view("u8")
    )
    weights = np.insert(
        weights[posting_mask], starts, unshared_weight[text_mask]
    ).astype(np.float32)
    offsets = counts_to_offsets(sizes + 1)
    return pa.table(
        [
            nodes,
            to_binary_column(shingles, offsets),
            to_binary_column(weights, offsets),
        ],
        names=["node", "shingles", "weights"],
    )


def build_shingle_vectors(
    texts_df: DataFrame,
    sizes_df: DataFrame,
    width: int,
    idf_floor: float,
    min_shared: float = 0.0,
) -> DataFrame:
    """Build one sparse vector (``shingles``, ``weights``) per distinct ``node`` in ``texts_df``.

    ``sizes_df`` holds the ``bytes`` of each ``node``. Given ``N`` distinct texts and a shingle with
    document frequency ``df``, each occurrence has weight ``ln((1 + N) / (1 + df)) / ln(1 + N)``,
    scaled to lie between ``idf_floor`` and 1.

    Shingles unique to a text are merged into its vector's first entry, which does not affect
    similarities. Texts that share less than ``min_shared`` of their weight cannot reach that
    similarity with any other text and are dropped, as are texts without words.
    """
    spark = texts_df.sparkSession
    num_partitions = fixed_partition_count(texts_df.sparkSession)
    num_texts, total_bytes = (
        sizes_df.distinct().agg(count("*"), F.sum(col("bytes") + 8 * width)).first()
    )
    num_chunks, num_buckets = (
        max(
            2 * spark.sparkContext.defaultParallelism,
            (total_bytes or 0) // target_bytes,
        )
        for target_bytes in (_TEXT_BYTES_PER_CHUNK, _TEXT_BYTES_PER_BUCKET)
    )
    by_chunk = (
        map_batches(
            texts_df, partial(_hash_words, width=width), "node long, words binary"
        )
        .withColumn("chunk", pmod("node", lit(num_chunks)).cast("int"))
        .repartitionById(num_partitions, "chunk")
        .dropDuplicates(["chunk", "node"])
        .groupBy("chunk")
    )
    totals_df = (
        by_chunk.applyInArrow(
            lambda chunk: _compute_partial_counts(chunk, width, num_buckets),
            "chunk int, bucket int, hashes binary, counts binary",
        )
        .repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_merge_partial_counts, "chunk int, bucket int, counts binary")
        .repartitionById(num_partitions, "chunk")
    )
    return by_chunk.cogroup(totals_df.groupBy("chunk")).applyInArrow(
        lambda chunk, totals: _compute_tfidf_weights(
            chunk, totals, width, num_texts, idf_floor, min_shared
        ),
        "node long, shingles binary, weights binary",
    )


def unpack_vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack rows from ``build_shingle_vectors`` into shingles, weights and offsets."""
    shingles, offsets = unpack_column(batch["shingles"])
    return (
        shingles.view(np.uint64),
        unpack_column(batch["weights"])[0].view(np.float32),
        offsets // 8,
    )

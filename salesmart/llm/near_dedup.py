"""Near-duplicate detection using improved consistent weighted sampling (Ioffe, 2010).

The probability that two texts match on a MinHash sample equals their weighted Jaccard similarity
over TF-IDF shingles. Texts that match on an entire LSH band are candidates, and a candidate pair is
linked only after its similarity has been verified against the full vectors.

Verification runs in two passes, so that a cluster of a million near duplicates avoids all-pairs
comparison without losing any links. The first pass compares each text within one or two
size-limited blocks of related texts, which connects almost all duplicates. The second checks every
candidate pair that still spans two components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    struct,
    substring,
    xxhash64,
)

from salesmart.llm.arrays import (
    to_binary_column,
    counts_to_offsets,
    to_matrix,
    concat_ranges,
    mix_hash64,
)
from salesmart.llm.components import connected_components, with_component
from salesmart.llm.documents import text_key, select_texts
from salesmart.llm.shingles import unpack_vectors, build_shingle_vectors
from salesmart.llm.skew import hash_to_block, with_group_values
from salesmart.llm.tasks import Batches, Columns, map_batches, map_groups, stored_result
from salesmart.llm.tiles import (
    CANDIDATE_SCHEMA,
    candidate_pair_mask,
    marks,
    tile_pair_mask,
    replicate_to_tiles,
)
from salesmart.sources.scratch import materialize

_TEXTS_PER_BLOCK = 256
_SHINGLES_PER_BLOCK = 1 << 18
_SHINGLES_PER_BATCH = 512
# Skip verification if a pair's matching sample count is more than this many standard deviations
# below the count expected at the threshold.
_MARGIN_STDDEVS = 4.5
_ROUNDING_TOLERANCE = 1e-7
_EDGE_SCHEMA = "node long, component long"


@cache
def _hash_family(num_samples: int) -> tuple[np.ndarray, np.ndarray]:
    masks, multipliers = np.random.default_rng(0).integers(
        0, 1 << 32, (2, 5, num_samples, 1), "u4"
    )
    return masks, multipliers | 1


def compute_weighted_minhash(
    shingles: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Return a weighted MinHash signature: the hash of each sample's (shingle, step) pair."""
    masks, multipliers = _hash_family(num_samples)
    shingles = shingles[weights > 0]
    log_weights = np.log(weights[weights > 0], dtype=np.float32)
    seeds = mix_hash64(shingles + np.arange(5, dtype=np.uint64)[:, None, None]).astype(
        np.uint32
    )
    min_log_a = np.full(num_samples, np.inf)
    signature = np.zeros(num_samples, np.uint64)
    for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
        chunk = slice(start, start + _SHINGLES_PER_BATCH)
        bits = ((seeds[..., chunk] ^ masks) * multipliers >> 8) | 1
        uniform = bits.view(np.int32).astype(np.float32) * np.float32(2.0**-24)
        r = -np.log(uniform[0] * uniform[1])
        c = -np.log(uniform[2] * uniform[3])
        beta = uniform[4]
        steps = np.floor(log_weights[chunk] / r + beta)
        log_a = np.log(c) - r * (steps - beta + 1)

        min_idx = np.arange(num_samples), log_a.argmin(axis=1)
        hashes = mix_hash64(
            shingles[chunk][min_idx[1]]
            + steps[min_idx].astype(np.int64).view(np.uint64)
        )
        signature = np.where(log_a[min_idx] < min_log_a, hashes, signature)
        min_log_a = np.minimum(min_log_a, log_a[min_idx])
    return signature


@dataclass(frozen=True)
class _MinHashSearch:
    """Executor-side sketching, candidate generation and verification for MinHash LSH."""

    threshold: float
    bands: int
    band_samples: int

    @property
    def samples(self) -> int:
        return self.bands * self.band_samples

    def sketch(self, batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            shingles, weights, offsets = unpack_vectors(batch)
            sketches = np.empty((len(batch), self.samples), np.uint16)
            for row, span in enumerate(map(slice, offsets, offsets[1:])):
                sketches[row] = compute_weighted_minhash(
                    shingles[span], weights[span], self.samples
                )
            total_weights = np.add.reduceat(weights, offsets[:-1], dtype=np.float64)
            yield {
                "node": batch["node"],
                "sketch": to_binary_column(sketches),
                "whole": total_weights,
                "shared": total_weights - weights[offsets[:-1]],
                "fill": np.clip(
                    np.diff(offsets) / _SHINGLES_PER_BLOCK, 1 / _TEXTS_PER_BLOCK, 1
                ),
            }

    def link_block(self, block: pa.RecordBatch) -> Columns | None:
        left, right, _ = self._candidates(block, np.tri(len(block), k=-1, dtype=bool).T)
        return self._verify(block, block["node"].to_numpy(), left, right)

    def screen_tile(self, tile: pa.RecordBatch) -> Columns | None:
        """Flag unresolved candidate pairs, each only in its first matching band."""
        components = tile["component"].to_numpy()
        blocks = tile["first_block"].to_numpy()
        unresolved = (
            tile_pair_mask(tile)
            & (components[:, None] != components)
            & (blocks[:, None] != blocks)
        )
        left, right, first_band = self._candidates(tile, unresolved)
        is_first_band = first_band == tile["band"][0].as_py()
        return marks(tile, left[is_first_band], right[is_first_band])

    def link_tile(self, tile: pa.RecordBatch) -> Columns | None:
        return self._verify(
            tile, tile["component"].to_numpy(), *np.nonzero(candidate_pair_mask(tile))
        )

    def _reaches(
        self, intersection: np.ndarray, combined_weight: np.ndarray
    ) -> np.ndarray:
        return intersection >= self.threshold * (combined_weight - intersection)

    def _candidates(
        self, batch: pa.RecordBatch, pair_mask: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return pairs that share a band and could meet the threshold, with the first such band."""
        totals = batch["whole"].to_numpy()
        shared = batch["shared"].to_numpy()
        is_feasible = self._reaches(
            np.minimum.outer(shared, shared), np.add.outer(totals, totals)
        )
        left, right = np.nonzero(pair_mask & is_feasible)
        sketches = to_matrix(batch["sketch"]).view(np.uint16)
        matches = sketches[left] == sketches[right]
        band_matches = matches.reshape(-1, self.bands, self.band_samples).all(axis=2)
        expected = self.samples * self.threshold
        min_matches = expected - _MARGIN_STDDEVS * math.sqrt(
            expected * (1 - self.threshold)
        )
        is_candidate = band_matches.any(axis=1) & (
            matches.sum(axis=1) >= math.floor(min_matches)
        )
        return (
            left[is_candidate],
            right[is_candidate],
            band_matches[is_candidate].argmax(axis=1),
        )

    def _verify(
        self,
        batch: pa.RecordBatch,
        components: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> Columns | None:
        """Merge components by exact weighted Jaccard similarity, skipping connected pairs."""
        if not len(left):
            return None
        shingles, weights, offsets = unpack_vectors(batch)
        vocabulary, shingle_ids = np.unique(shingles, return_inverse=True)
        totals = np.add.reduceat(weights, offsets[:-1], dtype=np.float64)
        sizes = np.diff(offsets)
        merged = components.copy()
        dense = np.zeros(len(vocabulary))
        left_rows, pair_starts = np.unique(left, return_index=True)
        for row, candidates in zip(left_rows, np.split(right, pair_starts[1:])):
            if not len(candidates := candidates[merged[candidates] != merged[row]]):
                continue
            span = slice(*offsets[row : row + 2])
            right_idx = concat_ranges(offsets[candidates], sizes[candidates])
            dense[shingle_ids[span]] = weights[span]
            overlap = np.minimum(dense[shingle_ids[right_idx]], weights[right_idx])
            dense[shingle_ids[span]] = 0
            intersection = np.add.reduceat(
                overlap, counts_to_offsets(sizes[candidates])[:-1]
            )
            matches = candidates[
                self._reaches(intersection, totals[row] + totals[candidates])
            ]
            linked_components = merged[np.append(matches, row)]
            merged[(merged[:, None] == linked_components).any(axis=1)] = (
                linked_components.min()
            )
        return {
            "node": components[merged != components],
            "component": merged[merged != components],
        }


def _find_shared_buckets(sketches_df: DataFrame, search: _MinHashSearch) -> DataFrame:
    """Return the members of LSH buckets with multiple nodes, with the minimum node as ``head``."""
    band_bytes = 2 * search.band_samples
    bucket_keys = [
        xxhash64(lit(band), substring("sketch", band * band_bytes + 1, band_bytes))
        for band in range(search.bands)
    ]
    members_df = sketches_df.select(
        "node", "fill", posexplode(array(*bucket_keys)).alias("band", "bucket")
    )
    with_head_df = with_group_values(
        members_df,
        ["bucket"],
        "node",
        col("size") > 1,
        size=count("*"),
        head=F.min("node"),
    )
    return materialize(with_head_df.filter(col("head").isNotNull()).drop("size"))


def _assign_initial_blocks(buckets: DataFrame) -> DataFrame:
    """Group nodes by minimum ``head``. Large groups are hashed twice so their blocks overlap."""
    min_head_df = buckets.groupBy("node", "fill").agg(F.min("head").alias("head"))
    sized_df = with_group_values(
        min_head_df, ["head"], "node", blocks=ceil(F.sum("fill"))
    )
    first, second = (
        xxhash64("head", hash_to_block("node", "blocks", salt)) for salt in (1, 2)
    )
    block_ids = array_distinct(array(first, second))
    return materialize(
        sized_df.select("node", first.alias("first_block"), block_ids.alias("blocks"))
    )


def _build_unresolved_tiles(
    buckets: DataFrame, states_df: DataFrame, sketches_df: DataFrame
) -> DataFrame:
    """Tile buckets that still span components, marking each one's largest component as settled."""
    members_df = with_group_values(
        buckets.join(states_df, "node"),
        ["bucket"],
        "node",
        having=col("is_open"),
        is_open=expr(
            "min(component) < max(component) AND min(first_block) < max(first_block)"
        ),
        largest=F.max(struct("group_size", "component"))["component"],
    )
    unresolved_df = materialize(
        members_df.filter("is_open").join(sketches_df.drop("fill"), "node")
    )
    return replicate_to_tiles(
        unresolved_df, col("fill"), settled=col("component") == col("largest")
    )


def _cluster_similar_texts(vectors_df: DataFrame, search: _MinHashSearch) -> DataFrame:
    schema = "node long, sketch binary, whole double, shared double, fill double"
    sketches_df = materialize(map_batches(vectors_df, search.sketch, schema))
    buckets_df = _find_shared_buckets(sketches_df, search)

    blocks_df = _assign_initial_blocks(buckets_df)
    members_df = blocks_df.join(sketches_df, "node").join(vectors_df, "node")
    members_df = members_df.withColumn("block", explode("blocks")).drop("blocks")
    components_df = connected_components(
        map_groups(members_df, "block", search.link_block, _EDGE_SCHEMA)
    )

    states_df = with_component(blocks_df.drop("blocks"), components_df)
    states_df = materialize(
        with_group_values(states_df, ["component"], "node", group_size=count("*"))
    )
    tiles_df = _build_unresolved_tiles(buckets_df, states_df, sketches_df)
    candidates_df = materialize(
        map_groups(tiles_df, "tile", search.screen_tile, CANDIDATE_SCHEMA)
    )
    joined_df = with_component(candidates_df, components_df).join(vectors_df, "node")
    return connected_components(
        map_groups(joined_df, "tile", search.link_tile, _EDGE_SCHEMA).union(
            components_df
        )
    )


@stored_result
def find_near_duplicates(
    docs: DataFrame,
    /,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 25,
    band_samples: int = 5,
    idf_floor: float = 0.5,
) -> DataFrame:
    """Cluster rows of ``doc_id`` and ``text`` into connected components of similar texts.

    Returns one row per input row: ``doc_id``, ``class_id`` (the cluster's minimum id),
    ``class_size``, ``kept`` and ``text_key``. Exactly one row per cluster is kept, even among
    duplicate rows; its id is null only if every id in the cluster is null.

    Words are lowercased runs of letters and digits. A text shorter than ``shingle_words`` is one
    shingle. A text without words, such as a null or empty one, matches only its exact duplicates.
    Exact duplicates, identified by a 64-bit hash, count once in the document frequencies.

    The default bands find a pair at the threshold with probability 0.99995. ``idf_floor`` is the
    weight of a shingle present in every text, relative to the rarest. Without a floor, the content
    shared by a large cluster of near duplicates would be outweighed by their small differences.
    """
    search = _MinHashSearch(threshold - _ROUNDING_TOLERANCE, bands, band_samples)
    texts_df = select_texts(docs).withColumn("node", text_key())
    metadata_df = materialize(
        texts_df.select(
            "doc_id", "node", octet_length("text").cast("long").alias("bytes")
        ).withColumn("row", monotonically_increasing_id())
    )
    sizes_df = metadata_df.select("node", "bytes")
    vectors_df = build_shingle_vectors(
        texts_df, sizes_df, shingle_words, idf_floor, search.threshold
    )
    components_df = _cluster_similar_texts(materialize(vectors_df), search)

    canonical = F.min(
        struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "node", "row")
    )
    labelled_df = materialize(with_component(metadata_df, components_df))
    clusters_df = with_group_values(
        labelled_df, ["component"], "row", first=canonical, size=count("*")
    )
    return clusters_df.select(
        "doc_id",
        col("first.doc_id").alias("class_id"),
        col("size").alias("class_size"),
        (col("row") == col("first.row")).alias("kept"),
        col("node").alias("text_key"),
    )

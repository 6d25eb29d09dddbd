"""Find near-duplicate embeddings, using binary codes to select pairs for exact verification.

1. Cluster nearly identical vectors into small *balls*. By the triangle inequality all members of a
   ball are linked, so large groups of duplicates are counted without pairwise comparison. Most
   balls are singletons.
2. Bucket the ball centres with banded random-hyperplane LSH. Only binary codes are shuffled to
   the buckets.
3. Keep each pair in a bucket as a candidate unless the confidence bound on its estimated
   similarity rules out a link.
4. Compute the exact angle of each candidate pair. Either all members of the two balls are linked,
   none are, or the result is ambiguous and the members are compared pairwise.

Tasks return counts and component labels, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    xxhash64,
)

from salesmart.llm.arrays import (
    to_binary_column,
    counts_to_offsets,
    to_list_column,
    to_matrix,
)
from salesmart.llm.binary_codes import QuantizedVectors, encode
from salesmart.llm.components import connected_components, merge_labels, with_component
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

_VECTORS_PER_BLOCK = 512
_VECTORS_PER_BUCKET = 256
_VECTORS_PER_BALL = 1024
_CELL_BITS = 32
_MIN_BAND_BITS = 4
# Safety margin in radians for the triangle inequality, as small angles have large rounding errors.
_ANGLE_MARGIN = 1e-6

_CODES_SCHEMA = (
    "node long, radius double, signs binary, factor float, levels binary, step float"
)
_NEIGHBOUR_STATS_SCHEMA = "node long, gain long, component long"


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length in double precision, avoiding overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _batch_by_dimension(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield small batches of same-dimension embeddings along with their unit vectors."""
    for batch in batches:
        dims = batch["embedding"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            indices = np.flatnonzero(dims == dim)
            for start in range(0, len(indices), _VECTORS_PER_BALL):
                rows = batch.take(indices[start : start + _VECTORS_PER_BALL])
                yield rows, _l2_normalise(to_matrix(rows["embedding"]))


def _compute_pair_cosines(
    rows: pa.RecordBatch, pair_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return both row indices and the exact cosine similarity of each pair in ``pair_mask``."""
    unit_vectors = _l2_normalise(to_matrix(rows["embedding"]))
    cosines = [
        unit_vectors[row_mask] @ vector
        for vector, row_mask in zip(unit_vectors, pair_mask)
    ]
    return *np.nonzero(pair_mask), np.concatenate(cosines)


@dataclass(frozen=True)
class _EmbeddingSearch:
    """Parameters and executor-side steps of the similarity search."""

    threshold: float
    confidence: float
    seed: int

    @property
    def angle(self) -> float:
        return math.acos(self.threshold)

    def _band_keys(self, unit_vectors: np.ndarray, bands: int, bits: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, bands, bits])
        sign_bits = (
            unit_vectors @ rng.standard_normal((unit_vectors.shape[1], bands * bits))
            > 0
        )
        return sign_bits.reshape(-1, bands, bits) @ (1 << np.arange(bits)) + (
            unit_vectors.shape[1] << bits
        )

    def cells(self, batches: Batches) -> Iterator[Columns]:
        for rows, unit_vectors in _batch_by_dimension(batches):
            cell = self._band_keys(unit_vectors, 1, _CELL_BITS).ravel()
            yield {"row": rows["row"], "cell": cell, "embedding": rows["embedding"]}

    def gather_ball(self, rows: pa.RecordBatch) -> Columns:
        """Cluster the vectors near the centroid into one ball; the rest become singleton balls."""
        ids = rows["row"].to_numpy()
        vectors = to_matrix(rows["embedding"])
        unit_vectors = _l2_normalise(vectors)
        centroid = unit_vectors.mean(axis=0, keepdims=True).astype(vectors.dtype)
        angles = (
            np.arccos((unit_vectors @ _l2_normalise(centroid)[0]).clip(-1, 1))
            + _ANGLE_MARGIN
        )
        in_ball = angles <= self.angle / 3
        sizes = np.r_[in_ball.sum(), np.ones((~in_ball).sum(), int)]
        members = np.r_[np.sort(ids[in_ball]), ids[~in_ball]]
        offsets = counts_to_offsets(sizes[sizes > 0])
        return {
            "node": members[offsets[:-1]],
            "members": to_list_column(members, offsets),
            "radius": np.r_[angles[in_ball].max(initial=0), np.zeros(len(sizes) - 1)][
                sizes > 0
            ],
            "embedding": to_list_column(
                np.vstack([centroid, vectors[~in_ball]])[sizes > 0]
            ),
        }

    def code(self, batches: Batches, bands: int, bits: int) -> Iterator[Columns]:
        for rows, unit_vectors in _batch_by_dimension(batches):
            codes = encode(unit_vectors, self.seed)
            yield codes._asdict() | {
                "node": rows["node"],
                "radius": rows["radius"],
                "signs": to_binary_column(codes.signs),
                "levels": to_binary_column(codes.levels),
                "keys": to_list_column(self._band_keys(unit_vectors, bands, bits)),
            }

    def screen_tile(self, tile: pa.RecordBatch) -> Columns | None:
        """Select candidate pairs from the binary codes, each only in its first matching band."""
        radius = tile["radius"].to_numpy().astype(np.float32)
        min_cosine = np.cos(
            np.minimum(np.add.outer(radius, radius) + self.angle, math.pi)
        )
        signs = to_matrix(tile["signs"])
        levels = to_matrix(tile["levels"])
        codes = QuantizedVectors(
            signs, tile["factor"].to_numpy(), levels, tile["step"].to_numpy()
        )
        upper_bounds = codes.estimates() + self.confidence * codes.deviations(
            min_cosine.clip(0)
        )
        left, right = np.nonzero(tile_pair_mask(tile) & (upper_bounds >= min_cosine))
        for keys in to_matrix(tile["keys"]).T[: tile["band"][0].as_py()]:
            keys_differ = keys[left] != keys[right]
            left = left[keys_differ]
            right = right[keys_differ]
        return marks(tile, left, right)

    def _settle_balls(self, tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate ball pairs that are fully linked and those that are ambiguous."""
        left, right, cosines = _compute_pair_cosines(tile, candidate_pair_mask(tile))
        radius = tile["radius"].to_numpy()
        angles = np.arccos(cosines.clip(-1, 1))
        radius_sum = radius[left] + radius[right]
        is_linked = np.where(
            radius_sum == 0,
            cosines >= self.threshold,
            angles + radius_sum <= self.angle,
        )
        is_ambiguous = (
            ~is_linked & (radius_sum > 0) & (angles - radius_sum <= self.angle)
        )
        pairs = np.stack([left, right])
        return pairs[:, is_linked], pairs[:, is_ambiguous]

    def link_balls(self, tile: pa.RecordBatch) -> Columns | None:
        return _compute_neighbour_stats(
            tile, tile["size"].to_numpy(), *self._settle_balls(tile)[0]
        )

    def mark_doubtful(self, tile: pa.RecordBatch) -> Columns | None:
        has_nonzero_radius = tile["radius"].to_numpy().any()
        return marks(tile, *self._settle_balls(tile)[1]) if has_nonzero_radius else None

    def link_members(self, tile: pa.RecordBatch) -> Columns | None:
        left, right, cosines = _compute_pair_cosines(
            tile, tile_pair_mask(tile) & candidate_pair_mask(tile)
        )
        is_linked = cosines >= self.threshold
        return _compute_neighbour_stats(
            tile, np.ones(len(tile), int), left[is_linked], right[is_linked]
        )


def _compute_neighbour_stats(
    tile: pa.RecordBatch, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Columns | None:
    """Return each linked node's neighbouring vector count and component label within the tile."""
    if not len(left):
        return None
    nodes = tile["node"].to_numpy()
    counts = np.bincount(
        np.r_[left, right], sizes[np.r_[right, left]], len(tile)
    ).astype(np.int64)
    columns = {
        "node": nodes,
        "gain": counts,
        "component": merge_labels(nodes, left, right),
    }
    return {name: column[counts > 0] for name, column in columns.items()}


def _build_ball_cover(vectors: DataFrame, search: _EmbeddingSearch) -> DataFrame:
    """Cluster valid vectors into balls, each with ``node``, ``members``, ``radius`` and centre."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_vectors = vectors.filter(
        is_finite & exists("embedding", lambda value: value != 0)
    )
    embedding_ddl = f"embedding {dict(vectors.dtypes)['embedding']}"
    cells = map_batches(
        valid_vectors, search.cells, f"row long, cell long, {embedding_ddl}"
    )
    cells = with_group_values(
        cells, ["cell"], "row", col("crowd") > 1, crowd=count("*")
    )

    block = xxhash64(
        "cell", hash_to_block("row", ceil(col("crowd") / _VECTORS_PER_BALL))
    )
    shared_cells = cells.filter(col("crowd").isNotNull()).withColumn("block", block)
    schema = f"node long, members array<long>, radius double, {embedding_ddl}"
    singletons = cells.filter("crowd IS NULL").select(
        "row", array("row"), lit(0.0), "embedding"
    )
    return materialize(
        map_groups(shared_cells, "block", search.gather_ball, schema).union(singletons)
    )


def _find_candidate_balls(
    balls: DataFrame, search: _EmbeddingSearch, recall: float
) -> DataFrame:
    """Find candidate ball pairs with LSH.

    Larger inputs use more bits per band to keep buckets small, and more bands to maintain recall.
    """
    bits = max(_MIN_BAND_BITS, (balls.count() // _VECTORS_PER_BUCKET).bit_length())
    miss_prob = 1 - (1 - search.angle / math.pi) ** bits
    bands = math.ceil(math.log(1 - recall) / math.log(miss_prob)) if miss_prob else 1
    encode_balls = partial(search.code, bands=bands, bits=bits)
    codes = materialize(
        map_batches(
            balls.drop("members"), encode_balls, f"{_CODES_SCHEMA}, keys array<long>"
        )
    )
    members = codes.select("*", posexplode("keys").alias("band", "bucket"))
    members = members.withColumn("bucket", xxhash64("band", "bucket"))
    tiles = replicate_to_tiles(members, lit(1 / _VECTORS_PER_BLOCK))
    return materialize(map_groups(tiles, "tile", search.screen_tile, CANDIDATE_SCHEMA))


@stored_result
def find_similar_vectors(
    embeddings: DataFrame,
    /,
    threshold: float = 0.9,
    recall: float = 0.999,
    confidence: float = 4.5,
    seed: int = 0,
) -> DataFrame:
    """Link rows of ``vec_id`` and ``embedding`` whose cosine similarity is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the
    connected component) and ``kept`` (whether the two ids are equal). There are no false positives
    in double precision. A pair exactly at the threshold shares a bucket with probability
    ``recall``, and is pruned if its similarity is underestimated by ``confidence`` standard
    deviations; more similar pairs are much less likely to be missed.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Vectors of different dimensions are not linked to each other. Duplicate rows count as separate
    vectors. ``component_id`` is null only if every id in the component is null.
    """
    search = _EmbeddingSearch(threshold, confidence, seed)
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vectors = materialize(
        embeddings.select(
            monotonically_increasing_id().alias("row"),
            col("vec_id").cast("long"),
            col("embedding").cast("array<float>" if is_float32 else "array<double>"),
        )
    )
    balls = _build_ball_cover(vectors, search).withColumn("size", size("members"))
    members = balls.select("node", "size", explode("members").alias("row"))

    candidates = _find_candidate_balls(balls, search, recall).join(
        balls.drop("members"), "node"
    )
    ball_stats = materialize(
        map_groups(candidates, "tile", search.link_balls, _NEIGHBOUR_STATS_SCHEMA)
    )
    ambiguous_members = materialize(
        map_groups(candidates, "tile", search.mark_doubtful, CANDIDATE_SCHEMA)
        .join(members, "node")
        .selectExpr("tile AS bucket", "row AS node", "slot", "partners")
    )
    tiles = replicate_to_tiles(ambiguous_members, lit(1 / _VECTORS_PER_BLOCK))
    tiles = tiles.join(vectors.selectExpr("row AS node", "embedding"), "node")
    member_stats = materialize(
        map_groups(tiles, "tile", search.link_members, _NEIGHBOUR_STATS_SCHEMA)
    )

    edges = (
        ball_stats.union(member_stats).drop("gain").union(members.select("row", "node"))
    )
    ball_link_counts = ball_stats.groupBy("node").agg(F.sum("gain").alias("gain"))
    link_counts = (
        members.join(ball_link_counts, "node", "left")
        .selectExpr("row AS node", "size - 1 + coalesce(gain, 0) AS gain")
        .union(member_stats.drop("component"))
        .groupBy("node")
        .agg(F.sum("gain").alias("n_links"))
    )
    nodes = vectors.selectExpr("row AS node", "vec_id").join(
        link_counts, "node", "left"
    )
    nodes = materialize(with_component(nodes, connected_components(edges)))
    return with_group_values(
        nodes, ["component"], "node", component_id=F.min("vec_id")
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        "component_id",
        col("vec_id").eqNullSafe(col("component_id")).alias("kept"),
    )

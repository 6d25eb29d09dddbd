"""Binary codes give unbiased cosine estimates, and similar pairs match a brute-force search."""

import numpy as np
import pytest

from salesmart.llm.binary_codes import encode
from salesmart.llm.embedding_dedup import find_similar_vectors
from tests.llm.support import reference_components, with_clashing_columns
from tests.support import table


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vectors_at_cosine(rng, vectors, cosines):
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = units(noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors)
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def run_embedding_dedup(spark, rows, element_type="float"):
    embeddings_df = table(
        spark, f"vec_id long, embedding array<{element_type}>", list(rows)
    ).repartition(3)
    result_df = find_similar_vectors(with_clashing_columns(embeddings_df))
    return [tuple(row) for row in result_df.orderBy("vec_id").collect()]


def brute_force_adjacency(vectors):
    normalized = units(vectors.astype(np.float32).astype(np.float64))
    return (normalized @ normalized.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


@pytest.mark.parametrize(
    ("dimensions", "cosine"), [(3, 0.9), (64, 0.9), (64, 0.2), (100, 0.6)]
)
def test_estimates_are_unbiased_and_within_error_bound(dimensions, cosine):
    axis = np.eye(dimensions)[0]
    pair = np.stack(
        [axis, random_vectors_at_cosine(np.random.default_rng(0), axis, cosine)]
    )
    codes = [encode(pair, seed) for seed in range(400)]
    errors = [
        ((code.estimates() - cosine) / code.deviations(cosine))[0, 1] for code in codes
    ]
    assert abs(np.mean(errors)) < 0.15 and 0.7 < np.std(errors) < 1.1
    assert np.abs(errors).max() < 4.5


def test_high_recall_and_no_false_positives_near_threshold(spread_spark):
    rng = np.random.default_rng(1)
    base_vectors = units(rng.standard_normal((3000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            random_vectors_at_cosine(
                rng, base_vectors, rng.uniform(0.89, 0.91, (3000, 1))
            ),
        ]
    )
    expected = brute_force_adjacency(vectors).sum(axis=1)
    actual = np.array(
        [
            row[1]
            for row in run_embedding_dedup(spread_spark, enumerate(vectors.tolist()))
        ]
    )
    assert (actual <= expected).all() and actual.sum() >= 0.99 * expected.sum() > 2500


def test_dense_sparse_and_chained_clusters_match_brute_force(spread_spark):
    rng = np.random.default_rng(2)
    centres = units(rng.standard_normal((3, 1, 64)))
    chain = [centres[2]]
    for _ in range(60):
        chain.append(random_vectors_at_cosine(rng, chain[-1], 0.95))
    vectors = np.vstack(
        [
            centres[0].repeat(1200, axis=0) * rng.uniform(0.1, 10, (1200, 1)),
            random_vectors_at_cosine(rng, centres[0].repeat(600, axis=0), 0.996),
            random_vectors_at_cosine(rng, centres[0].repeat(40, axis=0), 0.903),
            random_vectors_at_cosine(rng, centres[1].repeat(1100, axis=0), 0.955),
            *chain,
            rng.standard_normal((300, 64)),
        ]
    )
    adjacency = brute_force_adjacency(vectors)
    _, degrees, components, kept_flags = zip(
        *run_embedding_dedup(spread_spark, enumerate(vectors.tolist()))
    )
    assert (degrees <= adjacency.sum(axis=1)).all() and sum(
        degrees
    ) >= 0.999 * adjacency.sum()
    assert sum(degrees[1800:1840]) >= 0.95 * adjacency[1800:1840].sum()
    assert list(components) == reference_components(
        len(adjacency), np.argwhere(np.triu(adjacency)).tolist()
    )
    assert list(kept_flags) == [
        vec_id == component for vec_id, component in enumerate(components)
    ]


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (None, [1.0, 0.1]),
    ]
    rows += [
        (22, [1.0, 0.0, 0.0]),
        (23, [-1.0, 0.0]),
        (24, [0.0, 1.0]),
        (24, [0.0, 1.0]),
    ]
    assert run_embedding_dedup(spark, rows, "double") == [
        (None, 2, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 0, 22, True),
        (23, 0, 23, True),
        (24, 1, 24, True),
        (24, 1, 24, True),
    ]


def test_empty_input(spark):
    assert run_embedding_dedup(spark, []) == []

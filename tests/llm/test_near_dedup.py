"""Near-duplicate detection matches a brute-force weighted Jaccard comparison of all pairs."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import octet_length

from salesmart.llm.near_dedup import find_near_duplicates, compute_weighted_minhash
from salesmart.llm.shingles import build_shingle_vectors
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    reference_components,
)
from tests.support import table


def tf_idf(texts, floor=0.5):
    counts = {}
    for text in texts:
        words = re.findall(r"[^\W_]+", text.lower())
        starts = range(max(len(words) - 4, bool(words)))
        counts[text] = Counter(" ".join(words[start : start + 5]) for start in starts)
    doc_freqs = Counter(shingle for shingles in counts.values() for shingle in shingles)
    scale = (1 - floor) / math.log(1 + len(counts))
    idf = {
        key: floor + scale * math.log((1 + len(counts)) / (1 + n))
        for key, n in doc_freqs.items()
    }
    return [
        {shingle: n * idf[shingle] for shingle, n in counts[text].items()}
        for text in texts
    ]


def weighted_jaccard(left, right):
    intersection = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
    return intersection and intersection / (
        sum(left.values()) + sum(right.values()) - intersection
    )


@pytest.mark.parametrize("features", [3, 40, 1500])
def test_minhash_collision_rate_matches_weighted_jaccard(features):
    rng, errors = np.random.default_rng(features), []
    for _ in range(60):
        keys = rng.integers(0, 1 << 64, features, np.uint64)
        left = rng.exponential(2, features)
        right = left * rng.choice([0.3, 1, 1, 1, 2], features)
        right[0] = 0
        similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
        collision_rate = np.mean(
            compute_weighted_minhash(keys, left, 125)
            == compute_weighted_minhash(keys, right, 125)
        )
        errors.append(
            (collision_rate - similarity)
            / math.sqrt(similarity * (1 - similarity) / 125)
        )
    assert abs(np.mean(errors)) < 0.4 and 0.7 < np.std(errors) < 1.3


def test_shingle_vector_similarities_match_corpus_wide_tf_idf(spread_spark):
    footer = generate_text("footer", 30)
    texts = [
        f"{replace_random_words(generate_text(n % 5, 40), n % 4, n)} {footer} {footer * (n % 2)}"
        for n in range(40)
    ]
    texts = sorted(set(texts)) + ["Two words", "two, WORDS!"]
    texts_df = table(
        spread_spark, "node long, text string", list(enumerate(texts)) * 2
    ).repartition(4)
    sizes_df = texts_df.select("node", octet_length("text").alias("bytes"))
    actual = {
        row.node: dict(
            zip(np.frombuffer(row.shingles, "u8"), np.frombuffer(row.weights, "f4"))
        )
        for row in build_shingle_vectors(
            texts_df, sizes_df, width=5, idf_floor=0.1
        ).collect()
    }
    expected = tf_idf(texts, floor=0.1)
    for i, j in combinations(range(len(texts)), 2):
        similarity = weighted_jaccard(expected[i], expected[j])
        assert weighted_jaccard(actual[i], actual[j]) == pytest.approx(
            similarity, abs=1e-5
        )


def test_skewed_and_chained_clusters_match_brute_force(spread_spark):
    base = generate_text("hot", 120)
    footer = generate_text("footer", 60)
    texts = [replace_random_words(base, 1 + n % 4, n) for n in range(700)] + [
        base
    ] * 100
    texts += [f"{generate_text(n, 50)} {footer}" for n in range(100)]
    texts += [
        replace_random_words(generate_text(n // 2, 150), n % 2 * (n % 7), n)
        for n in range(400, 560)
    ]
    texts.append(generate_text("chain", 200))
    for step in range(40):
        texts.append(replace_random_words(texts[-1], 3, step))

    vectors = tf_idf(texts)
    pairs = combinations(range(len(texts)), 2)
    edges = (
        (i, j) for i, j in pairs if weighted_jaccard(vectors[i], vectors[j]) >= 0.8
    )
    components = reference_components(len(texts), edges)
    sizes = Counter(components)
    assert 300 < sizes[0] < 800 and sizes[components[-1]] == 41

    actual_df = find_near_duplicates(documents(spread_spark, enumerate(texts))).drop(
        "text_key"
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        (doc_id, root, sizes[root], doc_id == root)
        for doc_id, root in enumerate(components)
    ]


def test_edge_case_rows_and_very_long_texts(spark):
    long_text = generate_text("long", 100_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "ONE!"),
        (21, "?!"),
        (None, "one"),
        (None, "no id"),
    ]
    rows += [
        (30, long_text),
        (31, replace_random_words(long_text, 500, 0)),
        (32, long_text[:300_000] + generate_text(1, 50_000)),
    ]
    rows += [(40, "twice"), (40, "twice"), (40, "the same id")]
    actual = find_near_duplicates(documents(spark, rows)).collect()
    assert len(actual) == len(rows)
    dropped = Counter((row.doc_id, row.class_id) for row in actual if not row.kept)
    assert dropped == Counter([(1, 0), (20, 4), (None, 4), (31, 30), (40, 40)])


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0

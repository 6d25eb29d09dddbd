"""Tests for market basket analysis and product identity groups against brute-force results."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from salesmart.analytics.baskets import (
    Baskets,
    find_frequent_itemsets,
    find_frequent_pairs,
    cross_join_patterns,
    product_centrality,
)
from salesmart.analytics.catalogue import product_identity_groups
from salesmart.session import fixed_partition_count
from tests.support import assert_same_rows, table


def create_order_lines(spark, baskets):
    items = [(f"O-{i}", item) for i, basket in enumerate(baskets) for item in basket]
    nulls_and_duplicates = [(None, "P-001"), ("O-1", None), *items[:20]]
    return table(
        spark, "order_id string, product_id string", items + nulls_and_duplicates
    )


@pytest.fixture(scope="module")
def orders():
    """Generate many small baskets with frequent itemsets, plus three large overlapping baskets."""
    rng = random.Random(4)
    catalogue = [f"P-{i:03d}" for i in range(420)]
    popular = [rng.sample(catalogue[:7], rng.randrange(1, 6)) for _ in range(150)]
    long_tail = [rng.sample(catalogue, rng.randrange(1, 4)) for _ in range(150)]
    bulk = [rng.sample(catalogue, size) for size in (300, 280, 270)]
    return [sorted(basket) for basket in [*popular, *long_tail, *bulk, ["P-alone"]]]


@pytest.mark.parametrize("bulk_baskets", [0, 2, 63])
@pytest.mark.parametrize("min_orders", [1, 3])
def test_pair_counts_are_independent_of_bulk_limit(
    spark, orders, bulk_baskets, min_orders
):
    pair_counts = Counter(pair for basket in orders for pair in combinations(basket, 2))
    item_counts = Counter(product for basket in orders for product in basket)
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_orders
    ]
    baskets = Baskets.of(create_order_lines(spark, orders), bulk_baskets)
    assert_same_rows(find_frequent_pairs(baskets, min_orders).collect(), expected)


def test_finds_frequent_itemsets_of_every_size(spark, orders):
    expected, itemsets = [], [(product,) for product in sorted(set().union(*orders))]
    orders_by_item = {
        s[0]: {n for n, basket in enumerate(orders) if s[0] in basket} for s in itemsets
    }
    while itemsets:
        candidates = [
            (*itemset, item)
            for itemset in itemsets
            for item in orders_by_item
            if item > itemset[-1]
        ]
        support = {
            s: len(set.intersection(*(orders_by_item[p] for p in s)))
            for s in candidates
        }
        itemsets = [
            itemset for itemset in candidates if support[itemset] * 50 >= len(orders)
        ]
        expected += [
            ("|".join(itemset), len(itemset), support[itemset]) for itemset in itemsets
        ]
    assert max(size for _, size, _ in expected) >= 4
    itemsets_df = find_frequent_itemsets(
        Baskets.of(create_order_lines(spark, orders)), min_share=Fraction(1, 50)
    )
    assert_same_rows(itemsets_df.collect(), expected)


@pytest.mark.parametrize("bulk_baskets", [0, 2, 63])
def test_centrality_matches_power_iteration_on_all_pairs(
    spark, orders, bulk_baskets, monkeypatch
):
    if bulk_baskets == 2:
        monkeypatch.setattr("salesmart.analytics.baskets.MAX_BROADCAST_SCORES", 0)
    weights = defaultdict(Counter)
    for a, b in (pair for basket in orders for pair in permutations(basket, 2)):
        weights[a][b] += 1
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(6):
        contributions = {
            product: scores[product] / weights[product].total() for product in weights
        }
        scores = {
            product: 0.15 / len(weights)
            + 0.85 * sum(contributions[neighbour] * n for neighbour, n in edges.items())
            for product, edges in weights.items()
        }
    centrality_df = product_centrality(
        Baskets.of(create_order_lines(spark, orders), bulk_baskets), iterations=6
    )
    assert_same_rows(
        centrality_df.collect(),
        [(p, len(weights[p]), score) for p, score in scores.items()],
    )


def test_full_catalogue_order_is_not_expanded_into_pairs(spark):
    """Generating all five billion pairs for this order would take hours."""
    lines_df = spark.range(100_000).select(
        lit("bulk").alias("order_id"), col("id").cast("string").alias("product_id")
    )
    baskets = Baskets.of(
        lines_df.union(create_order_lines(spark, [["1", "2"], ["1", "2"]]))
    )
    assert find_frequent_pairs(baskets, 3).collect() == [("1", "2", 3, 3, 3)]
    centrality_df = product_centrality(baskets, iterations=1)
    min_neighbours, total_score = centrality_df.agg(
        F.min("neighbours"), F.sum("score")
    ).first()
    assert (min_neighbours, total_score) == (99_999, pytest.approx(1))


def test_overlapping_large_orders_do_not_cause_partition_skew(spark, monkeypatch):
    monkeypatch.setattr("salesmart.analytics.baskets._TILE_SIDE", 100)
    incidence = np.random.default_rng(6).random((24, 800)) < np.linspace(0.05, 0.6, 800)
    baskets = Baskets.of(
        create_order_lines(
            spark, [map(str, np.flatnonzero(order)) for order in incidence]
        )
    )
    neighbourhood_sizes = (incidence.T @ incidence).sum(axis=1)
    neighbours_df = product_centrality(baskets, iterations=1).select(
        "product_id", "neighbours"
    )
    assert dict(neighbours_df.collect()) == {
        str(product): n - 1 for product, n in enumerate(neighbourhood_sizes) if n
    }

    patterns_df = (
        baskets.items.join(baskets.products, "product_id")
        .groupBy("bit", "bits")
        .count()
    )
    partition_sizes = dict(
        cross_join_patterns(patterns_df).groupBy(spark_partition_id()).count().collect()
    )
    assert max(partition_sizes.values()) < 2 * sum(
        partition_sizes.values()
    ) / fixed_partition_count(spark)


def test_identity_groups_handle_long_chains_and_skewed_names(spark):
    product_ids = [f"P-{i:03d}" for i in random.Random(5).sample(range(200), 200)]
    chain_rows = [
        (product, f"name {n + step}")
        for n, product in enumerate(product_ids)
        for step in (0, 1)
    ]
    hot_key_rows = [(f"Q-{i:04d}", "Sundries") for i in range(3000)]
    isolated_rows = [
        ("R-1", None),
        ("R-2", "Only"),
        ("R-2", "only"),
        (None, "Sundries"),
    ]
    lines_df = table(
        spark,
        "product_id string, product_name string",
        chain_rows + hot_key_rows + isolated_rows + chain_rows,
    )
    expected = [(product, "P-000", 200, 201) for product in product_ids]
    expected += [(product, "Q-0000", 3000, 1) for product, _ in hot_key_rows]
    expected += [("R-1", "R-1", 1, 0), ("R-2", "R-2", 1, 2)]
    assert_same_rows(product_identity_groups(lines_df).collect(), expected)

"""Tests for salted aggregation, tiling and connected components on skewed keys."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from salesmart.llm.components import connected_components, merge_labels
from salesmart.llm.skew import with_group_values
from salesmart.llm.tiles import tile_pair_mask, replicate_to_tiles
from tests.llm.support import reference_components
from tests.support import assert_same_rows, table


def test_group_values_match_window_aggregate_without_partition_skew(spread_spark):
    df = spread_spark.range(4000).withColumn("key", expr("if(id < 3000, 0, id DIV 2)"))
    actual_df = with_group_values(df, ["key"], "id", total=F.sum("id"))
    expected_df = df.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    assert_same_rows(actual_df.collect(), expected_df.collect())
    partition_sizes = Counter(
        row[0] for row in actual_df.select(spark_partition_id(), "total").collect()
    )
    assert max(partition_sizes.values()) < 1500


def test_bounded_tiles_cover_each_unresolved_pair_once(spread_spark):
    members_df = spread_spark.range(300).selectExpr(
        "id AS node", "if(id < 290, 0, 1) AS bucket"
    )
    tiles = replicate_to_tiles(
        members_df, lit(1 / 20), settled=col("node") < 200
    ).toArrow()
    pair_counts = Counter()
    for key in tiles["tile"].unique():
        [tile] = (
            tiles.filter(pc.equal(tiles["tile"], key)).combine_chunks().to_batches()
        )
        assert len(tile) <= 65
        pair_counts.update(
            map(
                tuple,
                tile["node"].to_numpy()[np.argwhere(tile_pair_mask(tile))].tolist(),
            )
        )
    unresolved_pairs = [pair for pair in combinations(range(290), 2) if pair[1] >= 200]
    assert pair_counts == Counter(
        [*unresolved_pairs, *combinations(range(290, 300), 2)]
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((399, leaf) for leaf in range(100, 400))]
    edges += [tuple(rng.choices(range(400, 700), k=2)) for _ in range(150)]
    expected = reference_components(700, edges)
    assert merge_labels(np.arange(700), *np.array(edges).T).tolist() == expected
    actual = dict(
        connected_components(table(spark, "one long, other long", edges)).collect()
    )
    assert actual == {node: root for node, root in enumerate(expected) if node != root}

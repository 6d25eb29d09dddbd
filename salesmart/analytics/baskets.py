"""Market basket analysis. A basket is the set of products in one order.

A single bulk order can contain most of the catalogue and would dominate pair generation, so the
largest baskets are encoded as bitmasks instead of being expanded into pairs. Each bulk basket is
assigned one bit, and each product has a bitmask of the bulk baskets that contain it. Two products
co-occur in ``bit_count(a & b)`` bulk baskets. Results are exact and include baskets of every size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    element_at,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from salesmart.operators.joins import salted_join, splittable, union_all
from salesmart.session import fixed_partition_count
from salesmart.sources.scratch import free_materialized, materialize

# One basket per bit of a long, excluding the sign bit.
MAX_BULK_BASKETS = 63
# Non-bulk baskets above this size are split into blocks to count their pairs in parallel.
_BLOCK_SIZE = 256
# Approximate number of bitmasks per tile side when cross joining a bulk basket's bitmasks.
_TILE_SIDE = 1024
# Broadcast threshold: scores for this many products take tens of megabytes.
MAX_BROADCAST_SCORES = 1_000_000
# Salt buckets for the skewed join that propagates a bulk basket's score to its products.
_HUB_SALT_BUCKETS = 32
_ITERATIONS_PER_CHECKPOINT = 5


@dataclass(frozen=True)
class Baskets:
    """Materialized basket items and per-product statistics.

    ``items``: ``order_id``, ``product_id``, the basket's ``size`` and its ``bit`` (0 unless bulk).
    ``products``: ``product_id``, ``orders`` (order count), ``bits`` (bulk basket bitmask),
    ``strength`` (the number of other items across its baskets) and ``node`` (a numeric surrogate
    key that is cheaper to shuffle).
    """

    items: DataFrame
    products: DataFrame

    @classmethod
    def of(cls, lines: DataFrame, num_bulk_baskets: int = MAX_BULK_BASKETS) -> Baskets:
        has_keys = isnotnull("order_id") & isnotnull("product_id")
        items = lines.filter(has_keys).select("order_id", "product_id").distinct()
        basket_sizes = items.groupBy("order_id").agg(F.count("*").alias("size"))
        largest_first = [desc("size"), "order_id"]
        size_rank = row_number().over(Window.orderBy(*largest_first))
        bit = call_function("shiftleft", lit(1).cast("long"), size_rank - 1)
        bulk_baskets = (
            basket_sizes.orderBy(*largest_first)
            .limit(min(num_bulk_baskets, MAX_BULK_BASKETS))
            .select("order_id", bit.alias("bit"))
        )
        items = materialize(
            items.join(splittable(basket_sizes), "order_id")
            .join(broadcast(bulk_baskets), "order_id", "left")
            .fillna({"bit": 0})
        )
        products = items.groupBy("product_id").agg(
            F.count("*").alias("orders"),
            bit_or("bit").alias("bits"),
            F.sum(col("size") - 1).alias("strength"),
        )
        return cls(
            items,
            materialize(products.withColumn("node", monotonically_increasing_id())),
        )

    def count(self) -> int:
        """Return the number of baskets."""
        return self.items.select("order_id").distinct().count()


def _count_product_pairs(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return each distinct product pair in ``items`` with its non-bulk basket count (``ordinary``).

    The columns of the two products are suffixed with ``_a`` and ``_b``.
    """
    num_blocks = ceil(col("size") / _BLOCK_SIZE)
    pairable_items = items.filter(col("size") > 1)
    bucketed_items = pairable_items.select(
        "order_id",
        pmod(xxhash64("node"), num_blocks).alias("block"),
        col("node").alias("node_a"),
        "bit",
    )
    replicated_items = pairable_items.select(
        "order_id",
        explode(sequence(lit(0), num_blocks - 1)).alias("block"),
        col("node").alias("node_b"),
    )
    pairs = (
        bucketed_items.join(replicated_items, ["order_id", "block"])
        .filter(col("node_a") < col("node_b"))
        .groupBy("node_a", "node_b")
        .agg(count_if(col("bit") == 0).alias("ordinary"))
    )
    for side in "ab":
        suffixed_products = products.toDF(
            *(f"{name}_{side}" for name in products.columns)
        )
        pairs = pairs.join(suffixed_products, f"node_{side}")
    return pairs


def _shared_bits() -> Column:
    return col("bits_a").bitwiseAND(col("bits_b"))


def find_frequent_pairs(baskets: Baskets, min_orders: int) -> DataFrame:
    """Return pairs found in at least ``min_orders`` baskets, with product and pair support counts.

    A pair that occurs only in bulk baskets must occur in at least ``min_orders`` of them, so it
    can be generated from the smallest one. A product is therefore a candidate in a bulk basket only
    if it also occurs in ``min_orders - 1`` larger ones. Infrequent products are pruned first.
    """
    frequent_products = baskets.products.filter(col("orders") >= min_orders)
    num_larger_baskets = bit_count(col("bits").bitwiseAND(col("bit") - 1))
    candidates = baskets.items.join(frequent_products, "product_id").filter(
        (col("bit") == 0) | (num_larger_baskets >= min_orders - 1)
    )
    product_structs = [
        struct(
            col(f"product_id_{side}").alias("id"), col(f"orders_{side}").alias("orders")
        )
        for side in "ab"
    ]
    first = least(*product_structs)
    second = greatest(*product_structs)
    return (
        _count_product_pairs(candidates, frequent_products)
        .select(
            first["id"].alias("product_a"),
            second["id"].alias("product_b"),
            (col("ordinary") + bit_count(_shared_bits())).alias("orders_both"),
            first["orders"].alias("orders_a"),
            second["orders"].alias("orders_b"),
        )
        .filter(col("orders_both") >= min_orders)
    )


def basket_pairs(baskets: Baskets, min_orders: int = 3) -> DataFrame:
    """Return frequent product pairs with the confidence and lift of the rule a -> b."""
    confidence = col("orders_both") / col("orders_a")
    lift = confidence * baskets.count() / col("orders_b")
    return find_frequent_pairs(baskets, min_orders).withColumns(
        {"confidence": confidence, "lift": lift}
    )


def find_frequent_itemsets(
    baskets: Baskets, min_orders: int = 5, min_share: Fraction = Fraction(1, 10_000)
) -> DataFrame:
    """Return all itemsets of two or more products that meet the minimum support.

    Itemsets are extended one product at a time, in ascending order of support, using only frequent
    pairs. This avoids enumerating a basket's subsets or collecting its items.
    """
    min_orders = max(min_orders, math.ceil(baskets.count() * min_share))
    pairs = materialize(find_frequent_pairs(baskets, min_orders))
    a, b = col("product_a"), col("product_b")
    a_is_rarer = col("orders_a") <= col("orders_b")
    successors = pairs.select(
        when(a_is_rarer, a).otherwise(b).alias("last"),
        when(a_is_rarer, b).otherwise(a).alias("product_id"),
    )
    items = baskets.items.filter(col("size") > 2).select("order_id", "product_id")

    def extend_itemsets(occurrences: DataFrame) -> DataFrame:
        with_last_item = occurrences.withColumn("last", element_at("members", -1))
        return (
            salted_join(with_last_item, successors, "last")
            .join(items, ["order_id", "product_id"], "left_semi")
            .select(
                "order_id", array_append("members", col("product_id")).alias("members")
            )
        )

    itemsets = [
        pairs.select(array(a, b).alias("members"), col("orders_both").alias("count"))
    ]
    occurrences = extend_itemsets(
        items.select("order_id", array("product_id").alias("members"))
    )
    materialized: list[DataFrame] = []
    while not itemsets[-1].isEmpty():
        candidates = materialize(extend_itemsets(occurrences))
        free_materialized(*materialized)
        materialized = [candidates]
        frequent = (
            candidates.groupBy("members").count().filter(col("count") >= min_orders)
        )
        itemsets.append(materialize(frequent))
        occurrences = candidates.join(itemsets[-1], "members", "left_semi")
    free_materialized(*materialized)
    return union_all(itemsets).select(
        array_join(sort_array("members"), "|").alias("products"),
        size("members").alias("set_size"),
        col("count").alias("orders"),
    )


def cross_join_patterns(patterns: DataFrame) -> DataFrame:
    """Cross join the distinct ``bits`` within each bulk basket, keeping the right side's ``count``.

    The input is small but the output is quadratic, so adaptive query execution would run it in one
    task. Instead, each basket's pair matrix is split into tiles and explicitly repartitioned.
    """
    block_counts = patterns.groupBy("bit").agg(
        ceil(F.count("*") / _TILE_SIDE).alias("blocks")
    )
    replicated = patterns.join(broadcast(block_counts), "bit").select(
        "bit",
        pmod(xxhash64("bits"), col("blocks")).alias("own"),
        explode(sequence(lit(0), col("blocks") - 1)).alias("other"),
        "bits",
        "count",
    )
    tile_key = ["bit", "row", "column"]
    num_partitions = fixed_partition_count(patterns.sparkSession)
    left = (
        replicated.drop("count")
        .toDF(*tile_key, "bits_a")
        .repartition(num_partitions, *tile_key)
    )
    right = replicated.toDF("bit", "column", "row", "bits_b", "count").repartition(
        num_partitions, *tile_key
    )
    return left.join(right.hint("merge"), tile_key)


def _count_bulk_neighbours(bulk_items: DataFrame) -> DataFrame:
    """Count, for each product, the other products that share a bulk basket with it.

    Products with the same bitmask have the same neighbours, so only distinct bitmasks are joined.
    Each pair of bitmasks is counted once, in the first basket they share.
    """
    is_first_shared_basket = _shared_bits().bitwiseAND(col("bit") - 1) == 0
    neighbour_counts = (
        cross_join_patterns(bulk_items.groupBy("bit", "bits").count())
        .filter(is_first_shared_basket)
        .groupBy(col("bits_a").alias("bits"))
        .agg((F.sum("count") - 1).alias("neighbours"))
    )
    products = bulk_items.select("node", "bits").distinct()
    return products.join(splittable(neighbour_counts), "bits").drop("bits")


def _link(source_col: str, target: Column, weight: Column, strength_col: str) -> Column:
    """Build an edge struct from ``node`` to ``target`` with its normalized weight as ``share``."""
    normalized_weight = weight / col(strength_col)
    return struct(
        col(source_col).alias("node"),
        target.alias("target"),
        normalized_weight.alias("share"),
    )


def _build_product_edges(baskets: Baskets, bulk_items: DataFrame) -> DataFrame:
    """Build the edge list. ``counts`` flags edges between products that share no bulk basket.

    Each bulk basket is a hub node with a negative id that sums its products' contributions and
    propagates the total to each of them. A negative self-loop cancels a product's own contribution.
    """
    non_bulk_items = baskets.items.filter(col("bit") == 0).join(
        baskets.products, "product_id"
    )
    bidirectional_edges = [
        _link(f"node_{src}", col(f"node_{dst}"), col("ordinary"), f"strength_{src}")
        for src, dst in ("ab", "ba")
    ]
    hub_edges = [
        _link("node", -col("bit"), lit(1), "strength"),
        _link("node", col("node"), lit(-1), "strength"),
    ]
    direct_edges = _count_product_pairs(non_bulk_items, baskets.products).select(
        inline(array(*bidirectional_edges)), (_shared_bits() == 0).alias("counts")
    )
    return direct_edges.union(bulk_items.select(inline(array(*hub_edges)), lit(False)))


def product_centrality(
    baskets: Baskets, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute product PageRank, with edges weighted by the number of shared baskets."""
    products = baskets.products.filter(col("strength") > 0)
    num_products = products.count()
    uniform_score = 1 / max(num_products, 1)
    join_hint = broadcast if num_products <= MAX_BROADCAST_SCORES else splittable
    bulk_items = materialize(
        baskets.items.filter(col("bit") != 0).join(products, "product_id")
    )
    edges = materialize(_build_product_edges(baskets, bulk_items))
    hub_members = bulk_items.select(
        (-col("bit")).alias("target"),
        pmod(F.hash("node"), lit(_HUB_SALT_BUCKETS)).alias("salt"),
        col("node").alias("member"),
    )
    salts = when(col("target") < 0, lit(list(range(_HUB_SALT_BUCKETS)))).otherwise(
        lit([0])
    )

    scores = products.select("node", lit(uniform_score).alias("score"))
    materialized: list[DataFrame] = []
    for iteration in range(1, iterations + 1):
        scores = (
            edges.join(join_hint(scores), "node")
            .groupBy("target")
            .agg(F.sum(col("score") * col("share")).alias("sent"))
            .withColumn("salt", explode(salts))
            .join(hub_members, ["target", "salt"], "left")
            .groupBy(coalesce("member", "target").alias("node"))
            .agg(
                ((1 - damping) * uniform_score + damping * F.sum("sent")).alias("score")
            )
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
            free_materialized(*materialized)
            materialized = [scores]

    neighbour_counts = (
        edges.select("node", col("counts").cast("long").alias("neighbours"))
        .unionByName(_count_bulk_neighbours(bulk_items))
        .groupBy("node")
        .agg(F.sum("neighbours").alias("neighbours"))
    )
    scored_products = products.join(neighbour_counts, "node").join(scores, "node")
    return scored_products.select("product_id", "neighbours", "score")

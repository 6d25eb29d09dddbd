"""Hierarchical rollups for drill-downs, and the cube for dashboard filters."""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_set,
    count,
    dense_rank,
    explode,
    floor,
    getbit,
    grouping_id,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    when,
)

from salesmart.functions.money import percent
from salesmart.operators.described import DescribedFacts
from salesmart.operators.joins import join_null_safe, salted_join, union_all
from salesmart.operators.reports import facts_with_revenue, money_totals
from salesmart.schema import FOREIGN_KEYS, Star
from salesmart.session import fixed_partition_count
from salesmart.sources.scratch import materialize

GEOGRAPHY = ("country", "region", "state", "city", "postal_code")
PRODUCT_HIERARCHY = ("category", "sub_category", "product_name")
DASHBOARD_FILTERS = ("year", "region", "category", "segment")

# Up to this many cells can be broadcast, and each value's array of cell ids stays under 1 MB.
MAX_LISTED_CELLS = 100_000
# At one bit per result row, this limit caps each value's bitmap at 128 bytes.
MAX_MARKED_NODES = 1024
_WORD_BITS = 64


def _merge_equivalent_values(cell_values: DataFrame) -> DataFrame:
    """Merge values with identical cell sets into one representative, with a ``weight`` count."""
    return (
        cell_values.groupBy("counted", "value")
        .agg(sort_array(collect_set("cell")).alias("cells"))
        .groupBy("counted", "cells")
        .agg(F.min("value").alias("value"), count("*").alias("weight"))
        .repartition(fixed_partition_count(cell_values.sparkSession), "value")
        .select("counted", "value", "weight", explode("cells").alias("cell"))
    )


def _expand_grouping_sets(
    rows: DataFrame, grouping_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Replicate each row per grouping set (``grouping``), nulling the columns outside that set."""
    rows = rows.withColumn("grouping", explode(lit(list(range(len(grouping_sets))))))
    for column in sorted(set().union(*grouping_sets)):
        set_indices = [
            index for index, grouping in enumerate(grouping_sets) if column in grouping
        ]
        rows = rows.withColumn(
            column, when(col("grouping").isin(set_indices), col(column))
        )
    return rows


def _count_distinct_per_bit(
    value_bitmaps: DataFrame, column: str, words: Sequence[str]
) -> DataFrame:
    """Count distinct ``column`` values per set ``bit`` of the bitmap ``words``, as ``weight``."""
    bit_offsets = explode(lit(list(range(_WORD_BITS))))
    return (
        value_bitmaps.groupBy(column)
        .agg(*(bit_or(word).alias(word) for word in words))
        .select(posexplode(array(*words)).alias("word", "marks"))
        .filter(col("marks") != 0)
        .groupBy("word", "marks")
        .count()
        .withColumn("place", bit_offsets)
        .filter(getbit("marks", "place") == 1)
        .groupBy((col("word") * _WORD_BITS + col("place")).alias("bit"))
        .agg(lit(column).alias("counted"), F.sum("count").alias("weight"))
    )


def _count_distinct_with_bitmaps(
    cell_values: DataFrame,
    members: DataFrame,
    node: Sequence[str],
    distinct_cols: Sequence[str],
    nodes: int,
) -> DataFrame:
    """Count distinct values for a small number of ``nodes`` (result rows) using bitmaps.

    Each node is assigned a bit. A cell's bitmap is the OR of its nodes' bits, and a value's bitmap
    is the OR of its cells' bitmaps. This avoids replicating values per grouping set.
    """
    bit = col("bit")
    members = members.withColumn("bit", dense_rank().over(Window.orderBy(*node)) - 1)
    mask = call_function("shiftleft", lit(1).cast("long"), bit % _WORD_BITS)
    words = {
        f"word_{word}": bit_or(when(floor(bit / _WORD_BITS) == word, mask).otherwise(0))
        for word in range(max(math.ceil(nodes / _WORD_BITS), 1))
    }
    cell_bitmaps = members.groupBy("cell").agg(
        *(bits.alias(name) for name, bits in words.items())
    )
    value_bitmaps = cell_values.join(broadcast(cell_bitmaps), "cell")
    counts = union_all(
        _count_distinct_per_bit(value_bitmaps, column, list(words))
        for column in distinct_cols
    )
    return counts.join(broadcast(members.select(*node, bit).distinct()), "bit")


def aggregate_grouping_sets(
    facts: DataFrame,
    cell_key: Sequence[str],
    grouping_sets: Sequence[Sequence[str]],
    distinct_counts: Mapping[str, str],
    attributes: DataFrame | None = None,
    sums: DataFrame | None = None,
) -> DataFrame:
    """Aggregate revenue, profit and exact distinct counts over multiple grouping sets.

    ``distinct_counts`` maps output names to the columns to count. The ``grouping`` column is the
    index into ``grouping_sets``; columns outside that set are null. ``cell_key`` must be non-null
    and determine all grouping columns; each of its values is a *cell*. Grouping columns outside
    the key are inner-joined from ``attributes``, so unmatched cells are dropped. Passing
    pre-aggregated ``sums``, at cell grain or finer, saves one scan of the facts.

    Sums roll up from the cells, but distinct counts are not additive, and ``cube`` would shuffle
    every order once per grouping set. Small results use a bitmap per order instead. For larger
    results, orders with identical cell sets are merged first, provided there are few enough cells
    to collect into arrays. Otherwise all values are expanded.
    """
    group_cols = list(
        dict.fromkeys(column for grouping in grouping_sets for column in grouping)
    )
    cells = (sums or facts).groupBy(*cell_key).agg(*money_totals())
    if attributes is not None:
        cells = cells.join(attributes, list(cell_key))
    cells = materialize(cells.withColumn("cell", monotonically_increasing_id()))
    cell_values = facts.join(cells.select(*cell_key, "cell"), list(cell_key))
    node_key = ["grouping", *group_cols]
    distinct_cols = list(distinct_counts.values())
    expanded_cells = _expand_grouping_sets(cells, grouping_sets)
    num_nodes = expanded_cells.select(*node_key).distinct().count()
    can_broadcast = cells.count() <= MAX_LISTED_CELLS
    if can_broadcast and num_nodes <= MAX_MARKED_NODES:
        partial_counts = _count_distinct_with_bitmaps(
            cell_values, expanded_cells, node_key, distinct_cols, num_nodes
        )
    else:
        cell_values = cell_values.unpivot(
            "cell", distinct_cols, "counted", "value"
        ).withColumn("weight", lit(1))
        if can_broadcast:
            cell_values = _merge_equivalent_values(cell_values).join(
                broadcast(cells), "cell"
            )
        else:
            cell_values = cell_values.join(cells, "cell")
        partial_counts = _expand_grouping_sets(cell_values, grouping_sets)[
            [*node_key, "counted", "value", "weight"]
        ].distinct()

    count_exprs = (
        F.sum(when(col("counted") == column, col("weight"))).alias(name)
        for name, column in distinct_counts.items()
    )
    combined = expanded_cells.unionByName(partial_counts, allowMissingColumns=True)
    return combined.groupBy(*node_key).agg(*money_totals(), *count_exprs)


def geography_rollup(star: Star) -> DataFrame:
    """Roll up revenue, profit and distinct orders by ``depth``, from grand total to postal code."""
    facts = facts_with_revenue(star)
    distinct_counts = {"orders": "order_id"}
    levels = [GEOGRAPHY[:depth] for depth in range(len(GEOGRAPHY) + 1)]
    nodes = aggregate_grouping_sets(
        facts, ["region_id"], levels, distinct_counts, star.regions
    )
    return nodes.withColumnRenamed("grouping", "depth")


def _with_filter_columns(star: Star) -> DataFrame:
    facts = facts_with_revenue(star).select(
        "order_id", *FOREIGN_KEYS, "revenue", "profit"
    )
    enriched_facts = (
        facts.join(star.dates, "date_id")
        .join(star.regions, "region_id")
        .join(star.products, "product_id")
        .select(
            "year", "region", "category", "order_id", "customer_id", "revenue", "profit"
        )
    )
    # Join customers last: if that join shuffles, it co-locates the lines of most orders.
    segments = star.customers.select("customer_id", "segment")
    return materialize(
        salted_join(enriched_facts, segments, "customer_id", source=star.facts)
    )


def dashboard_cube(star: Star, described: DescribedFacts | None = None) -> DataFrame:
    """Compute KPIs for every combination of dashboard filters; null means all values."""
    if described:
        facts = described.lines_with(*FOREIGN_KEYS).withColumnRenamed(
            "sales_amount", "revenue"
        )
        sums = described.sums_with(*FOREIGN_KEYS).withColumnRenamed(
            "sales_amount", "revenue"
        )
    else:
        facts, sums = _with_filter_columns(star), None
    grouping_sets = [
        subset
        for size in range(len(DASHBOARD_FILTERS) + 1)
        for subset in combinations(DASHBOARD_FILTERS, size)
    ]
    distinct_counts = {"orders": "order_id", "customers": "customer_id"}
    cube = aggregate_grouping_sets(
        facts, DASHBOARD_FILTERS, grouping_sets, distinct_counts, sums=sums
    )
    return cube.drop("grouping")


def product_rollup(star: Star) -> DataFrame:
    """Roll up units, revenue, profit and share of parent revenue by product hierarchy ``depth``."""
    hierarchy = PRODUCT_HIERARCHY
    depth = col("depth")
    nodes = materialize(
        facts_with_revenue(star)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"), *money_totals())
        .join(star.products, "product_id")
        .rollup(*hierarchy)
        .agg(
            (len(hierarchy) - bit_count(grouping_id())).alias("depth"),
            F.sum("units").alias("units"),
            *money_totals(),
        )
    )
    parent_key = {"parent_depth": depth - 1} | {
        f"parent_{name}": when(depth > level, col(name))
        for level, name in enumerate(hierarchy[:-1], start=1)
    }
    parents = nodes.filter(depth < len(hierarchy)).select(
        depth, *hierarchy[:-1], "revenue"
    )
    with_parent = join_null_safe(
        nodes.withColumns(parent_key),
        parents.toDF(*parent_key, "parent_revenue"),
        list(parent_key),
        "left",
    )
    parent_share = percent(col("revenue"), col("parent_revenue"))
    return with_parent.select(
        depth,
        *hierarchy,
        "units",
        "revenue",
        "profit",
        parent_share.alias("parent_share_pct"),
    )

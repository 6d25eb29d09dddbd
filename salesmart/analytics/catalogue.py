"""Product catalogue analytics: ABC classification, name history and entity resolution."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_distinct,
    desc,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from salesmart.functions.money import money_sum, total
from salesmart.operators.joins import splittable
from salesmart.operators.ordering import OrderedGroups
from salesmart.sources.scratch import materialize_with_cleanup, materialize


def product_abc(facts: DataFrame, a_pct: int = 80, b_pct: int = 95) -> DataFrame:
    """Rank products by revenue and assign ABC classes by the preceding cumulative revenue share."""
    products = (
        facts.groupBy("product_id")
        .agg(money_sum("sales_amount").alias("revenue"))
        .filter(col("revenue") > 0)
    )
    ranked = OrderedGroups.of(
        products, [], [desc("revenue"), "product_id"]
    ).running_sums(position=lit(1), cumulative_revenue=col("revenue"))
    prior_revenue_x100 = (col("cumulative_revenue") - col("revenue")) * 100
    total_revenue = col("cumulative_revenue_total")
    abc_class = (
        when(prior_revenue_x100 < total_revenue * a_pct, "A")
        .when(prior_revenue_x100 < total_revenue * b_pct, "B")
        .otherwise("C")
    )
    return ranked.rows.select(
        *products.columns,
        "position",
        "cumulative_revenue",
        abc_class.alias("abc_class")
    )


def product_name_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of product names. Reverting to an old name adds a new version."""
    named_lines = (
        lines.select("product_id", "order_date", "row_id", "product_name")
        .dropna()
        .distinct()
    )
    name_changed = ~col("product_name").eqNullSafe(col("previous_product_name"))
    versioned = (
        OrderedGroups.of(named_lines, ["product_id"], ["order_date", "row_id"])
        .neighbours("product_name", "order_date")
        .running_sums(version=name_changed.cast("long"))
    )
    is_superseded = bool_and(isnotnull("next_order_date"))
    return versioned.rows.groupBy("product_id", "version", "product_name").agg(
        F.min("order_date").alias("valid_from"),
        when(is_superseded, F.max("next_order_date")).alias("valid_to"),
        F.count("*").alias("lines"),
    )


def renamed_product_impact(lines: DataFrame) -> DataFrame:
    """Return the revenue change per name from attributing sales to each product's first name."""
    sold_revenue = materialize(
        lines.dropna(subset=["product_id", "product_name", "sales"])
        .groupBy("product_id", "product_name")
        .agg(F.sum("sales").alias("sold_revenue"), F.min("row_id").alias("row_id"))
    )
    credited_revenue = sold_revenue.groupBy("product_id").agg(
        min_by("product_name", "row_id").alias("product_name"),
        F.sum("sold_revenue").alias("credited_revenue"),
    )
    return (
        sold_revenue.unionByName(credited_revenue, allowMissingColumns=True)
        .groupBy("product_name")
        .agg(
            *(total(name).alias(name) for name in ("sold_revenue", "credited_revenue"))
        )
        .withColumn("difference", col("credited_revenue") - col("sold_revenue"))
        .filter(col("difference") != 0)
    )


def find_connected_components(memberships: DataFrame) -> DataFrame:
    """Assign a connected ``component`` to each ``node`` that shares a ``link`` with another node.

    ``memberships`` must contain distinct (node, link) pairs. Each iteration contracts every node
    into its minimum-hash neighbour and drops links with only one node left. Hashes are reseeded
    per iteration, so even a path graph shrinks by a constant factor and the number of iterations
    is logarithmic. The members of a link are never expanded into pairwise edges.
    """
    parent_mappings = []
    for iteration in count():
        priority = struct(xxhash64("node", lit(iteration)).alias("hash"), "node")
        shared_links = (
            memberships.groupBy("link")
            .agg(F.min(priority).alias("head"), F.count("*").alias("nodes"))
            .filter(col("nodes") > 1)
        )
        active_memberships = materialize(
            memberships.join(splittable(shared_links), "link")
        )
        parents = active_memberships.groupBy("node").agg(
            F.min("head")["node"].alias("component")
        )
        if active_memberships.isEmpty():
            break
        parent_mappings.append(parents)
        contracted = active_memberships.join(splittable(parents), "node")
        memberships = contracted.select(
            col("component").alias("node"), "link"
        ).distinct()

    labels = parent_mappings.pop() if parent_mappings else parents
    for parent_mapping in reversed(parent_mappings):
        final_labels = splittable(labels.toDF("component", "final"))
        labels = parent_mapping.join(final_labels, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _names_with_component(lines: DataFrame) -> DataFrame:
    names = materialize(
        lines.select("product_id", "product_name")
        .dropna(subset=["product_id"])
        .distinct()
    )
    labels = find_connected_components(names.dropna().toDF("node", "link")).toDF(
        "product_id", "component"
    )
    component = coalesce("component", "product_id")
    return names.join(splittable(labels), "product_id", "left").withColumn(
        "component", component
    )


def product_identity_groups(lines: DataFrame) -> DataFrame:
    """Group product ids that are transitively connected by shared names."""
    labelled = materialize_with_cleanup(lambda: _names_with_component(lines))
    groups = labelled.groupBy("component").agg(
        F.min("product_id").alias("group_id"),
        count_distinct("product_id").alias("group_size"),
        count_distinct("product_name").alias("group_names"),
    )
    members = labelled.select("component", "product_id").distinct()
    return members.join(splittable(groups), "component").drop("component")

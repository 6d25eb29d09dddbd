"""Connected components of a similarity graph, both in-memory and distributed."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, explode, least, posexplode

from salesmart.llm.skew import with_group_values
from salesmart.sources.scratch import free_materialized, materialize


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest label in each row's component, using union-find.

    Rows are connected if they share a label or their indices are paired in ``left`` and ``right``.
    """
    unique_labels, inverse = np.unique(labels, return_inverse=True)
    parents = np.arange(len(unique_labels))
    left = inverse[left]
    right = inverse[right]
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        left, right = parents[left], parents[right]
    return unique_labels[parents[inverse]]


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list to its ``component``, the smallest reachable node.

    Component roots are omitted from the output. Alternates large-star and small-star steps (Kiveris
    et al., 2014): the edge count never grows, and a path converges in logarithmically many steps.
    """
    edges = materialize(_orient_edges(node_pairs))
    while not _is_star_forest(edges):
        edges, prev_edges = materialize(_small_star(_large_star(edges))), edges
        free_materialized(prev_edges)
    return edges


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``."""
    component = coalesce("component", "node")
    return df.join(components, "node", "left").withColumn("component", component)


def _orient_edges(node_pairs: DataFrame) -> DataFrame:
    edges = node_pairs.toDF("one", "other").filter("one <> other")
    return edges.selectExpr(
        "greatest(one, other) node", "least(one, other) component"
    ).distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_values(edges, ["node"], "component", lowest=F.min("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = _with_min_neighbour(
        edges.union(edges.select("component", "node"))
    )
    larger_neighbours = symmetric_edges.filter("component > node")
    return _orient_edges(larger_neighbours.select("component", least("node", "lowest")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return _orient_edges(
        _with_min_neighbour(edges).select(explode(array("node", "component")), "lowest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        posexplode(array("component", "node")).alias("is_leaf", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("links")
    )
    return degrees.filter("is_leaf = 1 AND links > 1").count() == 0

"""Transitive closure and connected components, each in a logarithmic number of iterations."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from cyclefloor.workspace import materialize


def ancestors(edges: DataFrame) -> DataFrame:
    """Return every ``ancestor`` of every ``node``, with the shortest path length as ``depth``.

    ``edges`` has at most one ``parent`` per node. Cycles are allowed, but a node is never returned
    as its own ancestor. Each iteration doubles the maximum path length.
    """
    is_not_self = col("node") != col("ancestor")
    parents = edges.select(
        "node", col("parent").alias("ancestor"), lit(1).alias("depth")
    )
    closure = parents.filter(is_not_self)
    max_depth = 1
    while not (frontier := closure.filter(col("depth") == max_depth)).isEmpty():
        extended_paths = (
            frontier.select("node", col("ancestor").alias("via"))
            .join(closure.withColumnRenamed("node", "via"), "via")
            .select("node", "ancestor", (col("depth") + max_depth).alias("depth"))
            .filter(is_not_self)
        )
        paths = closure.union(extended_paths).groupBy("node", "ancestor")
        closure = materialize(paths.agg(F.min("depth").alias("depth")), "ancestors")
        max_depth *= 2
    return closure


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a member ID as its ``component``.

    Each iteration merges every node into the highest-degree node among itself and its neighbours,
    until no edges remain. Ties are broken by a hash salted with the iteration number. Stars and
    cliques converge in one iteration, and chains shrink by half in each.
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(
            materialize(_pick_representatives(edges, len(mappings)), "merged-nodes")
        )
        edges = materialize(_contract_edges(edges, mappings[-1]), "remaining-edges")

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "_final")
        labels = mapping.join(final_labels, "component", "left").select(
            "node", coalesce("_final", "component").alias("component")
        )
    return labels


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node of an in-memory graph with the smallest node index in its component."""
    labels = np.arange(n_nodes)
    while (labels_differ := labels[left] != labels[right]).any():
        left = left[labels_differ]
        right = right[labels_differ]
        endpoint_labels = labels[left], labels[right]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels != (parent_labels := labels[labels])).any():
            labels = parent_labels
    return labels


def _pick_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    endpoints = explode(array("a", "b")).alias("node")
    degrees = materialize(
        edges.select(endpoints).groupBy("node").count(), "node-degrees"
    )
    rank = struct(-col("count"), xxhash64(lit(iteration), "node"), "node")
    ranks = degrees.select("node", rank)
    return (
        edges.join(ranks.toDF("a", "rank_a"), "a")
        .join(ranks.toDF("b", "rank_b"), "b")
        .select(endpoints, least("rank_a", "rank_b").alias("best"))
        .groupBy("node")
        .agg(F.min("best")["node"].alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("a", "new_a"), "a")
        .join(mapping.toDF("b", "new_b"), "b")
        .filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )

"""Link counts and connected components for a similarity graph.

Individual links are never shuffled. Each task emits link statistics instead: for every linked node, the number of items
it links to and the smallest node reachable within that task. A large cluster of near duplicates therefore produces rows
per node rather than per pair.
"""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import Columns
from tillhouse.operators.joins import Lookup, join_lookups
from tillhouse.sources.scratch import Materializer

LINK_STATS_SCHEMA = "node long, degree long, reaches long"

# Left and right endpoint indices for a batch of links.
Links = tuple[np.ndarray, np.ndarray]


def compute_link_stats(
    nodes: np.ndarray, copies: np.ndarray, link_batches: Iterable[Links]
) -> Columns | None:
    """Compute per-node link statistics, holding one batch in memory at a time. A node represents ``copies`` items."""
    degrees = np.zeros(len(nodes))
    roots = np.arange(len(nodes))
    for left, right in link_batches:
        degrees += np.bincount(left, copies[right], len(nodes)) + np.bincount(
            right, copies[left], len(nodes)
        )
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    if not degrees.any():
        return None
    min_node_ids = nodes.copy()
    np.minimum.at(min_node_ids, roots, nodes)
    has_links = degrees > 0
    return {
        "node": nodes[has_links],
        "degree": degrees[has_links].astype(np.int64),
        "reaches": min_node_ids[roots[has_links]],
    }


def summarize_links(
    nodes: DataFrame, link_stats: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return ``(fingerprint, n_links, leader)`` for each node ``(node, fingerprint, first, copies)``.

    ``n_links`` counts a node's other copies plus all copies of its neighbors. ``leader`` is the smallest ``first`` in
    its connected component.
    """
    link_stats = materializer(
        link_stats.groupBy("node", "reaches").agg(F.sum("degree").alias("degree"))
    )
    roots = connected_components(
        link_stats.select("node", F.col("reaches").alias("root")), materializer
    )
    degrees = link_stats.groupBy("node").agg(F.sum("degree").alias("degree"))
    linked_nodes = degrees.join(nodes.select("node", "first"), "node").join(
        roots, "node", "left"
    )
    linked_nodes = materializer(
        linked_nodes.withColumn("root", F.coalesce("root", "node"))
    )
    representatives = materializer(
        linked_nodes.groupBy("root").agg(F.min("first").alias("leader"))
    )
    with_representatives = join_lookups(
        linked_nodes, [Lookup(representatives, ["root"])], "inner"
    ).select("node", "degree", "leader")
    return nodes.join(with_representatives, "node", "left").select(
        "fingerprint",
        (F.col("copies") - 1 + F.coalesce("degree", F.lit(0))).alias("n_links"),
        F.coalesce("leader", "first").alias("leader"),
    )


def connected_components(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Map each non-root node to its component's smallest node, given edges ``(node, root)`` with ``root <= node``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which converge in a few iterations even on
    long chains. Both take a minimum per node, which is partially aggregated before the shuffle. All edges of a large
    component eventually point to one root, so the join on roots is salted.
    """
    edges = edges.filter(F.col("node") != F.col("root"))
    while not _is_star_forest(edges):
        min_neighbors = materializer(
            edges.groupBy(F.col("node").alias("root")).agg(
                F.min("root").alias("lowest")
            )
        )
        with_min_neighbors = join_lookups(edges, [Lookup(min_neighbors, ["root"])])
        edges = materializer(
            with_min_neighbors.select(
                "node", F.coalesce("lowest", "root").alias("root")
            )
        )
        min_neighbors = edges.groupBy("node").agg(F.min("root").alias("lowest"))
        source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
            F.col("root")
        )
        edges = materializer(
            edges.join(min_neighbors, "node")
            .select(source_node.alias("node"), F.col("lowest").alias("root"))
            .distinct()
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has exactly one and is not itself a root."""
    endpoints = edges.select("node", F.lit(1).alias("points")).union(
        edges.select("root", F.lit(0))
    )
    node_stats = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return node_stats.filter("points = 1 AND edges > 1").count() == 0

"""Graph algorithms on edge tables. Each iteration joins and aggregates, with hot keys salted."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    min_by,
    xxhash64,
)

from tillflow.cluster.scratch import materialize, materialize_with_count
from tillflow.cluster.sizes import fits_broadcast
from tillflow.cluster.workers import prepare_workers
from tillflow.operators.skew import HotKeys, skew_join

CHECKPOINT_INTERVAL = 5
_TELEPORT_VERTEX = "even share"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component`'s representative.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    lowest-hash node it is known to be connected to. Each iteration removes a constant fraction of
    the nodes, so even a long chain converges in a logarithmic number of iterations.
    """
    contractions: list[DataFrame] = []
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        seed = lit(len(contractions))
        representative = min_by("component", xxhash64("component", seed)).alias(
            "component"
        )
        contraction = materialize(
            _label_batch_components(edges, seed).groupBy("node").agg(representative)
        )
        contractions.append(contraction)
        contracted_edges = _relabel(
            _relabel(edges, "a", contraction, edges), "b", contraction, edges
        )
        edges = materialize(_normalize_edges(contracted_edges))

    if not contractions:
        return edges.selectExpr("a AS node", "b AS component")
    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = materialize(_relabel(contraction, "component", labels, contraction))
    return labels


def label_local_components(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with the lowest index in its component, given a local 2 x E edge array."""
    root = np.arange(num_nodes)
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return root


def _label_batch_components(edges: DataFrame, seed: Column) -> DataFrame:
    """Label each node with the lowest-hash node reachable within one Arrow batch of edges."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = np.concatenate(batch.columns[:2])
            hashes = np.concatenate(batch.columns[2:])
            sorted_by_hash, indices = np.unique(
                np.c_[hashes, endpoints], axis=0, return_inverse=True
            )
            nodes = sorted_by_hash[:, 1]
            roots = label_local_components(indices.reshape(2, -1), len(nodes))
            yield pa.record_batch({"node": nodes, "component": nodes[roots]})

    prepare_workers(edges.sparkSession)
    hashed = edges.select("a", "b", xxhash64("a", seed), xxhash64("b", seed))
    return hashed.mapInArrow(label_batches, "node long, component long")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel(
    df: DataFrame, col_name: str, labels: DataFrame, skewed_like: DataFrame
) -> DataFrame:
    label_lookup = labels.selectExpr(f"node AS {col_name}", "component AS _label")
    labelled = skew_join(
        df, label_lookup, [col_name], "left", HotKeys(skewed_like, [col_name])
    )
    return labelled.withColumn(col_name, coalesce("_label", col_name)).drop("_label")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of each string `node` over (`source`, `target`, `weight`) edges.

    Rank not propagated along edges is distributed uniformly over all nodes, so the scores sum to 1.
    A synthetic teleport vertex holds that uniform share. Each iteration is then just a join and a
    sum, with no global aggregation over all nodes.
    """
    nodes, num_nodes = materialize_with_count(
        nodes.select("node", _vertex_id("node").alias("vertex"))
    )
    if not num_nodes:
        return nodes.selectExpr("node", "0D AS score")
    transitions = materialize(
        _build_transition_matrix(nodes, edges, num_nodes, damping)
    )
    can_broadcast = fits_broadcast(transitions)
    hot_keys = HotKeys(transitions, ["vertex"])

    initial_cols = lit(_TELEPORT_VERTEX).alias("vertex"), lit(1 / num_nodes).alias(
        "held"
    )
    ranks = materialize(nodes.limit(1).select(*initial_cols))
    for iteration in range(1, iterations + 1):
        if can_broadcast:
            contributions = ranks.join(broadcast(transitions), "vertex")
        else:
            contributions = skew_join(transitions, ranks, ["vertex"], hot=hot_keys)
        ranks = contributions.groupBy(expr("target AS vertex")).agg(
            expr("sum(share * held) AS held")
        )
        if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            ranks = materialize(ranks)

    teleport_rank = ranks.filter(col("vertex") == _TELEPORT_VERTEX).first().held
    score = coalesce("held", lit(0.0)) + teleport_rank
    return nodes.join(ranks, "vertex", "left").select("node", score.alias("score"))


def _vertex_id(node_col: str) -> Column:
    return concat(lit("node "), node_col)


def _build_transition_matrix(
    nodes: DataFrame, edges: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Compute the `share` of each `vertex`'s rank sent to each `target` per iteration."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("all_weight"))
    edge_shares = skew_join(edges, out_weights, ["source"]).select(
        _vertex_id("source").alias("vertex"),
        _vertex_id("target").alias("target"),
        (damping * col("weight") / col("all_weight")).alias("share"),
    )
    edge_shares = materialize(edge_shares)
    teleport_shares = nodes.select("vertex", lit(_TELEPORT_VERTEX), lit(1 / num_nodes))
    teleport_offsets = edge_shares.select(
        "vertex", lit(_TELEPORT_VERTEX), -col("share") / num_nodes
    )
    # Every node's rank includes the teleport share, so also emit each transition from that vertex.
    source_vertex = explode(array("vertex", lit(_TELEPORT_VERTEX)))
    transitions = (
        edge_shares.union(teleport_shares)
        .union(teleport_offsets)
        .withColumn("vertex", source_vertex)
    )
    return transitions.groupBy("vertex", "target").agg(F.sum("share").alias("share"))

"""Iterative, join-based graph algorithms. Graphs are edge lists with non-null ``source`` and ``target`` columns.

Each algorithm runs to convergence. State is materialized in the shared scratch directory, which truncates lineage,
survives executor loss, and lets the planner broadcast the state only when it is actually small.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators.reshape import union_all
from kerbside.operators.skew import is_hot_key_candidate, salted_join
from kerbside.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_ITERATIONS_PER_CHECKPOINT = 8


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "source", "target", "target", "source").alias(
            "source", "target"
        )
    )


def _priority(node_col: str, iteration: int) -> Column:
    return F.struct(
        F.xxhash64(node_col, F.lit(iteration)).alias("hash"),
        F.col(node_col).alias("node"),
    )


def _relabel_nodes(
    df: DataFrame, node_col: str, labels: DataFrame, degrees: DataFrame | None
) -> DataFrame:
    """Replace the nodes in ``node_col`` with their ``label``, where they have one.

    Pass ``degrees`` for a skewed graph to salt the join and spread each high-degree node over several tasks.
    """
    lookup = labels.select(
        F.col("node").alias(node_col), F.col("label").alias("_label")
    )
    if degrees is None:
        joined = df.join(lookup, node_col, "left")
    else:
        joined = salted_join(
            df,
            lookup,
            [node_col],
            "left",
            counts=degrees.withColumnRenamed("node", node_col),
        )
    return joined.withColumn(node_col, F.coalesce("_label", node_col)).drop("_label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of an undirected graph with a ``label`` that uniquely identifies its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node maps to whichever of itself and its
    neighbours has the lowest hash, and the edges are relabelled. Each iteration removes a constant fraction of the
    nodes, so even a long chain takes a logarithmic number of iterations over a shrinking edge set.
    """
    mappings = []
    for iteration in count():
        representative = F.min(
            F.least(_priority("source", iteration), _priority("target", iteration))
        )["node"]
        edges_by_node = _symmetrize_edges(edges).groupBy(F.col("source").alias("node"))
        mapping, metrics = materialize_with_metrics(
            edges_by_node.agg(
                representative.alias("label"), F.count("*").alias("count")
            ),
            F.max("count").alias("degree"),
        )
        degrees = (
            mapping.drop("label") if is_hot_key_candidate(metrics["degree"]) else None
        )
        mappings.append((mapping.drop("count"), degrees))
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "source", mapping, degrees),
            "target",
            mapping,
            degrees,
        )
        contracted_edges = relabelled.filter(F.col("source") != F.col("target")).select(
            F.least("source", "target").alias("source"),
            F.greatest("source", "target").alias("target"),
        )
        edges, num_edges = materialize_with_count(contracted_edges.distinct())
        if not num_edges:
            break

    labels, _ = mappings.pop()
    for prev_mapping, degrees in reversed(mappings):
        labels = _relabel_nodes(prev_mapping, "label", labels, degrees)
    return labels


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score``: the fraction of steps that a random walk spends there.

    The walk follows an edge, chosen by ``weight``, with probability ``damping``; otherwise, or at a dangling node,
    it teleports to a random node. The scores are proportional to the solution x of x = 1 + damping * inflow(x). If an
    iteration changes no node by more than r, every x is within a factor 1 ± r of that solution, so every score
    has a relative error of at most about 2r. Iteration stops on that bound, so ``tolerance`` holds for each node.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = materialize(
        edges.join(out_weights, "source").select(
            F.col("source").alias("node"),
            "target",
            (damping * F.col("weight") / F.col("total")).alias("share"),
        )
    )
    nodes = materialize(
        transitions.select(
            F.explode(F.array("node", "target")).alias("node")
        ).distinct()
    )
    teleports = nodes.selectExpr("node", "1D AS visits")

    def compute_contributions(ranks: DataFrame) -> DataFrame:
        # The ranks are already partitioned by node, and the iterations reuse one shuffle of the edges.
        contributions = transitions.join(ranks.hint("shuffle_hash"), "node").selectExpr(
            "target", "share * visits"
        )
        return teleports.union(contributions)

    rank_sum = F.sum("visits").alias("visits")
    metric_exprs = [
        F.max(F.abs(F.col("visits") - F.col("before"))).alias("change"),
        F.sum("visits").alias("total"),
    ]
    ranks = nodes.withColumn("visits", F.lit(1 / (1 - damping)))
    while True:
        for _ in range(_ITERATIONS_PER_CHECKPOINT - 1):
            ranks = compute_contributions(ranks).groupBy("node").agg(rank_sum)
        last_step = union_all(
            [compute_contributions(ranks), ranks.withColumnRenamed("visits", "before")]
        ).groupBy("node")
        ranks, metrics = materialize_with_metrics(
            last_step.agg(rank_sum, F.sum("before").alias("before")), *metric_exprs
        )
        if (metrics["change"] or 0) <= tolerance / (2 + tolerance):
            return ranks.select(
                "node", (F.col("visits") / F.lit(metrics["total"])).alias("score")
            )

"""Weighted PageRank by power iteration: each iteration joins the scores with the edges and sums the contributions.

Several iterations are chained into one plan, so scores are materialized and checked for convergence once per pass.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.operators.joins import broadcast_if_small, prepare_skew_join
from pagepulse.session import shuffle_partitions
from pagepulse.sources.workspace import DoubleBuffer, materialize

STEPS_PER_PASS = 6


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each ``node`` with its ``score``, given edges with ``source``, ``target`` and a positive ``weight``.

    Iteration stops when the total absolute change in scores over a pass is within ``tolerance``. Both inputs are
    read several times, so they should be materialized or cheap to recompute.
    """
    spark = nodes.sparkSession
    num_nodes = max(1, nodes.count())
    transitions = materialize(
        _build_transitions(nodes, edges, damping).repartition(
            shuffle_partitions(spark), "source", "node"
        )
    )
    buffer = DoubleBuffer(spark)
    scores = nodes.select("node", F.lit(1 / num_nodes).alias("score"))
    # Per-node teleport term: all score mass not propagated along edges, including that of dangling nodes.
    teleport = (1 - damping) / num_nodes
    for _ in range(
        math.ceil(math.log(tolerance * (1 - damping), damping) / STEPS_PER_PASS)
    ):
        updated = scores
        for _ in range(STEPS_PER_PASS):
            updated = _propagate_scores(
                transitions,
                broadcast_if_small(
                    updated.select(F.col("node").alias("source"), "score"), num_nodes
                ),
                teleport,
            )
        joined = buffer.hold(
            updated.join(
                broadcast_if_small(
                    scores.withColumnRenamed("score", "before"), num_nodes
                ),
                "node",
            )
        )
        total, propagated = joined.agg(
            F.sum("score"), F.sum(F.col("score") * F.col("passes_on"))
        ).first()
        normalized_score = F.col("score") / (total or 1)
        scores = joined.select("node", normalized_score.alias("score"))
        if (
            not total
            or joined.agg(F.sum(F.abs(normalized_score - F.col("before")))).first()[0]
            <= tolerance
        ):
            break
        teleport = (1 - propagated / total) / num_nodes
    return scores


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Return the damped transition probability (``share``) from each ``source`` to each ``node``.

    Every node also gets a zero-weight self-loop, which keeps it in the result and records the fraction of its
    score that it propagates (``passes_on``).
    """
    out_weights = prepare_skew_join(
        edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    )
    probability = damping * F.col("weight") / F.col("outflow")
    edge_transitions = edges.join(out_weights, "source").select(
        "source", "target", probability, F.lit(0.0)
    )
    out_fraction = F.when(F.col("outflow").isNotNull(), damping).otherwise(0.0)
    self_loops = nodes.join(
        out_weights, F.col("node") == F.col("source"), "left"
    ).select("node", "node", F.lit(0.0), out_fraction)
    return edge_transitions.union(self_loops).toDF(
        "source", "node", "share", "passes_on"
    )


def _propagate_scores(
    transitions: DataFrame, source_scores: DataFrame, teleport: float
) -> DataFrame:
    incoming_score = F.sum(F.col("share") * F.col("score"))
    by_node = transitions.join(source_scores, "source").groupBy("node")
    return by_node.agg(
        (teleport + incoming_score).alias("score"),
        F.max("passes_on").alias("passes_on"),
    )

"""Modularity-based community detection on a weighted, undirected graph.

The algorithm is multilevel, like Louvain (Blondel et al., 2008), but every step is a join or an aggregation.
Each iteration coarsens the graph by merging nodes into their best neighbours, until no merge improves modularity.
A final refinement step lets each original node move to its best community, correcting poor early merges.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.operators.joins import prepare_skew_join
from pagepulse.operators.ranking import greatest_per_key
from pagepulse.sources.workspace import DoubleBuffer, StagingTable, materialize

# Merge gain is divided by the degree product raised to this power, so hubs do not merge first due to size alone.
HUB_DAMPING = 0.25


def find_communities(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the graph with its ``community`` label.

    Edges have ``source``, ``target`` and a positive integer ``weight``. Integer weights keep sums
    exact and the result deterministic.
    """
    both_directions = F.stack(F.lit(2), "source", "target", "target", "source").alias(
        "source", "target"
    )
    symmetric_edges = coarsened_edges = materialize(
        _sum_edge_weights(edges.select(both_directions, "weight"))
    )
    total_weight = symmetric_edges.agg(F.zeroifnull(F.sum("weight"))).first()[0]
    memberships = _weighted_degrees(symmetric_edges).withColumn(
        "community", F.col("node")
    )
    spark = edges.sparkSession
    proposal_table = StagingTable(spark)
    merge_table = StagingTable(spark)
    membership_buffer = DoubleBuffer(spark)
    edge_buffer = DoubleBuffer(spark)
    for iteration in count():
        proposals = proposal_table.hold(
            _find_best_merges(coarsened_edges, total_weight)
        )
        if proposals.isEmpty():
            return _assign_best_communities(memberships, symmetric_edges, total_weight)
        merges = merge_table.hold(_granted(proposals, iteration))
        memberships = membership_buffer.hold(
            _relabel_nodes(memberships, "community", merges)
        )
        coarsened_edges = edge_buffer.hold(
            _sum_edge_weights(
                _relabel_nodes(
                    _relabel_nodes(coarsened_edges, "source", merges), "target", merges
                )
            )
        )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _weighted_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").cast("double").alias("degree")
    )


def _relabel_nodes(rows: DataFrame, node_col: str, merges: DataFrame) -> DataFrame:
    joined_df = rows.join(merges, F.col(node_col) == F.col("mover"), "left")
    return joined_df.withColumn(node_col, F.coalesce("host", node_col)).select(
        rows.columns
    )


def _find_best_merges(edges: DataFrame, total: int) -> DataFrame:
    """Propose merging each node (``mover``) into the neighbour (``host``) with the best modularity gain.

    A proposal is kept only if that neighbour has a higher weighted degree, with ties broken by node ID.
    """
    degrees = prepare_skew_join(_weighted_degrees(edges))
    with_degrees = edges.join(degrees.toDF("source", "own"), "source").join(
        degrees.toDF("target", "other"), "target"
    )
    degree_product = F.col("own") * F.col("other")
    gains = with_degrees.withColumn(
        "gain", (F.col("weight") - degree_product / total) / degree_product**HUB_DAMPING
    )
    # Break ties by a hash of the node pair so that equal-gain edges do not all point in the same direction.
    gains = gains.withColumn(
        "luck", F.xxhash64(F.least("source", "target"), F.greatest("source", "target"))
    )
    best_edges = greatest_per_key(
        gains.filter("source != target AND gain > 0"), ["source"], ["gain", "luck"]
    )
    proposals = best_edges.filter(
        F.struct("own", "source") < F.struct("other", "target")
    )
    return proposals.select(
        F.col("source").alias("mover"), F.col("target").alias("host")
    )


def _granted(wishes: DataFrame, turn: int) -> DataFrame:
    """Accept the merge proposals whose target does not move in this iteration. At least one is always accepted.

    A node that is both a merge source and a merge target is assigned one role by a hash-based coin flip, so a chain
    of proposals shrinks by a constant fraction in each iteration.
    """
    should_stay = F.xxhash64("mover", F.lit(turn)) < 0
    targets = wishes.select(F.col("host").alias("wanted"))
    candidates = wishes.join(
        targets, (F.col("mover") == F.col("wanted")) & should_stay, "left_anti"
    )
    return candidates.join(
        candidates.select(F.col("mover").alias("host")), "host", "left_anti"
    )


def _assign_best_communities(
    memberships: DataFrame, edges: DataFrame, total: int
) -> DataFrame:
    """Assign each node to the community, its own or a neighbour's, with the highest modularity gain."""
    neighbours = edges.filter("source != target").join(
        memberships.withColumnRenamed("node", "target"), "target"
    )
    current_communities = memberships.select(
        "node", F.col("community").alias("option"), F.lit(0).alias("weight")
    )
    candidates = current_communities.union(
        neighbours.select("source", "community", "weight")
    )
    candidate_weights = candidates.groupBy("node", "option").agg(
        F.sum("weight").alias("weight")
    )
    volumes = memberships.groupBy(F.col("community").alias("option")).agg(
        F.sum("degree").alias("volume")
    )

    volume_without_node = F.col("volume") - F.when(
        F.col("option") == F.col("community"), F.col("degree")
    ).otherwise(0)
    with_volumes = candidate_weights.join(memberships, "node").join(
        prepare_skew_join(volumes), "option"
    )
    gains = with_volumes.withColumn(
        "gain", F.col("weight") - F.col("degree") * volume_without_node / total
    )
    best_candidates = greatest_per_key(gains, ["node"], ["gain", "option"])
    return best_candidates.select("node", F.col("option").alias("community"))

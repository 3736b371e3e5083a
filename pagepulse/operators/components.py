"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter.
Before each iteration, every task also contracts a bounded subset of the edges locally, which
usually leaves little work for the distributed steps.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.operators.joins import prepare_skew_join
from pagepulse.session import register_module_by_value, shuffle_partitions
from pagepulse.sources.workspace import StagingTable

register_module_by_value(__name__)

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` connected to another node, with the minimum node of its component as ``root``.

    ``edges`` must have two non-null columns of the same type. Direction, self-loops and duplicates are ignored.
    """
    spark = edges.sparkSession
    edge_table = StagingTable(spark)
    contracted_table = StagingTable(spark)
    while True:
        contracted_edges = contracted_table.hold(
            _contract_edges(
                edge_table.hold(_orient_edges(edges).distinct()), edges_per_task
            )
        )
        if _is_star_forest(contracted_edges):
            break
        edges = _small_star(_large_star(contracted_edges))
    return contracted_edges.union(
        contracted_edges.select("root").distinct().select("root", "root")
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and orient each edge from its larger endpoint (``node``) to its smaller one (``root``)."""
    endpoints = edges.toDF("one", "other").filter(F.col("one") != F.col("other"))
    return endpoints.select(
        F.greatest("one", "other").alias("node"), F.least("one", "other").alias("root")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_skew_join(edges.groupBy("node").agg(F.min("root").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    with_min_neighbour = edges.join(
        _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return with_min_neighbour.select(
        "node", F.coalesce("least", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_source = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return edges.join(_min_neighbours(edges), "node").select(new_source, "least")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every non-root node has exactly one edge, pointing to a root with no outgoing edges."""
    endpoints = edges.select("node", F.lit(1).alias("outgoing")).union(
        edges.select("root", F.lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("outgoing").alias("outgoing"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("outgoing") > 0) & (F.col("links") > 1)).isEmpty()


def _contract_edges(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Contract edges per partition. Range partitioning co-locates a root's edges unless there are too many."""
    num_partitions = max(
        shuffle_partitions(edges.sparkSession),
        math.ceil(edges.count() / edges_per_task),
    )
    return edges.repartitionByRange(num_partitions, "root", "node").mapInArrow(
        _contract_partition, edges.schema
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if batches:
        yield spanning_stars(*pa.concat_batches(batches).columns)


def spanning_stars(sources: pa.Array, targets: pa.Array) -> pa.RecordBatch:
    """Reduce an in-memory edge list to a star forest of ``node`` to ``root`` edges with the same connectivity."""
    nodes = pc.unique(pa.chunked_array([sources, targets])).sort()
    src, dst = (
        pc.index_in(endpoints, nodes).to_numpy() for endpoints in (sources, targets)
    )
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(leaves), "root": nodes.take(root[leaves])}
    )

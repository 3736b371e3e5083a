"""Helpers for joining a large, possibly skewed DataFrame to a lookup table with one row per join key."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 500_000


def prepare_skew_join(lookup: DataFrame) -> DataFrame:
    """Rebalance an aggregated lookup table so that Spark can split skewed partitions on the other side of a join.

    Adaptive query execution broadcasts a side that turns out to be small and otherwise splits skewed
    partitions, but it can split them only if both sides are shuffled for the join itself. A side that
    was just grouped by the join key skips that shuffle unless its partitioning is discarded first.
    """
    return lookup.hint("rebalance")


def broadcast_if_small(lookup: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a narrow lookup table if its row count bound, ``max_rows``, is small enough; otherwise rebalance it."""
    return (
        F.broadcast(lookup)
        if max_rows <= BROADCAST_ROW_LIMIT
        else prepare_skew_join(lookup)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

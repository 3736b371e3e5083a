"""Size-balanced sharding using sample-based range partitioning in Spark SQL.

Records are ordered by group hash, then by id hash. A size-weighted sample provides quantile boundaries, which
split the key space into many more ranges than shards. Range sizes are then computed exactly, oversized ranges
are resampled and split again, and whole ranges are assigned to shards.

Only boundaries and per-range totals are collected to the driver. Their number depends on the number of shards.
"""

import heapq
from collections import Counter
from itertools import count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from pagepulse.llm.expressions import nested_literal, unique_column_name
from pagepulse.operators.joins import broadcast_if_small

RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 32
TOLERANCE = 0.02
# The rows of a shard are numbered in 2 ** SUBPARTITION_BITS separate subpartitions.
SUBPARTITION_BITS = 10

_MAX_LONG = 2**63 - 1
_POINTS_TYPE = "array<struct<key:long,tie:long>>"

# A record's sort key: (group hash, id hash).
Point = tuple[int, int]


def assign_shards(
    df: DataFrame,
    num_shards: int,
    id_column: str,
    size_column: str,
    group_column: str,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's position within its shard in pseudorandom order.

    The rows of a group share a shard unless that would put it more than ``tolerance`` above the mean size. Shard
    sizes differ by at most the largest range: a sixteenth of the mean, or one larger group or record. Null is a
    valid group and id, and sizes that are null or below 1 count as 1. Rows with the same group and id share a
    shard and get distinct slots. Existing ``shard`` or ``slot`` columns are replaced, and all others pass through.
    Empty input gives empty output. The input is scanned several times; its partitioning does not affect the result.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}.")
    group_hash, id_hash = (
        F.shiftrightunsigned(F.xxhash64(name), 1) for name in (group_column, id_column)
    )
    sort_key = F.struct(group_hash.alias("key"), id_hash.alias("tie"))
    records = df.select(
        sort_key.alias("point"),
        F.greatest(F.col(size_column).cast("long"), F.lit(1)).alias("size"),
    )
    boundaries, shard_by_range = _plan_shards(records, num_shards, tolerance)
    shard_lookup = nested_literal(
        [shard_by_range.get(i, 0) for i in range(len(boundaries) + 1)], "array<int>"
    )
    key_column = unique_column_name(df, "point")
    sharded_df = df.withColumn(key_column, sort_key).withColumn(
        "shard", shard_lookup[_find_range_index(F.col(key_column), boundaries)]
    )
    return _assign_slots(
        sharded_df, F.col(key_column).tie, F.col(key_column).key, num_shards
    ).drop(key_column)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write rows to a new Parquet directory, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _plan_shards(
    records: DataFrame, num_shards: int, tolerance: float
) -> tuple[list[Point], dict[int, int]]:
    """Split oversized ranges, starting from one. Return inclusive upper bounds (except the last) and each range's shard."""
    boundaries: list[Point] = []
    for iteration in count():
        ranged_df = records.withColumn(
            "range", _find_range_index(F.col("point"), boundaries)
        )
        endpoints = F.min("point").alias("first"), F.max("point").alias("last")
        range_stats = (
            ranged_df.groupBy("range")
            .agg(F.sum("size").alias("size"), *endpoints)
            .collect()
        )
        mean_shard_size = sum(row.size for row in range_stats) / num_shards
        target_size = mean_shard_size / RANGES_PER_SHARD
        shard_by_range, shard_sizes = _assign_ranges(range_stats, num_shards)

        oversized = [
            row
            for row in range_stats
            if row.size > 2 * target_size and row.first != row.last
        ]
        multi_group = [row for row in oversized if row.first.key != row.last.key]
        # Split within a group only when no oversized multi-group ranges remain.
        to_split = multi_group or [
            row
            for row in oversized
            if shard_sizes[shard_by_range[row.range]]
            > (1 + tolerance) * mean_shard_size
        ]
        if not to_split:
            return boundaries, shard_by_range
        to_split_df = ranged_df.filter(
            F.col("range").isin([row.range for row in to_split])
        )
        sampled_bounds = _sample_boundaries(
            to_split_df, target_size, keep_groups=bool(multi_group), seed=iteration
        )
        # Splitting off a range's first group or record guarantees progress even if the sample misses the range.
        fallback_bounds = [
            (row.first.key, _MAX_LONG if multi_group else row.first.tie)
            for row in to_split
        ]
        boundaries = sorted({*boundaries, *sampled_bounds, *fallback_bounds})


def _find_range_index(sort_key: Column, boundaries: list[Point]) -> Column:
    """Count the boundaries strictly below the sort key, using binary search."""
    boundary_array = nested_literal(
        [{"key": group_hash, "tie": id_hash} for group_hash, id_hash in boundaries],
        _POINTS_TYPE,
    )
    steps = nested_literal(
        [1 << power for power in reversed(range(len(boundaries).bit_length()))],
        "array<int>",
    )

    def advance(index: Column, step: Column) -> Column:
        return index + F.when(
            F.get(boundary_array, index + step - 1) < sort_key, step
        ).otherwise(0)

    return F.aggregate(steps, F.lit(0), advance)


def _sample_boundaries(
    ranged_df: DataFrame, target_size: float, keep_groups: bool, seed: int
) -> list[Point]:
    """Return boundaries that split ranges to roughly the target size, estimated from a size-weighted sample."""
    size_per_sample = target_size / SAMPLES_PER_RANGE
    uniform = F.shiftrightunsigned(F.xxhash64("point", F.lit(seed)), 11) / 2.0**53
    id_hash = F.lit(_MAX_LONG) if keep_groups else F.col("point.tie")
    sample = (
        ranged_df.filter(uniform * size_per_sample < F.col("size"))
        .groupBy("range", F.col("point.key").alias("key"), id_hash.alias("tie"))
        .agg(F.sum(F.greatest("size", F.ceil(F.lit(size_per_sample)))).alias("weight"))
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("range").orderBy("key", "tie")
    )
    is_boundary = F.floor(cumulative_weight / target_size) > F.floor(
        (cumulative_weight - F.col("weight")) / target_size
    )
    quantiles = sample.withColumn("crosses", is_boundary).filter("crosses").collect()
    # Add a boundary just before each large group to isolate it in its own range.
    large_group_bounds = [
        (row.key - 1, _MAX_LONG)
        for row in quantiles
        if keep_groups and row.weight >= target_size
    ]
    return [(row.key, row.tie) for row in quantiles] + large_group_bounds


def _assign_ranges(
    range_stats: list[Row], num_shards: int
) -> tuple[dict[int, int], Counter]:
    """Assign ranges, largest first, to the least loaded shard. Return the range-to-shard mapping and shard sizes."""
    load_heap = [(0, shard) for shard in range(num_shards)]
    shard_by_range = {}
    for row in sorted(range_stats, key=lambda row: (-row.size, row.range)):
        load, shard = load_heap[0]
        heapq.heapreplace(load_heap, (load + row.size, shard))
        shard_by_range[row.range] = shard
    return shard_by_range, Counter({shard: load for load, shard in load_heap})


def _assign_slots(
    sharded_df: DataFrame, id_hash: Column, group_hash: Column, num_shards: int
) -> DataFrame:
    """Number each shard's rows in id hash order, using subpartitions so that no task sorts a whole shard."""
    subpartition_column = unique_column_name(sharded_df, "lane")
    offset_column = unique_column_name(sharded_df, "before")
    subpartitioned_df = sharded_df.withColumn(
        subpartition_column,
        F.col("shard").cast("long") * 2**SUBPARTITION_BITS
        + F.shiftright(id_hash, 63 - SUBPARTITION_BITS),
    )
    offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy(subpartition_column)
    ) - F.col("count")
    offsets_df = (
        subpartitioned_df.groupBy("shard", subpartition_column)
        .count()
        .select(subpartition_column, offset.alias(offset_column))
    )
    slot = (
        F.col(offset_column)
        + F.row_number().over(
            Window.partitionBy(subpartition_column).orderBy(id_hash, group_hash)
        )
        - 1
    )
    return (
        subpartitioned_df.join(
            broadcast_if_small(offsets_df, num_shards << SUBPARTITION_BITS),
            subpartition_column,
        )
        .withColumn("slot", slot)
        .drop(subpartition_column, offset_column)
    )

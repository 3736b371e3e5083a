"""Range queries over stored hour buckets. Both bounds are inclusive."""

import re
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.ranges import point_to_blocks, range_to_blocks
from pagepulse.functions.times import (
    HOUR,
    DATE_HOUR_PATTERN,
    format_hour_bucket,
    hour_bucket,
    descending_time_key,
    parse_hour,
    parse_hour_bucket,
    period_start,
)
from pagepulse.operators.joins import prepare_skew_join
from pagepulse.plans.serving.lookups import read_requests
from pagepulse.sources.datasets import read_table
from pagepulse.sources.workspace import materialize

# Four-digit years span fewer than 2 ** 27 hours.
HOUR_LEVELS = 27

RANGE_KEY = ["first", "last"]


@dataclass(frozen=True)
class HourRange:
    """An inclusive range of UTC hours from ``first`` to ``last``. A reversed range is empty."""

    first: datetime
    last: datetime

    @classmethod
    def parse(cls, from_hour: str, to_hour: str) -> "HourRange":
        """Read two hours such as ``2024-12-01-10``. A malformed one raises ``ValueError``."""
        return cls(_hour_to_datetime(from_hour), _hour_to_datetime(to_hour))


def _hour_to_datetime(text: str) -> datetime:
    if not re.fullmatch(DATE_HOUR_PATTERN, text or ""):
        raise ValueError(f"Expected an hour such as 2024-12-01-10, got {text!r}.")
    return datetime(*map(int, text.split("-")))


def _count_with_first_user_name(pages: DataFrame, *group_columns: str) -> DataFrame:
    """Count pages per group, keeping the first user name in stored order because users can be renamed."""
    row = F.struct(
        "date_hour",
        descending_time_key("created_at").alias("age"),
        "page_id",
        "user_name",
    )
    return pages.groupBy(*group_columns).agg(
        F.min(row).alias("first_row"), F.count("*").alias("page_count")
    )


def count_users_in_range(pages: DataFrame, hour_range: HourRange) -> DataFrame:
    """Count pages per user within one range of hour buckets."""
    first = format_hour_bucket(hour_range.first)
    last = format_hour_bucket(hour_range.last)
    pages_in_range = pages.filter(
        F.col("date_hour").between(first, last)
        & parse_hour_bucket("date_hour").isNotNull()
    )
    return _count_with_first_user_name(pages_in_range, "user_id").select(
        F.lit(first).alias("from_hour"),
        F.lit(last).alias("to_hour"),
        "user_id",
        "first_row.user_name",
        "page_count",
    )


def _with_hour_numbers(requests: DataFrame) -> DataFrame:
    return requests.withColumns(
        {"first": parse_hour("from_hour"), "last": parse_hour("to_hour")}
    )


def _split_ranges_into_blocks(requests: DataFrame) -> DataFrame:
    """Explode each distinct valid range into one row per block."""
    raw_ranges = requests.select("from_hour", "to_hour").distinct()
    ranges = _with_hour_numbers(raw_ranges).select(RANGE_KEY).distinct()
    return ranges.withColumn(
        "block", F.explode(range_to_blocks(F.col("first"), F.col("last"), HOUR_LEVELS))
    )


def _explode_bucket_blocks(buckets: DataFrame) -> DataFrame:
    """Explode each well-formed bucket into one row per block that contains it."""
    hours = buckets.withColumn("hour", parse_hour_bucket("date_hour"))
    blocks = F.when(
        F.col("hour").isNotNull(), point_to_blocks(F.col("hour"), HOUR_LEVELS)
    )
    return hours.withColumn("block", F.explode(blocks))


def compute_range_totals(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the ``status``, hour count and total page count for each range request."""
    buckets = pages.groupBy("date_hour").count()
    block_counts = prepare_skew_join(
        _explode_bucket_blocks(buckets)
        .groupBy("block")
        .agg(F.sum("count").alias("pages"))
    )
    totals = (
        _split_ranges_into_blocks(requests)
        .join(block_counts, "block")
        .groupBy(RANGE_KEY)
        .agg(F.sum("pages").alias("pages"))
    )

    hour_count = F.col("last") - F.col("first") + 1
    return (
        _with_hour_numbers(requests)
        .join(prepare_skew_join(totals), RANGE_KEY, "left")
        .select(
            "request_id",
            F.when(hour_count.isNull(), "invalid")
            .when(hour_count <= 0, "empty")
            .otherwise("ok")
            .alias("status"),
            F.when(hour_count <= 0, 0).otherwise(hour_count).alias("hour_count"),
            F.when(hour_count.isNotNull(), F.zeroifnull("pages")).alias("pages"),
        )
    )


def count_users_in_ranges(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Count pages per user for each distinct valid range.

    Counts are pre-aggregated by bucket and user, then reused across overlapping ranges.
    """
    buckets = _explode_bucket_blocks(pages.select("date_hour").distinct())
    # Materialize for accurate size statistics, so Spark broadcasts this side and the counts stay distributed.
    range_buckets = materialize(
        _split_ranges_into_blocks(requests)
        .join(buckets, "block")
        .select(*RANGE_KEY, "date_hour")
    )
    counts = (
        _count_with_first_user_name(pages, "date_hour", "user_id")
        .join(range_buckets, "date_hour")
        .groupBy(*RANGE_KEY, "user_id")
        .agg(
            F.min("first_row").alias("first_row"),
            F.sum("page_count").alias("page_count"),
        )
    )
    return counts.select(
        hour_bucket(period_start("first", HOUR)).alias("from_hour"),
        hour_bucket(period_start("last", HOUR)).alias("to_hour"),
        "user_id",
        "first_row.user_name",
        "page_count",
    )


def user_counts_in_range(
    spark: SparkSession,
    data_dir: str,
    from_hour: str = "2024-12-01-10",
    to_hour: str = "2024-12-01-14",
) -> DataFrame:
    """Count each user's pages over one range of hour buckets.

    Both bounds are inclusive. The user name comes from the user's first row in stored order. A malformed
    hour raises ``ValueError`` and a reversed range is empty.
    """
    return count_users_in_range(
        read_table(spark, data_dir, "pages_by_time"),
        HourRange.parse(from_hour, to_hour),
    )


def range_request_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every hour-range request and count the pages in its range.

    ``status`` is ``invalid`` for a malformed hour, ``empty`` for a reversed range and otherwise ``ok``, so
    one bad request does not fail the batch.
    """
    return compute_range_totals(
        read_table(spark, data_dir, "pages_by_time"),
        read_requests(spark, data_dir, "time_range"),
    )


def user_counts_for_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's pages in all requested hour ranges at once.

    Requests that parse to the same range are deduplicated. Invalid, reversed and empty ranges return no rows.
    """
    requests = read_requests(spark, data_dir, "time_range")
    return count_users_in_ranges(read_table(spark, data_dir, "pages_by_time"), requests)

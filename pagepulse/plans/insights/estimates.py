"""Approximate analytics using sketches and samples, for when exact results are not worth the shuffle cost."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.columns import is_non_bot
from pagepulse.functions.times import DAY, period_index, period_start, utc_date
from pagepulse.operators.ranking import top_per_group
from pagepulse.sources.datasets import read_table
from pagepulse.sources.folder_table import overwrite_partitions
from pagepulse.sources.layouts import DayLayout
from pagepulse.sources.store import PAGES_BY_TIME
from pagepulse.sources.workspace import work_folder

# 2 ** 14 registers: at most 16 KB per sketch, and a standard error under 1%.
HLL_BITS = 14

HEAVY_HITTER_SHARE = 0.002
# Number of tasks whose frequent-item sketches are merged together before the final merge.
SKETCH_FAN_IN = 512

SAMPLE_ROWS = 10


def sketch_creators(pages: DataFrame) -> DataFrame:
    """Return the page count and a HyperLogLog sketch of creators per domain and day."""
    day_start = period_start(period_index("created_at", DAY), DAY).alias("day_start")
    grouped = pages.dropna(subset="domain").groupBy("domain", day_start)
    # Hash the ids first because the sketch would skip empty strings.
    return grouped.agg(
        F.count("*").alias("pages"),
        F.hll_sketch_agg(F.xxhash64("user_id"), HLL_BITS).alias("sketch"),
    )


def estimate_creators(sketches: DataFrame) -> DataFrame:
    """Merge sketches into page counts and estimated distinct creators per domain-day, domain, day and overall."""
    grain = F.lit(["domain_day", "domain", "day", "all"])[F.grouping_id().cast("int")]
    cube = sketches.withColumn("activity_date", utc_date("day_start")).cube(
        "domain", "activity_date"
    )
    return cube.agg(
        grain.alias("grain"),
        F.sum("pages").alias("pages"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("creators"),
    ).select("grain", "domain", "activity_date", "pages", "creators")


def find_heavy_creators(
    pages: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find heavy hitters: every user with at least ``share`` of all pages, and none below ``share / 2``.

    Uses a single scan, in which each task keeps a fixed-size frequent-items sketch. The count error is under
    ``share / 4`` of all pages, so a threshold of ``0.75 * share`` satisfies both guarantees.
    """
    max_items = F.lit(math.ceil(16 / share))
    sketch = F.call_function("approx_top_k_accumulate", "user_id", max_items).alias(
        "sketch"
    )
    with_task_group = pages.select(
        "user_id", F.floor(F.spark_partition_id() / SKETCH_FAN_IN).alias("tasks")
    )
    sketches = with_task_group.groupBy("tasks").agg(sketch, F.count("*").alias("pages"))
    # Group by a constant: a global aggregation would also combine the sketches of empty partitions, which fails.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", "sketch", max_items).alias("sketch"),
        F.sum("pages").alias("total_pages"),
    )
    top_users = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(math.ceil(2 / share))
    )
    estimates = merged.select(
        F.inline(top_users).alias("user_id", "pages"), "total_pages"
    )
    return estimates.filter(F.col("pages") >= 0.75 * share * F.col("total_pages"))


def draw_stratified_sample(
    pages: DataFrame, rows: int = SAMPLE_ROWS, seed: int = 0
) -> DataFrame:
    """Sample the ``rows`` non-bot pages with the smallest key hashes from each domain and day.

    Sampling is uniform within each stratum and deterministic for a given seed and input.
    """
    stratum_cols = ["domain", "activity_date"]
    key = PAGES_BY_TIME.key
    eligible = (
        pages.filter(is_non_bot())
        .dropna(subset="domain")
        .withColumn("activity_date", utc_date("created_at"))
    )
    sampled = top_per_group(
        eligible, stratum_cols, [F.xxhash64(F.lit(seed), *key), *key], rows
    )
    stratum_sizes = eligible.groupBy(stratum_cols).agg(
        F.count("*").alias("stratum_rows")
    )
    return sampled.join(stratum_sizes, stratum_cols).select(
        *key, *stratum_cols, "page_title", "stratum_rows"
    )


def approx_distinct_creators(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store a sketch of the creators per domain and day, and estimate rollup totals from the sketches.

    A user who is active on several days or domains counts once at a coarser grain, without rescanning the
    pages.
    """
    sketches = sketch_creators(read_table(spark, data_dir, "pages_by_time"))
    stored = overwrite_partitions(
        sketches,
        f"{work_folder(spark, work_dir)}/creator_sketches",
        DayLayout("day_start"),
    )
    return estimate_creators(stored)


def approx_heavy_creators(
    spark: SparkSession, data_dir: str, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find the accounts that create a large share of all pages, with approximate counts.

    These are the hot keys that other jobs and stores have to handle.
    """
    return find_heavy_creators(read_table(spark, data_dir, "pages_by_time"), share)


def review_sample(
    spark: SparkSession, data_dir: str, rows: int = SAMPLE_ROWS, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of non-bot pages from every domain and day for manual review.

    ``stratum_rows`` provides the weight for extrapolating findings to all pages.
    """
    return draw_stratified_sample(
        read_table(spark, data_dir, "pages_by_time"), rows, seed
    )

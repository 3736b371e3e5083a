"""Creator analytics: profiles, name and bot flag history, creation bursts and retention."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagepulse.functions.columns import is_non_bot, most_frequent
from pagepulse.functions.times import (
    MINUTE,
    to_micros,
    period_index,
    add_duration,
    utc_date,
)
from pagepulse.operators.ordered import Ordering
from pagepulse.sources.datasets import read_table

# The order in which a user created their pages.
USER_TIMELINE_ORDER = Ordering(["user_id"], ["created_at", "page_id", "date_hour"])

BURST_WINDOW = 10 * MINUTE
MIN_BURST_PAGES = 10


def profile_users(pages: DataFrame) -> DataFrame:
    """Return one row per user with their latest name, page and bot page counts, activity period and main domain."""
    name_struct = F.when(
        F.col("user_name").isNotNull(),
        F.struct(*USER_TIMELINE_ORDER.order, "user_name"),
    )
    per_domain = pages.groupBy("user_id", "domain").agg(
        F.max(name_struct).alias("naming"),
        F.count("*").alias("domain_pages"),
        F.count_if("is_bot").alias("bot_pages"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
        F.collect_set(utc_date("created_at")).alias("days"),
    )
    return per_domain.groupBy("user_id").agg(
        F.max("naming")["user_name"].alias("user_name"),
        F.sum("domain_pages").alias("pages"),
        F.sum("bot_pages").alias("bot_pages"),
        F.min("first_created_at").alias("first_created_at"),
        F.max("last_created_at").alias("last_created_at"),
        F.size(F.array_distinct(F.flatten(F.collect_list("days"))))
        .cast("long")
        .alias("active_days"),
        F.count("domain").alias("domains"),
        most_frequent("domain", "domain_pages").alias("main_domain"),
    )


def build_name_history(pages: DataFrame) -> DataFrame:
    """Return one row per consecutive run of a user's name, with its validity period and page count."""
    return _build_attribute_history(pages, "user_name").withColumnRenamed(
        "number", "name_number"
    )


def build_bot_flag_history(pages: DataFrame) -> DataFrame:
    """Return one row per consecutive run of the bot flag, for users whose flag has changed."""
    periods = _build_attribute_history(pages, "is_bot").withColumnRenamed(
        "number", "flag_number"
    )
    return periods.filter((F.col("flag_number") > 1) | F.col("valid_until").isNotNull())


def _build_attribute_history(pages: DataFrame, attribute: str) -> DataFrame:
    """Build the SCD Type 2 history of a user attribute. Null values are not counted and do not end a run."""
    non_null_pages = USER_TIMELINE_ORDER.sliced(pages.dropna(subset=attribute))
    runs = USER_TIMELINE_ORDER.runs(non_null_pages, attribute, at="created_at")
    return runs.withColumnsRenamed(
        {"since": "valid_from", "until": "valid_until", "rows": "pages"}
    )


def find_bursts(
    pages: DataFrame,
    duration: timedelta = BURST_WINDOW,
    min_pages: int = MIN_BURST_PAGES,
) -> DataFrame:
    """Find users who created at least ``min_pages`` non-bot pages within ``duration``, with their peak count.

    Rows are bucketed into intervals of ``6 * duration``, each with a copy of the preceding ``duration``,
    which bounds the size of a window partition. The sliding count is the difference of two running sums.
    """
    bucket_size = 6 * duration
    timestamp_counts = (
        pages.filter(is_non_bot()).groupBy("user_id", "created_at").count()
    )
    row_bucket = period_index("created_at", bucket_size)
    end_bucket = period_index(add_duration("created_at", duration), bucket_size)
    window = Window.partitionBy("user_id", "stretch").orderBy(
        F.unix_micros("created_at")
    )
    running_total = F.sum("count").over(
        window.rangeBetween(Window.unboundedPreceding, 0)
    )
    expired_total = F.sum("count").over(
        window.rangeBetween(Window.unboundedPreceding, -to_micros(duration))
    )
    bursts = (
        timestamp_counts.withColumn(
            "stretch", F.explode(F.sequence(row_bucket, end_bucket))
        )
        .withColumn("burst", running_total - F.zeroifnull(expired_total))
        .filter((F.col("stretch") == row_bucket) & (F.col("burst") >= min_pages))
    )
    return bursts.groupBy("user_id").agg(
        F.max("burst").alias("peak_pages"),
        most_frequent("created_at", "burst").alias("peak_at"),
        F.sum("count").alias("burst_rows"),
    )


def compute_retention(pages: DataFrame) -> DataFrame:
    """Compute daily retention for user cohorts defined by the date of their first non-bot page."""
    active_days = (
        pages.filter(is_non_bot())
        .select("user_id", utc_date("created_at").alias("day"))
        .distinct()
    )
    cohorts = (
        active_days.withColumn(
            "cohort_date", F.min("day").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_date", F.datediff("day", "cohort_date").alias("days_later"))
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_date")),
        )
    )
    retention = (F.col("active_users") / F.col("cohort_users")).alias("retention")
    return cohorts.select(
        "cohort_date", "days_later", "cohort_users", "active_users", retention
    )


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every creator: current name, page and bot page counts, activity period and main domain.

    The name is the latest non-null one. The main domain is the one where the user has the most pages, with
    ties broken by domain name in ascending order.
    """
    return profile_users(read_table(spark, data_dir, "pages_by_time"))


def user_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each user's names with their validity periods, since renames split users in the reports.

    Reverting to an earlier name starts a new period. The current period has a null ``valid_until``.
    """
    return build_name_history(read_table(spark, data_dir, "pages_by_time"))


def bot_flag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show when accounts gained or lost their bot flag, which moves them into or out of the bot report.

    Users whose flag never changed are excluded, and pages with a null flag are ignored.
    """
    return build_bot_flag_history(read_table(spark, data_dir, "pages_by_time"))


def unflagged_mass_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that create ten pages in ten minutes without a bot flag.

    The bot report misses these. The ten-minute sliding window spans domains and hour and day boundaries.
    """
    return find_bursts(read_table(spark, data_dir, "pages_by_time"))


def creator_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many creators return on the days after their first page.

    Users who started on the same UTC day form a cohort. Bot pages are excluded.
    """
    return compute_retention(read_table(spark, data_dir, "pages_by_time"))

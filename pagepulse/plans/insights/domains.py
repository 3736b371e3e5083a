"""Domain analytics: daily volume, top creators, activity spikes and creator concentration."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagepulse.functions.columns import ceil_div, most_frequent
from pagepulse.functions.times import HOUR, period_index, period_start, utc_date
from pagepulse.operators.ordered import Ordering
from pagepulse.operators.ranking import top_per_group
from pagepulse.plans.reports.hourly import TOP_USERS
from pagepulse.sources.datasets import read_table
from pagepulse.sources.workspace import materialize

SPIKE_LOOKBACK_HOURS = 24
SPIKE_FACTOR = 5
MIN_SPIKE_PAGES = 10


def roll_up_domains(pages: DataFrame) -> DataFrame:
    """Aggregate daily pages, creators and bot share by domain, language, family and overall.

    Domains have the form ``language.family.rest``. Pages are pre-aggregated per user, so only those
    counts are exploded across the four grains.
    """
    per_user = pages.groupBy(
        utc_date("created_at").alias("activity_date"), "domain", "user_id"
    ).agg(
        F.count("*").alias("pages"),
        F.count_if("is_bot").alias("bot_pages"),
        F.count("is_bot").alias("flags"),
    )
    parts = F.split("domain", r"\.")
    grains = {
        "domain": F.col("domain"),
        "language": F.get(parts, 0),
        "family": F.get(parts, 1),
        "all": F.lit(None),
    }
    groups = [
        F.struct(F.lit(grain).alias("grain"), name.alias("group_name"))
        for grain, name in grains.items()
    ]
    return (
        per_user.select("*", F.inline(F.array(*groups)))
        .groupBy("activity_date", "grain", "group_name")
        .agg(
            F.sum("pages").alias("pages"),
            F.count_distinct("user_id").alias("creators"),
            F.sum("bot_pages").alias("bot_pages"),
            F.try_divide(F.sum("bot_pages"), F.sum("flags")).alias("bot_share"),
        )
    )


def rank_domain_users(pages: DataFrame, limit: int = TOP_USERS) -> DataFrame:
    """Return the top users per domain and day, with their previous-day rank among all of the domain's users."""
    group_cols = ["activity_date", "domain"]
    ranking = Ordering(group_cols, [-F.col("pages"), "user_id"])
    dated_pages = pages.dropna(subset="domain").withColumn(
        "activity_date", utc_date("created_at")
    )
    counts = materialize(
        dated_pages.groupBy(*group_cols, "user_id").agg(F.count("*").alias("pages"))
    )
    top_users = top_per_group(counts, group_cols, ranking.order, limit)
    previous_ranks = ranking.numbered(ranking.sliced(counts), "previous_place").select(
        F.date_add("activity_date", 1).alias("activity_date"),
        "domain",
        "user_id",
        "previous_place",
    )
    joined = top_users.join(previous_ranks, [*group_cols, "user_id"], "left")
    return joined.select(
        *group_cols, F.col("place").cast("long"), "user_id", "pages", "previous_place"
    )


def find_spikes(
    pages: DataFrame, factor: int = SPIKE_FACTOR, min_pages: int = MIN_SPIKE_PAGES
) -> DataFrame:
    """Find hours in which a domain reached ``factor`` times its trailing 24-hour mean, with each hour's top user."""
    hourly_counts = (
        pages.dropna(subset="domain")
        .groupBy("domain", period_index("created_at", HOUR).alias("hour"), "user_id")
        .count()
        .groupBy("domain", "hour")
        .agg(
            F.sum("count").alias("pages"),
            most_frequent("user_id", "count").alias("top_user_id"),
            F.max("count").alias("top_user_pages"),
        )
    )
    lookback = (
        Window.partitionBy("domain")
        .orderBy("hour")
        .rangeBetween(-SPIKE_LOOKBACK_HOURS, -1)
    )
    with_baseline = hourly_counts.withColumn(
        "previous_pages", F.zeroifnull(F.sum("pages").over(lookback))
    )
    meets_threshold = (
        F.col("pages") * SPIKE_LOOKBACK_HOURS >= F.col("previous_pages") * factor
    )
    hour_start = period_start("hour", HOUR).alias("hour_start")
    spikes = with_baseline.filter(meets_threshold & (F.col("pages") >= min_pages))
    return spikes.select(
        "domain", hour_start, "pages", "previous_pages", "top_user_id", "top_user_pages"
    )


def compute_concentration(pages: DataFrame) -> DataFrame:
    """Compute each domain's top creator share, fewest creators covering half its pages, and Gini index.

    All three are derived from a histogram of pages per user. A domain with ``n`` pages has fewer
    than ``sqrt(2 * n)`` distinct counts, and its users never need to be sorted or self-joined.
    """
    per_user = (
        pages.dropna(subset="domain")
        .groupBy("domain", "user_id")
        .agg(F.count("*").alias("each"))
    )
    histogram = per_user.groupBy("domain", "each").agg(
        F.count("*").alias("users"), F.sum("each").alias("made")
    )
    domain_window = Window.partitionBy("domain")
    higher_counts_window = domain_window.orderBy(F.desc("each")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_above(col_name: str) -> Column:
        return F.zeroifnull(F.sum(col_name).over(higher_counts_window))

    users_below = (
        F.sum("users").over(domain_window) - sum_above("users") - F.col("users")
    )
    pages_to_half = ceil_div(F.sum("made").over(domain_window), 2) - sum_above("made")
    users_to_half = sum_above("users") + F.call_function(
        "div", pages_to_half + F.col("each") - 1, F.col("each")
    )
    metric_terms = histogram.withColumns(
        {
            # Sum of pairwise differences: a count is added once per user below it and subtracted once per user above.
            "differences": F.col("made").cast("decimal(19)")
            * (users_below - sum_above("users")).cast("decimal(18)"),
            "to_half": F.when(pages_to_half.between(1, F.col("made")), users_to_half),
        }
    )
    return metric_terms.groupBy("domain").agg(
        F.sum("users").alias("creators"),
        F.sum("made").alias("pages"),
        (F.max("each") / F.sum("made")).alias("top_share"),
        F.max("to_half").alias("half_creators"),
        (F.sum("differences").cast("double") / F.sum("users") / F.sum("made")).alias(
            "gini"
        ),
    )


def domain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily pages, distinct creators and bot share by domain, language, site family and overall.

    ``grain`` identifies each row's aggregation level. The bot share ignores pages with a null bot flag.
    """
    return roll_up_domains(read_table(spark, data_dir, "pages_by_time"))


def top_users_per_domain(
    spark: SparkSession, data_dir: str, limit: int = TOP_USERS
) -> DataFrame:
    """Rank the top creators per domain and day, with their previous-day rank.

    ``previous_place`` may exceed the limit, and is null if the user created no pages on the domain the day before.
    """
    return rank_domain_users(read_table(spark, data_dir, "pages_by_time"), limit)


def domain_hour_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which a domain's new page count is far above its mean over the previous 24 hours.

    A spike has at least ten pages and five times the trailing hourly mean. Its top user is included as a
    starting point for investigation.
    """
    return find_spikes(read_table(spark, data_dir, "pages_by_time"))


def creator_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each domain depends on a few creators.

    A small ``half_creators`` or a ``gini`` near 1 means that losing a few accounts would halve the site's
    growth.
    """
    return compute_concentration(read_table(spark, data_dir, "pages_by_time"))

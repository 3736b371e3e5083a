"""Title analytics: re-created titles, cross-domain topics, namespace breakdown and trending words."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagepulse.functions.columns import is_non_bot
from pagepulse.functions.times import DAY, add_duration, utc_date
from pagepulse.functions.titles import title_namespace, title_topic, title_words
from pagepulse.operators.ranking import top_per_group
from pagepulse.sources.datasets import read_table
from pagepulse.sources.workspace import materialize

DOMAIN_TITLE_KEY = ["domain", "page_title"]
TRENDING_WORDS_LIMIT = 20


def filter_titled_pages(pages: DataFrame) -> DataFrame:
    """Return pages with a non-null domain and a non-empty title."""
    return pages.filter(F.col("domain").isNotNull() & (F.col("page_title") != ""))


def prefilter_duplicate_titles(pages: DataFrame) -> DataFrame:
    """Return all titled pages with a duplicate domain and title, plus rare false positives from hash collisions.

    Most titles are unique. Counting 8-byte hashes filters those out before any grouping on strings.
    """
    hashed = filter_titled_pages(pages).withColumn(
        "title_hash", F.xxhash64(*DOMAIN_TITLE_KEY)
    )
    duplicate_hashes = materialize(
        hashed.groupBy("title_hash").count().filter("count > 1").drop("count")
    )
    return hashed.join(duplicate_hashes, "title_hash", "left_semi").drop("title_hash")


def find_recreations(pages: DataFrame) -> DataFrame:
    """Find titles with multiple page ids on the same domain, along with their first creator."""
    title_stats = (
        prefilter_duplicate_titles(pages)
        .groupBy(DOMAIN_TITLE_KEY)
        .agg(
            F.count_distinct("page_id").alias("creations"),
            F.count_distinct("user_id").alias("creators"),
            F.min(F.struct("created_at", "user_id"))["user_id"].alias("first_user_id"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
    )
    return title_stats.filter(F.col("creations") > 1)


def compute_topic_spread(pages: DataFrame) -> DataFrame:
    """Return topics found on multiple domains, with the first domain and the number reached within a day."""
    first_seen = (
        filter_titled_pages(pages)
        .groupBy(title_topic("page_title").alias("topic"), "domain")
        .agg(F.min("created_at").alias("taken_at"))
    )
    topic_window = Window.partitionBy("topic")
    with_topic_stats = first_seen.withColumns(
        {
            "domains": F.count("*").over(topic_window),
            "first_created_at": F.min("taken_at").over(topic_window),
        }
    )
    topics = (
        with_topic_stats.filter(F.col("domains") > 1)
        .groupBy("topic", "domains", "first_created_at")
        .agg(
            F.min(F.struct("taken_at", "domain"))["domain"].alias("first_domain"),
            F.count_if(F.col("taken_at") < add_duration("first_created_at", DAY)).alias(
                "domains_in_first_day"
            ),
        )
    )
    return topics.select(
        "topic", "domains", "first_domain", "first_created_at", "domains_in_first_day"
    )


def count_namespaces(pages: DataFrame) -> DataFrame:
    """Count pages and bot pages per domain and namespace, with each namespace's share of its domain."""
    counts = pages.groupBy(
        "domain", title_namespace("page_title").alias("title_namespace")
    ).agg(F.count("*").alias("pages"), F.count_if("is_bot").alias("bot_pages"))
    return counts.withColumn(
        "domain_share",
        F.col("pages") / F.sum("pages").over(Window.partitionBy("domain")),
    )


def find_trending_words(
    pages: DataFrame, limit: int = TRENDING_WORDS_LIMIT
) -> DataFrame:
    """Find each day's title words with the largest day-over-day increase in non-bot pages."""
    words = pages.filter(is_non_bot()).select(
        utc_date("created_at").alias("activity_date"),
        F.explode(title_words("page_title")).alias("word"),
    )
    counts = words.groupBy("activity_date", "word").agg(F.count("*").alias("pages"))
    previous_day_window = (
        Window.partitionBy("word")
        .orderBy(F.unix_date("activity_date"))
        .rangeBetween(-1, -1)
    )
    with_baseline = counts.withColumn(
        "previous_pages", F.zeroifnull(F.sum("pages").over(previous_day_window))
    )
    trending = with_baseline.withColumn(
        "rise", F.col("pages") - F.col("previous_pages")
    ).filter("rise > 0")
    top_words = top_per_group(
        trending, ["activity_date"], [F.desc("rise"), "word"], limit
    )
    return top_words.select("activity_date", "place", "word", "pages", "previous_pages")


def recreated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List titles that were created more than once on the same domain.

    These were deleted and re-created, which often indicates spam or a dispute. Duplicate records of the same
    page do not count.
    """
    return find_recreations(read_table(spark, data_dir, "pages_by_time"))


def cross_domain_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace topics that appear on several domains: where they began and how fast they spread.

    Titles map to the same topic if they differ only in case or in spaces versus underscores.
    """
    return compute_topic_spread(read_table(spark, data_dir, "pages_by_time"))


def namespace_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each domain's new pages by namespace, with bot page counts.

    This separates growth in articles from talk, user and maintenance pages.
    """
    return count_namespaces(read_table(spark, data_dir, "pages_by_time"))


def trending_title_words(
    spark: SparkSession, data_dir: str, limit: int = TRENDING_WORDS_LIMIT
) -> DataFrame:
    """Find each day's top trending words in the titles of non-bot pages.

    Bot pages are excluded because their templated titles would dominate the results.
    """
    return find_trending_words(read_table(spark, data_dir, "pages_by_time"), limit)

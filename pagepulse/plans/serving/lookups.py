"""Lookups by domain, user and page id, for a single key or a batch of requests.

Keys are compared by exact string equality. A null or unknown key matches nothing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.times import descending_time_key
from pagepulse.operators.joins import prepare_skew_join
from pagepulse.operators.ordered import SLICE_COLUMN, Ordering
from pagepulse.operators.ranking import greatest_per_key
from pagepulse.schemas import PAGE
from pagepulse.sources.datasets import read_table
from pagepulse.sources.workspace import materialize

# If a creation event is stored in several hour buckets, keep the row with the greatest values in these columns.
FILING_ORDER = ("written_at", "date_hour")


def read_requests(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    """Read the API requests for one endpoint."""
    return read_table(spark, data_dir, "api_requests").filter(
        F.col("endpoint") == endpoint
    )


def newest_first_within(group_column: str) -> Ordering:
    """Return the newest-first ordering of pages within each user or domain."""
    return Ordering([group_column], [descending_time_key("created_at"), "page_id"])


def deduplicate_and_rank_creations(
    sliced_pages: DataFrame, group_column: str, precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate creation events, keeping the greatest by ``precedence``, and rank them newest first per group.

    Duplicates of an event fall in the same slice, so both steps share one shuffle.
    """
    df = sliced_pages
    if precedence:
        df = greatest_per_key(
            df.repartition(group_column, SLICE_COLUMN),
            [group_column, SLICE_COLUMN, "created_at", "page_id"],
            precedence,
        )
    return newest_first_within(group_column).numbered(df, "place")


def distinct_domains(pages: DataFrame) -> DataFrame:
    """Return the distinct non-null domains."""
    return pages.select("domain").dropna().distinct()


def list_pages(user_pages: DataFrame, precedence: Sequence[str]) -> DataFrame:
    """Rank pages per user, newest first. Pass an empty ``precedence`` if the input has no duplicates."""
    ranked_pages = deduplicate_and_rank_creations(
        newest_first_within("user_id").sliced(user_pages), "user_id", precedence
    )
    return ranked_pages.select(
        "user_id", "place", "page_id", "user_name", "domain", "page_title", "created_at"
    )


def list_pages_of_users(
    pages: DataFrame, users: DataFrame, precedence: Sequence[str] = FILING_ORDER
) -> DataFrame:
    """Return the pages of every ``user_id`` in ``users``, ranked newest first, in a single scan of ``pages``."""
    user_ids = prepare_skew_join(users.select("user_id").distinct())
    user_pages = pages.select(*PAGE.names, *precedence).join(
        user_ids, "user_id", "left_semi"
    )
    return list_pages(materialize(user_pages), precedence)


def list_pages_of_user(
    pages: DataFrame, user_id: str, precedence: Sequence[str] = FILING_ORDER
) -> DataFrame:
    """Return one user's pages, ranked newest first."""
    return list_pages(pages.filter(F.col("user_id") == user_id), precedence)


def _distinct_creations(pages: DataFrame) -> DataFrame:
    return pages.select("domain", "created_at", "page_id").distinct()


def count_pages_of_domains(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each request to its domain's count of distinct creation events. Each domain is aggregated once."""
    counts = (
        _distinct_creations(pages)
        .groupBy("domain")
        .agg(F.count("*").alias("page_count"))
    )
    requests_with_counts = requests.join(prepare_skew_join(counts), "domain", "left")
    return requests_with_counts.select(
        "request_id", "domain", F.zeroifnull("page_count").alias("page_count")
    )


def count_pages_of_domain(pages: DataFrame, domain: str) -> DataFrame:
    """Return one row with the domain's count of distinct creation events, or 0 for an unknown domain."""
    count = _distinct_creations(pages.filter(F.col("domain") == domain)).agg(
        F.count("*").alias("page_count")
    )
    return count.select(F.lit(domain).cast("string").alias("domain"), "page_count")


def find_pages(pages_by_id: DataFrame, requests: DataFrame) -> DataFrame:
    """Inner join requests to stored pages on ``page_id``."""
    return (
        requests.select("request_id", "page_id")
        .join(pages_by_id, "page_id")
        .select("request_id", *PAGE.names)
    )


def find_page(pages_by_id: DataFrame, page_id: str) -> DataFrame:
    """Return the page with the given id, or an empty DataFrame."""
    return pages_by_id.filter(F.col("page_id") == page_id).select(PAGE.names)


def list_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every domain on which a page was created.

    Domains that differ in case, whitespace or Unicode normalization are listed separately, since lookups also
    treat them as distinct.
    """
    return distinct_domains(read_table(spark, data_dir, "pages_by_time"))


def pages_of_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pages of each requested user, newest first.

    ``place`` is the row number within each user. Repeated requests are deduplicated, as are creation events
    stored in multiple hour buckets.
    """
    requests = read_requests(spark, data_dir, "pages_by_user")
    return list_pages_of_users(read_table(spark, data_dir, "pages_by_time"), requests)


def domain_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of pages created on the domain of each request.

    A creation event stored in multiple hour buckets counts once. An unknown or null domain returns 0.
    """
    requests = read_requests(spark, data_dir, "domain_count")
    return count_pages_of_domains(
        read_table(spark, data_dir, "pages_by_time"), requests
    )


def page_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested page by id.

    The result has one row per matching request. Unknown and null ids return no rows.
    """
    return find_pages(
        read_table(spark, data_dir, "pages_by_id"),
        read_requests(spark, data_dir, "page_by_id"),
    )

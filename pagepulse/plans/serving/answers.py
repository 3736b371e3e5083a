"""Run a batch of lookups, routing each to the serving table with the matching key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.operators.joins import union_by_name
from pagepulse.operators.ordered import Ordering
from pagepulse.plans.serving.lookups import list_pages
from pagepulse.schemas import PAGE
from pagepulse.sources.datasets import read_table
from pagepulse.sources.logs import open_table_log
from pagepulse.sources.store import (
    PAGES_BY_DOMAIN,
    PAGES_BY_ID,
    PAGES_BY_USER,
    ServingStore,
)
from pagepulse.sources.workspace import materialize, work_folder
from pagepulse.streaming.writer import start_writer


def answer_lookups(store: ServingStore, requests: DataFrame) -> DataFrame:
    """Return the result rows for each distinct ``endpoint`` and ``lookup_key``, numbered by ``place``.

    Only the hash buckets of the requested keys are read. Requests with a missing parameter are ignored.
    """
    handlers = {
        "page_by_id": _lookup_pages,
        "pages_by_user": _lookup_user_pages,
        "domain_count": _lookup_domain_counts,
        "domains": _lookup_domain_list,
    }
    results = union_by_name(
        handler(store, requests.filter(F.col("endpoint") == endpoint)).withColumn(
            "endpoint", F.lit(endpoint)
        )
        for endpoint, handler in handlers.items()
    )
    return results.fillna(1, "place").select(
        "endpoint", "lookup_key", "place", *PAGE.names, "page_count"
    )


def _distinct_lookup_keys(requests: DataFrame, key_column: str) -> DataFrame:
    return requests.select(key_column).dropna().distinct()


def _lookup_pages(store: ServingStore, requests: DataFrame) -> DataFrame:
    return (
        store[PAGES_BY_ID]
        .lookup_all(_distinct_lookup_keys(requests, "page_id"))
        .withColumn("lookup_key", F.col("page_id"))
    )


def _lookup_user_pages(store: ServingStore, requests: DataFrame) -> DataFrame:
    user_pages = materialize(
        store[PAGES_BY_USER].lookup_all(_distinct_lookup_keys(requests, "user_id"))
    )
    return list_pages(user_pages, precedence=()).withColumn(
        "lookup_key", F.col("user_id")
    )


def _lookup_domain_counts(store: ServingStore, requests: DataFrame) -> DataFrame:
    domains = _distinct_lookup_keys(requests, "domain")
    counts = domains.join(
        store[PAGES_BY_DOMAIN].lookup_all(domains).groupBy("domain").count(),
        "domain",
        "left",
    )
    return counts.select(
        F.col("domain").alias("lookup_key"), F.zeroifnull("count").alias("page_count")
    )


def _lookup_domain_list(store: ServingStore, requests: DataFrame) -> DataFrame:
    domains = (
        store[PAGES_BY_DOMAIN].lookup_values().filter(F.lit(not requests.isEmpty()))
    )
    ordering = Ordering(["listing"], ["domain"])
    sliced_domains = ordering.sliced(
        materialize(domains.withColumn("listing", F.lit(0)))
    )
    return ordering.numbered(sliced_domains, "place").select("domain", "place")


def store_to_lookups(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the clean stream into the serving tables and run the client lookups against them.

    Repeated requests are deduplicated. An unknown id returns no rows and an unknown domain returns a
    count of 0. ``QueryService`` serves individual queries from the same tables.
    """
    root = work_folder(spark, work_dir)
    store = ServingStore.open(spark, f"{root}/store")
    start_writer(
        spark,
        open_table_log(data_dir, "processed_log"),
        store,
        f"{root}/progress/writer",
    ).awaitTermination()
    return answer_lookups(store, read_table(spark, data_dir, "api_requests"))

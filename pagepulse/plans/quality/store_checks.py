"""Serving table checks: reconciliation, page id collisions and pending overwrites in the by-id table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.columns import matching_names
from pagepulse.operators.bloom import build_bloom_filter, probe_bloom_filter
from pagepulse.operators.ranking import greatest_per_key
from pagepulse.plans.maintenance.rebuild import WRITE_ORDER
from pagepulse.sources.datasets import read_table
from pagepulse.sources.events import parse_clean_events
from pagepulse.sources.folder_table import overwrite_partitions
from pagepulse.sources.layouts import HashLayout
from pagepulse.sources.store import PAGES_BY_ID
from pagepulse.sources.workspace import work_folder


def reconcile_page_tables(
    pages_by_time: DataFrame, pages_by_id: DataFrame
) -> DataFrame:
    """Find page ids that are missing from either table, or whose by-id row differs from the last written by-time row."""
    value_cols = PAGES_BY_ID.value_names
    latest = greatest_per_key(pages_by_time, ["page_id"], WRITE_ORDER)
    joined = latest.select("page_id", F.struct(*value_cols).alias("expected")).join(
        pages_by_id.select("page_id", F.struct(*value_cols).alias("served")),
        "page_id",
        "full",
    )
    expected = F.col("expected")
    served = F.col("served")
    problem = (
        F.when(served.isNull(), "missing_by_id")
        .when(expected.isNull(), "missing_by_time")
        .otherwise("differs")
    )
    diff_conditions = {
        name: (problem == "differs") & ~expected[name].eqNullSafe(served[name])
        for name in value_cols
    }
    mismatches = joined.filter(~expected.eqNullSafe(served))
    return mismatches.select(
        "page_id",
        problem.alias("problem"),
        matching_names(diff_conditions).alias("differing"),
    )


def find_collisions(pages_by_time: DataFrame, pages_by_id: DataFrame) -> DataFrame:
    """Find page ids used by multiple domains, along with the domain that a lookup by id returns."""
    domains = pages_by_time.groupBy("page_id").agg(
        F.sort_array(F.collect_set("domain")).alias("domains")
    )
    served = pages_by_id.select("page_id", F.col("domain").alias("served_domain"))
    is_served = F.zeroifnull(
        F.array_contains("domains", F.col("served_domain")).cast("long")
    )
    collisions = domains.filter(F.size("domains") > 1)
    return collisions.join(served, "page_id", "left").withColumn(
        "hidden_domains", F.size("domains") - is_served
    )


def probe_page_id_filter(
    processed_log: DataFrame, bloom_filter: DataFrame
) -> DataFrame:
    """Count the records per incoming page id and flag the ids that ``bloom_filter`` may contain."""
    events = parse_clean_events(processed_log).dropna(subset="page_id")
    incoming = events.groupBy("page_id").agg(F.count("*").alias("records"))
    return probe_bloom_filter(incoming, "page_id", bloom_filter, "maybe_stored")


def store_copies_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the by-id table with the hour-bucketed table and return the mismatched pages.

    ``problem`` is ``missing_by_id``, ``missing_by_time`` or ``differs``, and ``differing`` lists the
    mismatched columns.
    """
    return reconcile_page_tables(
        read_table(spark, data_dir, "pages_by_time"),
        read_table(spark, data_dir, "pages_by_id"),
    )


def page_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page ids used by multiple domains, whose pages overwrite each other in the by-id table.

    Page ids are unique only within a site, but a lookup by id can return only one page.
    """
    return find_collisions(
        read_table(spark, data_dir, "pages_by_time"),
        read_table(spark, data_dir, "pages_by_id"),
    )


def approx_stored_page_check(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of the stored page ids and use it to separate definite inserts from possible overwrites.

    ``maybe_stored`` is true for every stored id and has a false positive rate of about 0.3%.
    """
    blocks = build_bloom_filter(read_table(spark, data_dir, "pages_by_id"), "page_id")
    bloom_filter = overwrite_partitions(
        blocks,
        f"{work_folder(spark, work_dir)}/page_id_filter",
        HashLayout("block", buckets=1),
    )
    return probe_page_id_filter(
        read_table(spark, data_dir, "processed_log"), bloom_filter
    )

"""Rebuild or repair a serving table from the hour-bucketed table."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.columns import all_not_null
from pagepulse.operators.ranking import greatest_per_key
from pagepulse.plans.serving.lookups import FILING_ORDER, newest_first_within
from pagepulse.schemas import (
    BUCKETED_PAGE,
    PAGE,
    STRING,
    TIMESTAMP,
    merge_schemas,
    record,
)
from pagepulse.session import run_concurrently
from pagepulse.sources.datasets import read_table
from pagepulse.sources.keyed_table import KeyedTable, TableSpec
from pagepulse.sources.store import (
    PAGES_BY_DOMAIN,
    PAGES_BY_ID,
    PAGES_BY_TIME,
    PAGES_BY_USER,
    mask_version_columns,
)
from pagepulse.sources.workspace import work_folder

# Sort columns for the hour-bucketed rows of a page id. The greatest row is the latest write.
WRITE_ORDER = ("written_at", "created_at", "user_id", "date_hour")


def get_rejects_spec(spec: TableSpec) -> TableSpec:
    """Return the spec of the rejects table, which holds hour-bucketed rows with a null in the key of ``spec``."""
    return TableSpec(
        f"{spec.name}_rejects",
        BUCKETED_PAGE,
        PAGES_BY_TIME.key,
        version=record(written_at=TIMESTAMP),
    )


def rebuild_table(
    pages: DataFrame, spec: TableSpec, root: str, buckets: int | None = None
) -> KeyedTable:
    """Write the table ``spec`` under ``root``, routing pages with a null key column to ``<table>_rejects``.

    Rows are deduplicated on the new key (last write wins), so the files hold one row per key.
    Both tables are fully overwritten, and the rebuild is idempotent.
    """
    spark = pages.sparkSession
    has_key = all_not_null(spec.key)
    table = KeyedTable(spark, root, spec).create(buckets)
    rejects = KeyedTable(spark, root, get_rejects_spec(spec)).create()
    latest = greatest_per_key(
        pages.filter(has_key), spec.key, [*FILING_ORDER, "user_id", "created_at"]
    )
    writes = [
        partial(table.replace, mask_version_columns(latest, order=())),
        partial(rejects.replace, pages.filter(~has_key)),
    ]
    run_concurrently(spark, writes)
    return table


def repair_by_id(
    pages_by_id: DataFrame, pages_by_time: DataFrame, root: str
) -> DataFrame:
    """Write ``pages_by_id`` under ``root`` with missing and stale rows upserted, and return the changed rows.

    An id found only in the hour-bucketed table is ``added``. A row is ``refreshed`` if that table has
    a later write with different values. Nothing is deleted, since either table may be missing rows.
    """
    values = F.struct(*PAGES_BY_ID.value_names)
    latest = greatest_per_key(pages_by_time, ["page_id"], WRITE_ORDER)
    joined = pages_by_id.select(
        "page_id", values.alias("served"), F.col("written_at").alias("served_at")
    ).join(
        latest.select(
            "page_id", values.alias("filed"), F.col("written_at").alias("filed_at")
        ),
        "page_id",
        "full",
    )
    is_stale = (F.col("filed_at") > F.col("served_at")) & ~F.equal_null(
        "filed", "served"
    )
    classified = joined.withColumn(
        "repair", F.when(F.col("served").isNull(), "added").when(is_stale, "refreshed")
    )
    repaired = classified.withColumn("row", F.nvl2("repair", "filed", "served")).select(
        "page_id", "row.*", "repair"
    )

    repair_spec = replace(
        PAGES_BY_ID, columns=merge_schemas(PAGE, record(repair=STRING))
    )
    table = KeyedTable(pages_by_id.sparkSession, root, repair_spec).create()
    table.replace(mask_version_columns(repaired, order=()))
    return table.versions().select(repair_spec.columns.names).dropna(subset="repair")


def _rebuild_and_list(
    spark: SparkSession, data_dir: str, work_dir: str | None, spec: TableSpec
) -> DataFrame:
    table = rebuild_table(
        read_table(spark, data_dir, "pages_by_time"),
        spec,
        f"{work_folder(spark, work_dir)}/store",
    )
    partition_key, *clustering_keys = spec.key
    ordering = newest_first_within(partition_key)
    ranked = ordering.numbered(ordering.sliced(table.versions()), "place")
    return ranked.select(partition_key, "place", *clustering_keys, *spec.value_names)


def rebuild_pages_by_domain(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the by-domain table and return each domain's pages in stored order.

    Use this to restore the table after data loss without replaying the log.
    """
    return _rebuild_and_list(spark, data_dir, work_dir, PAGES_BY_DOMAIN)


def rebuild_pages_by_user(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the by-user table and return each user's pages in stored order.

    Use this to restore the table after data loss without replaying the log.
    """
    return _rebuild_and_list(spark, data_dir, work_dir, PAGES_BY_USER)


def repair_pages_by_id(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reconcile the by-id table with the hour-bucketed table and return the added or refreshed pages.

    The two tables have independent writers and drift apart. The input tables are not modified.
    """
    tables = [
        read_table(spark, data_dir, name) for name in ("pages_by_id", "pages_by_time")
    ]
    return repair_by_id(*tables, f"{work_folder(spark, work_dir)}/store")

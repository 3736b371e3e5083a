"""Move old pages from the serving tables to an archive to keep the store's size bounded."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.columns import all_not_null
from pagepulse.functions.times import as_utc, hour_start
from pagepulse.operators.joins import union_by_name
from pagepulse.schemas import TIMESTAMP, record
from pagepulse.sources.datasets import read_table
from pagepulse.sources.keyed_table import KeyedTable, TableSpec
from pagepulse.sources.layouts import DayLayout
from pagepulse.sources.store import PAGES_BY_ID, PAGES_BY_TIME
from pagepulse.sources.workspace import materialize, work_folder


def retention_timestamp(spec: TableSpec) -> Column:
    """Return the page's creation time, falling back to the row's write time if it is null."""
    return (
        F.col("created_at")
        if "created_at" in spec.key
        else F.coalesce("created_at", spec.version.names[0])
    )


def archive_rows(
    table: KeyedTable, archive_path: str, cutoff: datetime | str
) -> DataFrame:
    """Move complete rows older than the cutoff to an archive partitioned by day, and return the archive.

    Rows are deleted from the table only after they are archived, and archive inserts are idempotent, so an
    interrupted run is safe to retry.
    """
    spec, versions = table.spec, table.versions()
    key = list(spec.key)
    is_expired = retention_timestamp(spec) < as_utc(cutoff)
    # Unless created_at is in the key, a key's versions can have different timestamps; the latest determines expiry.
    key_has_timestamp = "created_at" in key
    latest = spec.winners(
        versions.filter(is_expired if key_has_timestamp else all_not_null(key))
    )
    expired = materialize(
        latest.filter(is_expired).select(
            *spec.stored_schema.names, retention_timestamp(spec).alias("age_time")
        )
    )
    archived = DayLayout("age_time").insert(
        expired, archive_path, [*key, *spec.version.names]
    )
    if key_has_timestamp:
        table.remove(is_expired, versions)
    else:
        table.remove(expired.select(key))
    return archived


def archive_old_pages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: datetime | str = "2024-11-28 12:00",
) -> DataFrame:
    """Load the stored tables, archive pages older than ``cutoff`` and count live and archived rows per hour.

    Every row ends up either live or archived, never both. Its hour bucket is ignored, and a row exactly at the
    cutoff stays live.
    """
    root = work_folder(spark, work_dir)
    labeled_dfs = []
    for serving_spec in (PAGES_BY_TIME, PAGES_BY_ID):
        spec = replace(serving_spec, version=record(written_at=TIMESTAMP))
        table = KeyedTable(spark, f"{root}/store", spec).create()
        table.replace(read_table(spark, data_dir, spec.name))
        archived = archive_rows(table, f"{root}/archive/{spec.name}", cutoff)
        group_cols = F.lit(spec.name).alias("table_name"), hour_start(
            retention_timestamp(spec)
        ).alias("hour_start")
        labeled_dfs.append(
            table.versions().select(*group_cols, F.lit(True).alias("is_live"))
        )
        labeled_dfs.append(archived.select(*group_cols, F.lit(False).alias("is_live")))
    counts = F.count_if("is_live").alias("live_rows"), F.count_if(
        ~F.col("is_live")
    ).alias("archived_rows")
    return union_by_name(labeled_dfs).groupBy("table_name", "hour_start").agg(*counts)

"""Incrementally refresh the stored hourly counts from a backlog, regardless of how old the affected hours are."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.columns import all_not_null
from pagepulse.operators.joins import union_by_name
from pagepulse.plans.reports.tables import ReportTables, WindowTable
from pagepulse.sources.datasets import read_table
from pagepulse.sources.events import parse_clean_events
from pagepulse.sources.store import PAGES_BY_TIME
from pagepulse.sources.workspace import materialize, work_folder


def count_pages_by_bucket(pages: DataFrame) -> DataFrame:
    """Count pages per stored hour bucket and domain."""
    return pages.groupBy("date_hour", "domain").agg(F.count("*").alias("count_pages"))


def refresh_counts(
    stats_table: WindowTable, pages: DataFrame, backlog: DataFrame
) -> DataFrame:
    """Update ``stats_table`` to the page counts after applying the backlog, and return the counts that changed.

    Only the buckets affected by the backlog are counted, and only those that change are written.
    Counts are recomputed rather than incremented, so the refresh is idempotent.
    """
    key_cols = list(PAGES_BY_TIME.key)
    events = parse_clean_events(backlog).filter(all_not_null(key_cols))
    updates = materialize(PAGES_BY_TIME.winners(events).select(*key_cols, "domain"))
    affected_hours = materialize(updates.select("date_hour").distinct())

    unchanged_pages = pages.join(affected_hours, "date_hour", "left_semi").join(
        updates, key_cols, "left_anti"
    )
    merged = union_by_name([unchanged_pages, updates]).select(
        "date_hour", "domain", F.lit(1).alias("new")
    )
    stored_counts = stats_table.read()
    old_counts = stored_counts.join(
        affected_hours, "date_hour", "left_semi"
    ).withColumnRenamed("count_pages", "old")
    changes = materialize(
        union_by_name([old_counts, merged])
        .groupBy("date_hour", "domain")
        .agg(
            F.zeroifnull(F.sum("old")).alias("old_count"),
            F.zeroifnull(F.sum("new")).alias("new_count"),
        )
        .filter(F.col("old_count") != F.col("new_count"))
    )
    _apply_changes(stats_table, stored_counts, changes)
    return changes


def _apply_changes(
    stats_table: WindowTable, stored_counts: DataFrame, changes: DataFrame
) -> None:
    """Rewrite the partitions that contain changes, preserving unchanged rows and dropping zero counts."""
    layout = stats_table.layout
    partition_rows = layout.with_folders(stored_counts).join(
        layout.with_folders(changes), layout.folder_schema.names, "left_semi"
    )
    is_changed = F.count("new_count") > 0
    updated_counts = (
        union_by_name([partition_rows, changes])
        .groupBy("date_hour", "domain")
        .agg(
            F.coalesce(F.max("new_count"), F.max("count_pages")).alias("count_pages"),
            F.when(~is_changed, F.max("run_id")).alias("run_id"),
        )
    )
    stats_table.replace(
        updated_counts.filter(F.col("count_pages") > 0),
        changes.filter(F.col("new_count") == 0),
    )


def refresh_domain_hour_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refresh the counts per hour bucket and domain from the processed log and return the changes.

    If the counts table has not been written yet, it is first initialized from the stored pages.
    """
    pages = read_table(spark, data_dir, "pages_by_time")
    stats_table = ReportTables(
        spark, f"{work_folder(spark, work_dir)}/reports"
    ).domain_hours
    if not stats_table.folders.is_written():
        stats_table.replace(count_pages_by_bucket(pages))
    return refresh_counts(
        stats_table, pages, read_table(spark, data_dir, "processed_log")
    )

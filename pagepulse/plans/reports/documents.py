"""Build client-facing nested documents from the stored reports, one per window."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.plans.reports.hourly import (
    ReportWindow,
    count_domain_hours,
    write_bots,
    write_top_users,
)
from pagepulse.plans.reports.tables import ReportTables
from pagepulse.sources.datasets import read_table
from pagepulse.sources.workspace import work_folder

DEFAULT_RUNS = ("2024-12-01 15:20", "2024-12-01 16:20")


def _aggregate_by_window(df: DataFrame, agg_expr: Column) -> DataFrame:
    return df.groupBy("time_start", "time_end").agg(agg_expr)


def _collect_sorted_structs(*fields: Column | str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*fields)))


def build_domain_hour_documents(tables: ReportTables) -> DataFrame:
    """Build one document per stored hour, sorted by time, with a single-entry map per non-null domain."""
    statistics = F.transform(
        _collect_sorted_structs("domain", "count_pages"),
        lambda entry: F.create_map(entry["domain"], entry["count_pages"]),
    )
    counts = tables.read_domain_hours().dropna(subset=["time_start", "domain"])
    return _aggregate_by_window(counts, statistics.alias("statistics")).orderBy(
        "time_start"
    )


def build_bots_document(
    tables: ReportTables, time_start: str | None = None
) -> DataFrame:
    """Build the bot counts document for one stored window, defaulting to the latest non-empty window."""
    counts = tables.bots.read(time_start or tables.bots.latest_window())
    statistics = _collect_sorted_structs(
        "domain", F.col("count_bots").alias("created_by_bots")
    )
    return _aggregate_by_window(counts, statistics.alias("statistics"))


def top_users_document(
    tables: ReportTables, time_start: str | None = None
) -> DataFrame:
    """Build a document of the top users in rank order for one stored window, defaulting to the latest."""
    top_users = tables.read_top_users(time_start or tables.top_users.latest_window())
    entries = _collect_sorted_structs(
        "place",
        "user_id",
        "user_name",
        "page_titles",
        F.col("page_count").alias("total"),
    )
    return _aggregate_by_window(
        top_users,
        F.transform(entries, lambda entry: entry.dropFields("place")).alias(
            "top_users"
        ),
    )


def domains_by_hour_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the page counts per hour and domain and return them as one document per hour.

    A document lists each non-null domain with its count, so a client can fetch an hour in a single read.
    """
    tables = ReportTables(spark, f"{work_folder(spark, work_dir)}/reports")
    tables.domain_hours.replace(
        count_domain_hours(read_table(spark, data_dir, "pages_by_time"))
    )
    return build_domain_hour_documents(tables)


def bots_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    runs: Sequence[datetime | str] = DEFAULT_RUNS,
) -> DataFrame:
    """Write the bot report for each run time in ``runs`` and return the latest window as one document.

    A document never combines windows. The result is empty if no window contains a bot page.
    """
    tables = ReportTables(spark, f"{work_folder(spark, work_dir)}/reports")
    write_bots(
        read_table(spark, data_dir, "pages_by_time"),
        [ReportWindow.due_at(run) for run in runs],
        tables,
    )
    return build_bots_document(tables)


def top_users_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    runs: Sequence[datetime | str] = DEFAULT_RUNS,
) -> DataFrame:
    """Write the top users report for each run time in ``runs`` and return the latest window as one document.

    The document lists the users in rank order, each with all of their page titles.
    """
    tables = ReportTables(spark, f"{work_folder(spark, work_dir)}/reports")
    write_top_users(
        read_table(spark, data_dir, "pages_by_time"),
        [ReportWindow.due_at(run) for run in runs],
        tables,
    )
    return top_users_document(tables)

"""Backfill each report table in a single pass, reproducing the result of all scheduled runs.

A run reads the pages stored by its start time, so a later run reads a superset of an earlier run's input
and overwrites all of its output. Only the latest run of each hour or window has to be computed.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.times import format_hour_bound, hour_bucket, hour_start
from pagepulse.operators.joins import broadcast_if_small
from pagepulse.operators.ranking import greatest_per_key
from pagepulse.plans.reports.hourly import (
    TOP_USERS,
    WINDOW_BOUNDS,
    WINDOW_HOURS,
    count_bot_pages,
    count_domain_hours,
    collect_titles,
    select_top_users,
)
from pagepulse.plans.reports.keyed_tables import KeyedReportTables
from pagepulse.plans.reports.schedule import (
    count_visible_pages,
    explode_window_hours,
    join_visible_pages,
    with_window_bounds,
)
from pagepulse.plans.reports.tables import ReportTables
from pagepulse.session import run_concurrently
from pagepulse.sources.datasets import read_table
from pagepulse.sources.workspace import work_folder

RUN_ORDER = ("started_at", "run_id")


def backfill_domain_hours(
    pages: DataFrame, runs: DataFrame, tables: ReportTables
) -> None:
    """Overwrite each covered hour in ``domain_hour_stats`` with the counts from its latest run."""
    latest_runs = greatest_per_key(
        explode_window_hours(with_window_bounds(runs)), ["hour_start"], RUN_ORDER
    )
    hours = latest_runs.select(hour_bucket("hour_start").alias("date_hour"), *RUN_ORDER)
    tables.domain_hours.replace(
        count_domain_hours(join_visible_pages(pages, latest_runs), "run_id"), hours
    )


def backfill_bots(pages: DataFrame, runs: DataFrame, tables: ReportTables) -> None:
    """Overwrite each scheduled window in ``bot_domain_stats`` with the counts from its latest run."""
    run_hours, windows = _get_latest_window_runs(runs)
    tables.bots.replace(count_bot_pages(join_visible_pages(pages, run_hours)), windows)


def backfill_top_users(pages: DataFrame, runs: DataFrame, tables: ReportTables) -> None:
    """Overwrite each scheduled window in ``top_users_stats`` with the ranking from its latest run.

    Users are ranked on pre-aggregated hourly counts, so only the top users' pages are replicated per window.
    """
    run_hours, windows = _get_latest_window_runs(runs)
    user_cols = ["user_id", "user_name"]
    hourly_counts = count_visible_pages(pages, run_hours, *user_cols)
    counts = hourly_counts.groupBy(*WINDOW_BOUNDS, "started_at", *user_cols).agg(
        F.sum("count").alias("page_count")
    )
    top_users = broadcast_if_small(
        explode_window_hours(select_top_users(counts)),
        runs.count() * TOP_USERS * WINDOW_HOURS,
    )
    joined = pages.withColumn("hour_start", hour_start("created_at")).join(
        top_users, ["hour_start", "user_id"]
    )
    tables.top_users.replace(
        collect_titles(joined.filter(F.col("written_at") <= F.col("started_at"))),
        windows,
    )


def _get_latest_window_runs(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the latest run of each window as two DataFrames: one row per covered hour, and one row per window."""
    latest_runs = greatest_per_key(
        with_window_bounds(runs), ["window_start"], RUN_ORDER
    )
    return explode_window_hours(latest_runs), latest_runs.select(
        format_hour_bound("window_start").alias("time_start"), *RUN_ORDER
    )


def _load_runs_and_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> tuple[DataFrame, ReportTables]:
    return read_table(spark, data_dir, "report_runs"), ReportTables(
        spark, f"{work_folder(spark, work_dir)}/reports"
    )


def domain_hour_stats_runs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill the page counts per hour and domain over all scheduled runs and return the table.

    This restores a lost table to the state the scheduled runs produced: ``run_id`` is the latest run that
    covered an hour, and pages stored after that run are not counted.
    """
    runs, tables = _load_runs_and_tables(spark, data_dir, work_dir)
    backfill_domain_hours(read_table(spark, data_dir, "pages_by_time"), runs, tables)
    return tables.domain_hours.read()


def bot_domain_stats_runs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill the bot page counts per domain for the window of every scheduled run and return the table.

    Windows overlap, so a page is counted in up to six. If several runs share a window, the latest overwrites
    the others.
    """
    runs, tables = _load_runs_and_tables(spark, data_dir, work_dir)
    backfill_bots(read_table(spark, data_dir, "pages_by_time"), runs, tables)
    return tables.bots.read()


def top_users_stats_runs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill the top users for the window of every scheduled run and return the table.

    Each window has up to 20 entries. A renamed user is ranked separately under each name.
    """
    runs, tables = _load_runs_and_tables(spark, data_dir, work_dir)
    backfill_top_users(read_table(spark, data_dir, "pages_by_time"), runs, tables)
    return tables.read_top_users()


def publish_keyed_reports(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    keyspace: str | None = None,
) -> DataFrame:
    """Publish the three reports of every scheduled run to keyed tables in the serving store and return them.

    Clients then need only that store, which uses Parquet, or Cassandra if ``keyspace`` is set. Counts with a null
    domain have an incomplete key and go to a rejects table. If two names of one user have the same count in a
    window, only the name that sorts first is served.
    """
    tables = KeyedReportTables(
        spark, f"{work_folder(spark, work_dir)}/store", keyspace
    ).create()
    pages, runs = (
        read_table(spark, data_dir, name) for name in ("pages_by_time", "report_runs")
    )
    backfills = (backfill_domain_hours, backfill_bots, backfill_top_users)
    run_concurrently(
        spark, [partial(backfill, pages, runs, tables) for backfill in backfills]
    )
    return tables.read_all()

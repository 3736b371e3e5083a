"""The hourly report job: pages per domain and hour, bot pages per domain, and top users by pages created."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.columns import ceil_div
from pagepulse.functions.times import (
    HOUR,
    as_utc,
    format_hour_bucket,
    format_hour_bound,
    hour_bucket,
    generate_hour_buckets,
    hour_start,
)
from pagepulse.operators.joins import broadcast_if_small, union_by_name
from pagepulse.operators.ranking import top_per_group
from pagepulse.plans.reports.tables import ReportTables
from pagepulse.session import run_concurrently
from pagepulse.sources.datasets import read_table
from pagepulse.sources.workspace import cached, work_folder

log = logging.getLogger(__name__)

# A report covers six hours and ends one hour before the hour of its run, to allow for late-arriving events.
WINDOW_HOURS = 6
LAG_HOURS = 1
TOP_USERS = 20
TITLES_PER_PART = 100_000

WINDOW_BOUNDS = ("window_start", "window_end")


@dataclass(frozen=True)
class ReportWindow:
    """An hour-aligned reporting window covering ``start <= created_at < end``."""

    start: datetime
    end: datetime

    @classmethod
    def due_at(cls, as_of: datetime | str, hours: int = WINDOW_HOURS) -> "ReportWindow":
        """Return the reporting window for a run at ``as_of``."""
        if hours < 1:
            raise ValueError("A report window lasts at least one hour.")
        end = (
            as_utc(as_of).replace(minute=0, second=0, microsecond=0) - LAG_HOURS * HOUR
        )
        return cls(end - hours * HOUR, end)

    def select(self, pages: DataFrame) -> DataFrame:
        """Filter to pages created in the window, regardless of their stored bucket, and add the window bounds."""
        window_pages = pages.filter(
            (F.col("created_at") >= self.start) & (F.col("created_at") < self.end)
        )
        return window_pages.withColumns(
            {"window_start": F.lit(self.start), "window_end": F.lit(self.end)}
        )

    def buckets(self, padding_hours: int = 0) -> list[str]:
        """Return the window's hour buckets in their stored format, extended by ``padding_hours`` on each side."""
        offsets = range(-padding_hours, (self.end - self.start) // HOUR + padding_hours)
        return [format_hour_bucket(self.start + offset * HOUR) for offset in offsets]

    def hour_keys(self, spark: SparkSession) -> DataFrame:
        """Return one ``date_hour`` row for each hour in the window."""
        return generate_hour_buckets(spark, self.start, self.end - HOUR)

    def key(self, spark: SparkSession) -> DataFrame:
        """Return a single-row DataFrame with the window's ``time_start``."""
        return spark.range(1, numPartitions=1).select(
            format_hour_bound(F.lit(self.start)).alias("time_start")
        )


def _format_window_bounds() -> list[Column]:
    return [
        format_hour_bound("window_start").alias("time_start"),
        format_hour_bound("window_end").alias("time_end"),
    ]


def count_domain_hours(pages: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Count pages per UTC creation hour, domain and any ``extra_group_cols``."""
    grouped = pages.groupBy(
        hour_start("created_at").alias("hour"), "domain", *extra_group_cols
    )
    counts = grouped.agg(F.count("*").alias("count_pages"))
    return counts.select(
        hour_bucket("hour").alias("date_hour"),
        "domain",
        "count_pages",
        *extra_group_cols,
    )


def count_bot_pages(window_pages: DataFrame) -> DataFrame:
    """Count pages where ``is_bot`` is true, per window and domain."""
    counts = window_pages.filter("is_bot").groupBy(*WINDOW_BOUNDS, "domain").count()
    return counts.select(
        *_format_window_bounds(), "domain", F.col("count").alias("count_bots")
    )


def rank_top_users(
    window_pages: DataFrame,
    most_windows: int,
    limit: int = TOP_USERS,
    titles_per_part: int = TITLES_PER_PART,
) -> DataFrame:
    """Return the (user id, user name) pairs with the most pages in each window, with their page titles.

    Users are ranked on counts alone, and titles are collected only for the top users. Each user's titles
    are split into parts of about ``titles_per_part``, so a high-volume bot cannot overload a single task.
    """
    counts = window_pages.groupBy(*WINDOW_BOUNDS, "user_id", "user_name").agg(
        F.count("*").alias("page_count")
    )
    top_users = broadcast_if_small(
        select_top_users(counts, limit), most_windows * limit
    )
    return collect_titles(
        window_pages.join(top_users, [*WINDOW_BOUNDS, "user_id"]), titles_per_part
    )


def select_top_users(counts: DataFrame, limit: int = TOP_USERS) -> DataFrame:
    """Return each window's top users by page count, with their rank as ``place`` and name as ``leader_name``."""
    top_users = top_per_group(
        counts, WINDOW_BOUNDS, [F.desc("page_count"), "user_id", "user_name"], limit
    )
    return top_users.withColumnRenamed("user_name", "leader_name")


def collect_titles(
    joined: DataFrame, titles_per_part: int = TITLES_PER_PART
) -> DataFrame:
    """Collect titles into ``top_users_stats`` rows from pages already joined to the top users on user id."""
    top_user_pages = joined.filter(F.equal_null("user_name", "leader_name"))
    salt = F.pmod(
        F.xxhash64("created_at", "page_id"),
        ceil_div(F.col("page_count"), titles_per_part),
    )
    ranking_cols = ["place", "user_id", "user_name", "page_count"]
    titles = F.collect_list("page_title").alias("page_titles")
    parts = top_user_pages.groupBy(
        *WINDOW_BOUNDS, *ranking_cols, salt.alias("title_part")
    ).agg(titles)
    return parts.select(
        *_format_window_bounds(),
        *ranking_cols,
        "title_part",
        F.sort_array("page_titles").alias("page_titles"),
    )


def write_domain_hours(
    pages: DataFrame, window: ReportWindow, tables: ReportTables
) -> None:
    """Overwrite the window's hours in ``domain_hour_stats``."""
    tables.domain_hours.replace(
        count_domain_hours(window.select(pages)), window.hour_keys(pages.sparkSession)
    )


def write_bots(
    pages: DataFrame, windows: Sequence[ReportWindow], tables: ReportTables
) -> None:
    """Overwrite the given windows in ``bot_domain_stats``."""
    window_pages, window_keys = _assign_windows(pages, windows)
    tables.bots.replace(count_bot_pages(window_pages), window_keys)


def write_top_users(
    pages: DataFrame, windows: Sequence[ReportWindow], tables: ReportTables
) -> None:
    """Overwrite the given windows in ``top_users_stats``."""
    window_pages, window_keys = _assign_windows(pages, windows)
    tables.top_users.replace(rank_top_users(window_pages, len(windows)), window_keys)


def _assign_windows(
    pages: DataFrame, windows: Sequence[ReportWindow]
) -> tuple[DataFrame, DataFrame]:
    unique_windows = list(dict.fromkeys(windows))
    window_pages = union_by_name(window.select(pages) for window in unique_windows)
    return window_pages, union_by_name(
        window.key(pages.sparkSession) for window in unique_windows
    )


def write_reports(pages: DataFrame, window: ReportWindow, tables: ReportTables) -> None:
    """Write all three reports for one window from a single scan of its pages. The writes are idempotent."""
    required_cols = [
        "created_at",
        "page_id",
        "domain",
        "is_bot",
        "user_id",
        "user_name",
        "page_title",
    ]
    with cached(window.select(pages).select(required_cols)) as window_pages:
        log.info(
            "Reporting on %d pages from %s to %s",
            window_pages.count(),
            window.start,
            window.end,
        )
        writes = [
            partial(write_domain_hours, window_pages, window, tables),
            partial(write_bots, window_pages, [window], tables),
            partial(write_top_users, window_pages, [window], tables),
        ]
        run_concurrently(pages.sparkSession, writes)


def hourly_reports(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: datetime | str = "2024-12-01 16:20",
) -> DataFrame:
    """Run the report job once for the window due at ``as_of`` and return the three written tables.

    Clients read these tables instead of the pages. ``report`` identifies each row's table and ``pages`` holds
    its count. Ties among the top users are broken by ascending user id, then name.
    """
    tables = ReportTables(spark, f"{work_folder(spark, work_dir)}/reports")
    write_reports(
        read_table(spark, data_dir, "pages_by_time"), ReportWindow.due_at(as_of), tables
    )
    return tables.read_all()

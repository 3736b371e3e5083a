"""Streaming versions of the hourly domain and bot reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.times import format_hour_bound, hour_start
from pagepulse.plans.reports.hourly import WINDOW_HOURS
from pagepulse.schemas import LONG, STRING, TIMESTAMP, record
from pagepulse.sources.events import parse_clean_events
from pagepulse.sources.keyed_table import KeyedTable
from pagepulse.sources.layouts import DateLayout, DayLayout
from pagepulse.sources.logs import open_table_log
from pagepulse.sources.store import PAGES_BY_DOMAIN
from pagepulse.sources.workspace import work_folder
from pagepulse.streaming.live.state import deduplicate_stream
from pagepulse.streaming.live.view import BatchContext, LiveView, build_view_spec


class DomainHourCounts(LiveView):
    """Counts of distinct page creations per UTC creation hour and domain."""

    spec = build_view_spec(
        "live_domain_hours",
        record(hour_start=TIMESTAMP, domain=STRING, pages=LONG),
        ("hour_start", "domain"),
        DayLayout("hour_start"),
    )

    def changes(self, records: DataFrame) -> DataFrame:
        return deduplicate_stream(parse_clean_events(records), PAGES_BY_DOMAIN.key)

    def update(self, changes: DataFrame, batch: BatchContext) -> None:
        _increment_counts(self.table, _count_by_hour_and_domain(changes), batch)


class BotWindows(LiveView):
    """Counts of distinct bot page creations per domain in six-hour windows that slide on the hour."""

    spec = build_view_spec(
        "live_bot_windows",
        record(time_start=STRING, time_end=STRING, domain=STRING, created_by_bots=LONG),
        ("time_start", "time_end", "domain"),
        DateLayout("time_start"),
    )

    def changes(self, records: DataFrame) -> DataFrame:
        return deduplicate_stream(
            parse_clean_events(records).filter("is_bot"), PAGES_BY_DOMAIN.key
        )

    def update(self, changes: DataFrame, batch: BatchContext) -> None:
        window = F.window("hour_start", f"{WINDOW_HOURS} hours", "1 hour")
        counts = (
            _count_by_hour_and_domain(changes)
            .groupBy(window, "domain")
            .agg(F.sum("pages").alias("created_by_bots"))
        )
        bounds = {
            "time_start": format_hour_bound("window.start"),
            "time_end": format_hour_bound("window.end"),
        }
        _increment_counts(self.table, counts.withColumns(bounds).drop("window"), batch)


def _count_by_hour_and_domain(events: DataFrame) -> DataFrame:
    return events.groupBy(hour_start("created_at").alias("hour_start"), "domain").agg(
        F.count("*").alias("pages")
    )


def _increment_counts(
    table: KeyedTable, counts: DataFrame, batch: BatchContext
) -> None:
    """Add a batch's counts to the table's running totals."""
    key_columns = table.spec.key
    deltas = batch.stage(counts)
    existing = batch.known(table, deltas, key_columns)
    totals = [F.sum(name).alias(name) for name in table.spec.value_names]
    batch.save(table, deltas.unionByName(existing).groupBy(*key_columns).agg(*totals))


def stream_domain_hour_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update the page counts per domain and hour from the clean stream and return the table.

    Unlike the hourly report, this includes the latest hour and all late events.
    """
    return DomainHourCounts(spark, work_folder(spark, work_dir)).catch_up(
        open_table_log(data_dir, "processed_log")
    )


def stream_bot_windows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update the bot page counts per domain over sliding six-hour windows and return the table.

    Each page creation is counted once in each of six windows, including incomplete ones.
    """
    return BotWindows(spark, work_folder(spark, work_dir)).catch_up(
        open_table_log(data_dir, "processed_log")
    )

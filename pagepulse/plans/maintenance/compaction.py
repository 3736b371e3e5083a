"""Load a table in daily batches, compact it between loads and replay previously loaded batches."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.columns import all_not_null
from pagepulse.functions.times import DAY, period_index, period_start
from pagepulse.sources.datasets import read_table
from pagepulse.sources.events import parse_clean_events
from pagepulse.sources.keyed_table import KeyedTable
from pagepulse.sources.store import PAGES_BY_USER
from pagepulse.sources.workspace import work_folder


def split_by_day(records: DataFrame) -> list[DataFrame]:
    """Split a log by UTC day of ``logged_at``, oldest first. Each day's filter is pushed down to the file scan."""
    days = records.agg(
        F.sort_array(F.collect_set(period_index("logged_at", DAY)))
    ).first()[0]
    logged_at = F.col("logged_at")
    return [
        records.filter(
            (logged_at >= period_start(F.lit(day), DAY))
            & (logged_at < period_start(F.lit(day + 1), DAY))
        )
        for day in days
    ]


def load_batches(table: KeyedTable, batches: Iterable[DataFrame]) -> None:
    """Upsert batches of the processed log sequentially, dropping records with a null key column."""
    for batch in batches:
        table.upsert(parse_clean_events(batch).filter(all_not_null(table.spec.key)))


def compact_store(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the by-user table in daily batches with a compaction and a replay, and return its rows.

    Completed days are compacted before the latest day is written, and then replayed to simulate a lost
    checkpoint. Neither step changes the rows visible to readers.
    """
    table = KeyedTable(
        spark, f"{work_folder(spark, work_dir)}/store", PAGES_BY_USER
    ).create()
    batches = split_by_day(read_table(spark, data_dir, "processed_log"))
    completed_days = batches[:-1]
    latest_day = batches[-1:]
    load_batches(table, completed_days)
    table.compact()
    load_batches(table, latest_day)
    load_batches(table, completed_days)
    return table.read()

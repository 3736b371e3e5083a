"""The writer: fan out the clean stream to the serving tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagepulse.operators.joins import union_by_name
from pagepulse.schemas import LOG_ORDER
from pagepulse.sources.events import parse_clean_events
from pagepulse.sources.logs import Log, open_table_log
from pagepulse.sources.store import ServingStore
from pagepulse.sources.workspace import work_folder
from pagepulse.streaming.runner import batch_name, start_query


def start_writer(
    spark: SparkSession,
    processed_log: Log,
    store: ServingStore,
    checkpoint: str,
    follow: bool = False,
    order: Sequence[str] = LOG_ORDER,
) -> StreamingQuery:
    """Start streaming the processed log into the store, beginning at the earliest record.

    Missing tables are created. A batch is committed only after it is written to every table, so a
    partial failure replays the batch on restart. Tables known to contain it are skipped, and writes
    to the others are idempotent. For each key, the record that sorts last by ``order`` is kept.
    """
    store.create()

    def write_batch(records: DataFrame, batch_id: int) -> None:
        store.write(
            parse_clean_events(records),
            f"batch {batch_id}",
            order,
            batch_name(spark, batch_id),
        )

    return start_query(
        spark,
        processed_log.stream(spark).writeStream.foreachBatch(write_batch),
        checkpoint,
        follow,
    )


def read_stored_rows(store: ServingStore) -> DataFrame:
    """Union the current rows of all tables, tagged with ``table_name``. Missing columns are filled with null."""
    return union_by_name(
        table.read().select(F.lit(name).alias("table_name"), "*")
        for name, table in store.tables.items()
    )


def summarize_store(store: ServingStore) -> DataFrame:
    """Compute the row count, total title length and latest creation time per table and domain, to compare loads."""
    return (
        read_stored_rows(store)
        .groupBy("table_name", "domain")
        .agg(
            F.count("*").alias("stored_rows"),
            F.sum(F.zeroifnull(F.length("page_title"))).alias("title_chars"),
            F.max("created_at").alias("newest"),
        )
    )


def store_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the processed log into the four serving tables and return all their rows.

    Each table is keyed for one query pattern and keeps the latest log record per key. A record with a
    null in one table's key is rejected by that table only.
    """
    root = work_folder(spark, work_dir)
    store = ServingStore.open(spark, f"{root}/store")
    start_writer(
        spark,
        open_table_log(data_dir, "processed_log"),
        store,
        f"{root}/progress/writer",
    ).awaitTermination()
    return read_stored_rows(store)

"""Deduplication of redelivered events in the raw stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.schemas import LOG_ORDER, LOG_POSITION, STRING, record
from pagepulse.sources.events import parse_raw_events
from pagepulse.sources.keyed_table import KeyedTable, TableSpec
from pagepulse.sources.layouts import DayLayout
from pagepulse.sources.logs import open_table_log
from pagepulse.sources.workspace import cached, work_folder
from pagepulse.streaming.live.view import BatchContext, LiveView

SEEN_EVENTS = TableSpec(
    "seen_events",
    record(identity=STRING),
    ("identity",),
    LOG_POSITION,
    buckets=16,
    first_wins=True,
)


class FirstDeliveries(LiveView):
    """Keep the earliest input log record for each event ID, with its original key and value.

    Each batch is deduplicated and checked against all previously seen IDs, so redeliveries are never written.
    The IDs are stored in a separate narrow table, sorted within hash buckets. If a log is read out of order,
    the earlier record is also written and takes precedence on read.

    Records without an event ID cannot be matched to a redelivery, so each is treated as unique.
    """

    spec = TableSpec(
        "first_deliveries",
        record(
            identity=STRING,
            event_id=STRING,
            page_title=STRING,
            msg_key=STRING,
            msg_value=STRING,
        ),
        key=("identity",),
        version=LOG_POSITION,
        layout=DayLayout("logged_at"),
        first_wins=True,
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.seen = KeyedTable(spark, root, SEEN_EVENTS)

    @property
    def tables(self) -> list[KeyedTable]:
        return [self.table, self.seen]

    def changes(self, records: DataFrame) -> DataFrame:
        events = parse_raw_events(records).withColumn(
            "event_id", F.nullif("event_id", F.lit(""))
        )
        fallback_key = F.concat_ws(":", F.lit("record"), "log_partition", "log_offset")
        dedup_key = F.coalesce(F.concat(F.lit("event:"), "event_id"), fallback_key)
        return events.withColumn("identity", dedup_key).select(
            self.spec.stored_schema.names
        )

    def update(self, changes: DataFrame, batch: BatchContext) -> None:
        deduplicated = batch.stage(self.spec.winners(changes))
        position = F.struct(*LOG_ORDER)
        seen = self.seen.versions_beside(deduplicated).select(
            F.col("identity").alias("seen"), position.alias("seen_at")
        )
        # Semi-join first so Spark can broadcast a small batch instead of shuffling all seen IDs.
        with cached(
            seen.join(
                deduplicated.select(F.col("identity").alias("seen")),
                "seen",
                "left_semi",
            )
        ) as matches:
            new_records = deduplicated
            # Counting the matches gives Spark their size, so it can avoid shuffling full records to drop a few.
            if seen.inputFiles() and matches.count():
                is_redelivery = (F.col("identity") == F.col("seen")) & (
                    F.col("seen_at") <= position
                )
                new_records = deduplicated.join(matches, is_redelivery, "left_anti")
            # Write the records before marking them as seen, so a failure in between causes a rewrite, not data loss.
            self.table.upsert(new_records)
            self.seen.upsert(new_records)

    def read(self) -> DataFrame:
        return self.spec.winners(self.table.versions()).drop("identity")

    def compact(self) -> None:
        for table in self.tables:
            table.compact()


def stream_first_deliveries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the raw stream and return the remaining records.

    Only the first delivery of an event is kept, even if redeliveries differ or arrive arbitrarily late.
    """
    deduplicated = FirstDeliveries(spark, work_folder(spark, work_dir)).catch_up(
        open_table_log(data_dir, "input_log")
    )
    return deduplicated.select(
        "log_partition", "log_offset", "event_id", "logged_at", "page_title"
    )

"""The cleaner: flatten and validate raw events and publish them to the processed log."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pagepulse.functions.columns import evaluate_once
from pagepulse.functions.times import hour_bucket, parse_timestamp
from pagepulse.schemas import BOOLEAN, LOG_ORDER, LONG, STRING, record
from pagepulse.sources.events import is_complete, parse_raw_events, user_key
from pagepulse.sources.files import HadoopPath
from pagepulse.sources.logs import FileLog, KafkaLog, Log, open_table_log
from pagepulse.sources.workspace import work_folder
from pagepulse.streaming.runner import start_query

# Schema of the clean events the cleaner publishes. The JSON value also includes the record key.
PUBLISHED_EVENT = record(
    page_id=LONG,
    page_title=STRING,
    user_name=STRING,
    user_id=LONG,
    is_bot=BOOLEAN,
    domain=STRING,
    created_at=STRING,
    date_hour=STRING,
)

PRINTED_ROWS = 20


def build_processed_records(input_records: DataFrame) -> DataFrame:
    """Convert complete raw events to clean event records, keyed by hashed user ID.

    Events with an unparseable timestamp are kept without an hour bucket, since the by-id table can still use them.
    """
    events = parse_raw_events(input_records).filter(is_complete())
    events = events.withColumn("instant", evaluate_once(parse_timestamp("created_at")))
    events = events.withColumns(
        {"date_hour": hour_bucket("instant"), "key": user_key("user_id")}
    )
    value = F.to_json(
        F.struct(*PUBLISHED_EVENT.names, "key"), {"ignoreNullFields": "true"}
    )
    return events.select(
        *LOG_ORDER, F.col("key").alias("msg_key"), value.alias("msg_value")
    )


def parse_published_events(records: DataFrame) -> DataFrame:
    """Parse processed log records using the cleaner's output schema."""
    event = F.from_json("msg_value", PUBLISHED_EVENT)
    return records.select(*LOG_ORDER, "msg_key", F.inline(F.array(event)))


class Console:
    """An alternative to the processed log that prints the first clean events of each batch, untruncated."""

    def sink(self, records: DataFrame) -> DataStreamWriter:
        events = parse_published_events(records).select(PUBLISHED_EVENT.names)
        return events.writeStream.format("console").options(
            numRows=PRINTED_ROWS, truncate=False
        )


def start_cleaner(
    spark: SparkSession,
    input_log: Log,
    output: Log | Console,
    checkpoint: str,
    follow: bool = False,
    from_latest: bool = False,
) -> StreamingQuery:
    """Start the stateless streaming query from the input log to the processed log.

    With ``from_latest``, the first run skips the records already in the input log. Later runs
    always resume from the checkpoint.
    """
    if from_latest and isinstance(input_log, KafkaLog):
        input_log = replace(input_log, starting="latest")
    records = build_processed_records(input_log.stream(spark))
    start_marker = HadoopPath(spark, f"{checkpoint}/_started")
    if not start_marker.exists():
        if from_latest and isinstance(input_log, FileLog):
            # The file source always starts at the beginning, so use a zero-row run to mark existing files as processed.
            start_query(
                spark, output.sink(records.limit(0)), checkpoint, follow=False
            ).awaitTermination()
        start_marker.create_text("latest" if from_latest else "earliest")
    return start_query(spark, output.sink(records), checkpoint, follow)


def clean_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, show: bool = False
) -> DataFrame:
    """Clean the input log into a processed log and return the published events.

    With ``show``, also print up to 20 untruncated rows per batch.
    """
    root = work_folder(spark, work_dir)
    input_log = open_table_log(data_dir, "input_log")
    processed_log = FileLog(f"{root}/processed_log")
    start_cleaner(
        spark, input_log, processed_log, f"{root}/progress/cleaner"
    ).awaitTermination()
    if show:
        start_cleaner(
            spark, input_log, Console(), f"{root}/progress/console"
        ).awaitTermination()
    return parse_published_events(processed_log.read(spark)).drop(*LOG_ORDER)

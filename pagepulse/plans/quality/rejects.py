"""Records rejected by each stage, with reasons. Reuses the stages' validation rules to stay in sync with them.

Quarantine tables are append-only: each run inserts only the records that are not already present.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.columns import null_column_names
from pagepulse.schemas import LOG_ORDER, REQUIRED_FIELDS
from pagepulse.sources.datasets import read_table
from pagepulse.sources.events import (
    parse_clean_events,
    is_complete,
    parse_raw_events,
    with_parsed_time,
)
from pagepulse.sources.layouts import DayLayout
from pagepulse.sources.store import find_rejected_events
from pagepulse.sources.workspace import materialize, work_folder
from pagepulse.streaming.intake import with_skip_reason


def find_skipped_messages(feed: DataFrame) -> DataFrame:
    """Return the feed messages that intake skips, each with its first failed validation check."""
    return (
        with_skip_reason(feed)
        .dropna(subset="reason")
        .select("message_id", "sent_at", "reason", "payload")
    )


def find_dropped_records(input_log: DataFrame) -> DataFrame:
    """Return the raw records that the cleaner drops, with their missing required fields."""
    incomplete = parse_raw_events(input_log).filter(~is_complete())
    return incomplete.select(
        *LOG_ORDER,
        F.when(F.col("is_object"), "incomplete")
        .otherwise("not_object")
        .alias("reason"),
        null_column_names(REQUIRED_FIELDS).alias("missing_fields"),
        "domain",
        "msg_value",
    )


def compute_ingestion_funnel(feed: DataFrame) -> DataFrame:
    """Count the feed messages that pass each stage and the resulting distinct page creations, per domain."""
    flagged = with_skip_reason(feed).select(
        "payload", F.col("reason").isNull().alias("admitted")
    )
    events = parse_raw_events(flagged, "payload").withColumn(
        "cleaned", F.col("admitted") & is_complete()
    )
    events = with_parsed_time(events).withColumn(
        "storable", F.col("cleaned") & F.col("created_at").isNotNull()
    )
    return events.groupBy("domain").agg(
        F.count("*").alias("received"),
        *[
            F.count_if(stage).alias(stage)
            for stage in ("admitted", "cleaned", "storable")
        ],
        F.count_distinct(
            F.when(F.col("storable"), F.col("created_at")), "page_id"
        ).alias("stored"),
    )


def _quarantine(
    df: DataFrame,
    time_col: str,
    key_cols: Sequence[str],
    table_name: str,
    work_dir: str | None,
) -> DataFrame:
    path = f"{work_folder(df.sparkSession, work_dir)}/quarantine/{table_name}"
    return DayLayout(time_col).insert(materialize(df), path, key_cols)


def feed_rejects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine the feed messages that intake skips and return them with their reasons.

    The reason is the first match among ``not_message``, ``not_object``, ``no_domain`` and
    ``bad_performer``.
    """
    skipped = find_skipped_messages(read_table(spark, data_dir, "feed_messages"))
    return _quarantine(
        skipped, "sent_at", ["message_id"], "feed_rejects", work_dir
    ).drop("sent_at")


def clean_rejects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw records that the cleaner drops and return their missing fields.

    The quarantine table keeps the original payload, so records can be replayed once their source is fixed.
    """
    dropped = find_dropped_records(read_table(spark, data_dir, "input_log"))
    quarantined = _quarantine(
        dropped, "logged_at", LOG_ORDER, "clean_rejects", work_dir
    )
    return quarantined.select(
        "log_partition", "log_offset", "reason", "missing_fields", "domain"
    )


def store_rejects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine the clean records with a null in a serving table's key and return their null columns.

    A record has one row for each table that rejects it. The quarantine table keeps the original payload.
    """
    rejected = find_rejected_events(
        parse_clean_events(read_table(spark, data_dir, "processed_log"))
    )
    quarantined = _quarantine(
        rejected, "logged_at", [*LOG_ORDER, "table_name"], "store_rejects", work_dir
    )
    return quarantined.select(
        "log_partition", "log_offset", "table_name", "null_columns"
    )


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed messages that pass each stage from intake to storage, per domain.

    A steep drop between two stages means that the domain sends events the later stage cannot use.
    Unparseable messages are counted under a null domain.
    """
    return compute_ingestion_funnel(read_table(spark, data_dir, "feed_messages"))

"""Recover from a lost cleaner checkpoint without replaying events that were already published."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.operators.joins import broadcast_if_small, union_by_name
from pagepulse.schemas import LOG_ORDER
from pagepulse.sources.events import (
    EVENT_KEY,
    parse_clean_events,
    expected_clean_events,
)
from pagepulse.sources.files import HadoopPath
from pagepulse.sources.logs import FileLog, Log, open_table_log
from pagepulse.sources.workspace import materialize, work_folder
from pagepulse.streaming.cleaner import build_processed_records, parse_published_events


def find_missing_records(
    input_records: DataFrame, processed_records: DataFrame
) -> DataFrame:
    """Return the last input record of each complete event that is missing from the processed records.

    Only event keys and log positions are shuffled. Payloads of the few missing records are fetched afterwards.
    """
    expected = expected_clean_events(input_records).select(
        *EVENT_KEY, F.struct(*LOG_ORDER).alias("position")
    )
    events = union_by_name(
        [expected, parse_clean_events(processed_records).select(*EVENT_KEY)]
    ).groupBy(*EVENT_KEY)
    statuses = events.agg(
        F.max("position").alias("last"),
        F.bool_and(F.col("position").isNotNull()).alias("is_lost"),
    )
    missing = materialize(statuses.filter("is_lost").select("last.*"))
    return input_records.join(
        broadcast_if_small(missing, missing.count()), list(LOG_ORDER), "left_semi"
    )


def republish(
    spark: SparkSession, input_log: Log, processed_log: Log, target: Log
) -> None:
    """Clean the events missing from both ``processed_log`` and ``target`` and append them to ``target``.

    A Kafka topic can be its own target. A file log is owned by its streaming query, so the target must be a
    separate directory, which the writer consumes like any other processed log.
    """
    processed_records = union_by_name(
        log.read(spark) for log in dict.fromkeys([processed_log, target])
    )
    target.append(
        build_processed_records(
            find_missing_records(input_log.read(spark), processed_records)
        )
    )


def republish_lost_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Clean and publish the input events that never reached the processed log, and return them.

    Each event is published once, from its last input record, and keeps that record's log position.
    The recovery is idempotent.
    """
    recovered_log = FileLog(f"{work_folder(spark, work_dir)}/recovered_log")
    HadoopPath(spark, recovered_log.path).make_folder()
    republish(
        spark,
        open_table_log(data_dir, "input_log"),
        open_table_log(data_dir, "processed_log"),
        recovered_log,
    )
    return parse_published_events(recovered_log.read(spark)).drop("logged_at")

"""Log health checks: partition statistics, outages, duplicate deliveries and out-of-order records."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagepulse.functions.columns import all_not_null, most_frequent
from pagepulse.functions.times import MINUTE, period_index, add_duration
from pagepulse.operators.joins import union_by_name
from pagepulse.operators.ordered import Ordering
from pagepulse.operators.ranking import top_per_group
from pagepulse.schemas import LOG_ORDER
from pagepulse.sources.datasets import read_table
from pagepulse.sources.events import parse_clean_events, parse_raw_events
from pagepulse.sources.workspace import materialize

LOG_NAMES = ("input_log", "processed_log")
GAP_THRESHOLD = 5 * MINUTE
HEAD_RECORDS = 10


def get_first_records(records: DataFrame, limit: int = HEAD_RECORDS) -> DataFrame:
    """Return the first ``limit`` records of each log partition, ranked by offset."""
    first_records = top_per_group(records, ["log_partition"], ["log_offset"], limit)
    return first_records.select(
        "log_partition", "place", "log_offset", "logged_at", "msg_key", "msg_value"
    )


def summarize_partitions(records: DataFrame) -> DataFrame:
    """Return the record count, offset range and most frequent key per ``log_name`` and partition."""
    key_stats = records.groupBy("log_name", "log_partition", "msg_key").agg(
        F.count("*").alias("key_records"),
        F.count_if(F.col("msg_value").isNull()).alias("null_values"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        F.max("logged_at").alias("last_logged_at"),
    )
    return key_stats.groupBy("log_name", "log_partition").agg(
        F.sum("key_records").alias("records"),
        F.sum("null_values").alias("null_values"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.max("last_logged_at").alias("last_logged_at"),
        F.count("msg_key").alias("distinct_keys"),
        most_frequent("msg_key", "key_records").alias("top_key"),
        F.max(F.nvl2("msg_key", "key_records", F.lit(0))).alias("top_key_records"),
    )


def find_gaps(records: DataFrame, threshold: timedelta = GAP_THRESHOLD) -> DataFrame:
    """Find gaps longer than ``threshold`` per ``log_name`` and count the records within ``threshold`` after each.

    Records are bucketed into periods of length ``threshold``. A longer gap must cross a period boundary,
    so comparing only the first and last record of each period avoids sorting the whole log.
    """
    bucketed = records.select(
        "log_name", "logged_at", period_index("logged_at", threshold).alias("period")
    )
    periods = bucketed.groupBy("log_name", "period").agg(
        F.min("logged_at").alias("silent_until"), F.max("logged_at").alias("last_at")
    )
    candidates = periods.withColumn(
        "silent_from",
        F.lag("last_at").over(Window.partitionBy("log_name").orderBy("period")),
    )
    gaps = candidates.filter(
        F.col("silent_until") > add_duration("silent_from", threshold)
    )
    recovery_periods = F.explode(F.array("period", F.col("period") + 1)).alias("period")
    gaps_by_period = materialize(
        gaps.select("log_name", "silent_from", "silent_until", recovery_periods)
    )
    return (
        bucketed.join(gaps_by_period, ["log_name", "period"])
        .filter(F.col("logged_at") < add_duration("silent_until", threshold))
        .groupBy("log_name", "silent_from", "silent_until")
        .agg(F.count("*").alias("records_after"))
    )


def find_redeliveries(input_log: DataFrame) -> DataFrame:
    """Find event ids delivered more than once. Payloads are compared by SHA-256 to avoid shuffling them."""
    events = parse_raw_events(input_log).filter(F.col("event_id") != "")
    deliveries = events.groupBy("event_id").agg(
        F.count("*").alias("deliveries"),
        F.count_distinct(F.unhex(F.sha2("msg_value", 256))).alias("versions"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
    )
    return deliveries.filter(F.col("deliveries") > 1)


def find_out_of_order(processed_log: DataFrame) -> DataFrame:
    """Find records with an older event time than a previously logged record with the same key."""
    ordering = Ordering(["msg_key"], LOG_ORDER)
    events = parse_clean_events(processed_log).select(
        *LOG_ORDER, "msg_key", "created_at"
    )
    valid_events = materialize(events.filter(all_not_null(["msg_key", "created_at"])))
    with_prev_max = ordering.with_earlier_max(
        ordering.sliced(valid_events), "created_at", "newest_before"
    )
    behind_ms = (F.unix_millis("newest_before") - F.unix_millis("created_at")).alias(
        "behind_ms"
    )
    return with_prev_max.select(
        "log_partition", "log_offset", "msg_key", "created_at", behind_ms
    ).filter("behind_ms > 0")


def _with_log_name(df: DataFrame, log_name: str) -> DataFrame:
    return df.select(F.lit(log_name).alias("log_name"), "*")


def _read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_by_name(
        _with_log_name(read_table(spark, data_dir, name), name) for name in LOG_NAMES
    )


def log_heads(
    spark: SparkSession, data_dir: str, limit: int = HEAD_RECORDS
) -> DataFrame:
    """Return the first records of each partition of both logs, with their keys and payloads.

    Use this as a quick check that a stage publishes the expected output.
    """
    return union_by_name(
        _with_log_name(
            get_first_records(read_table(spark, data_dir, name), limit), name
        )
        for name in LOG_NAMES
    )


def log_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, offset range and most frequent key for each partition of both logs.

    A ``top_key`` with a large share of its partition's records is a hot key that makes one consumer lag.
    """
    return summarize_partitions(_read_logs(spark, data_dir))


def log_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in which a log received no records, and measure the burst after each.

    A gap lasts more than five minutes across all partitions, which suggests an upstream outage.
    """
    return find_gaps(_read_logs(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that reached the input log more than once, and count their distinct versions.

    One version means a plain redelivery, which upserts deduplicate. Several mean that the source changed the event.
    """
    return find_redeliveries(read_table(spark, data_dir, "input_log"))


def out_of_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the processed records that arrive after a newer event with the same key.

    ``behind_ms`` shows how much lateness a consumer that relies on per-user ordering has to tolerate.
    """
    return find_out_of_order(read_table(spark, data_dir, "processed_log"))

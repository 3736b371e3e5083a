"""Validate the cleaner's processed log and reconcile it with the input log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.columns import all_not_null, matching_names
from pagepulse.functions.times import hour_bucket, hour_start
from pagepulse.sources.datasets import read_table
from pagepulse.sources.events import (
    EVENT_KEY,
    parse_clean_events,
    expected_clean_events,
    user_key,
)


def validate_records(processed_log: DataFrame) -> DataFrame:
    """Return one row per record and failed check. A payload that is not a JSON object fails only ``not_object``."""
    is_object = F.col("is_object")
    has_time = F.col("created_at").isNotNull()
    violations = {
        "not_object": ~is_object,
        "missing_field": is_object
        & ~all_not_null(["page_id", "page_title", "user_name", "user_id", "domain"]),
        "no_time": is_object & ~has_time,
        "wrong_hour": has_time & ~F.equal_null("date_hour", hour_bucket("created_at")),
        "wrong_key": F.col("user_id").isNotNull()
        & ~F.equal_null("msg_key", user_key("user_id")),
    }
    violation = F.explode(matching_names(violations)).alias("problem")
    return parse_clean_events(processed_log).select(
        "log_partition", "log_offset", violation
    )


def reconcile_logs(input_log: DataFrame, processed_log: DataFrame) -> DataFrame:
    """Count the events per creation hour that are in both logs, in only one, or duplicated during processing.

    The logs are unioned and aggregated rather than joined, so duplicates are counted before the shuffle.
    """
    expected = expected_clean_events(input_log).select(
        *EVENT_KEY, F.lit(True).alias("is_raw")
    )
    actual = parse_clean_events(processed_log).filter(
        all_not_null(["domain", "page_id", "user_id"])
    )
    event_counts = (
        expected.union(actual.select(*EVENT_KEY, F.lit(False)))
        .groupBy(*EVENT_KEY)
        .agg(
            F.count_if("is_raw").alias("inputs"),
            F.count_if(~F.col("is_raw")).alias("outputs"),
        )
    )
    input_count = F.col("inputs")
    output_count = F.col("outputs")
    hourly_counts = event_counts.groupBy(
        hour_start("created_at").alias("event_hour")
    ).agg(
        F.count_if((input_count > 0) & (output_count > 0)).alias("in_both"),
        F.count_if(output_count == 0).alias("input_only"),
        F.count_if(input_count == 0).alias("processed_only"),
        F.count_if((input_count > 0) & (output_count > input_count)).alias(
            "multiplied"
        ),
    )
    return hourly_counts.withColumn("event_hour", hour_bucket("event_hour"))


def processed_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each processed record for required fields, the hashed user key and the UTC hour bucket.

    Returns one row per violation: ``not_object``, ``missing_field``, ``no_time``, ``wrong_hour`` or
    ``wrong_key``. Valid records produce no rows.
    """
    return validate_records(read_table(spark, data_dir, "processed_log"))


def cleaner_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the input and processed logs per hour to find missing, unexpected and duplicated events.

    Events are matched on domain, page, user and time. ``input_only`` events were lost, ``processed_only`` events
    came from another source, and ``multiplied`` events have more output records than input records.
    """
    return reconcile_logs(
        *[read_table(spark, data_dir, name) for name in ("input_log", "processed_log")]
    )

"""Intake: validate live feed messages, assign record keys and publish them to the input log."""

from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, StructType, VariantType

from pagepulse.functions.columns import evaluate_once
from pagepulse.functions.json_text import parse_json_object
from pagepulse.schemas import LOG_RECORD, STRING, merge_schemas, record
from pagepulse.sources.feeds import Feed
from pagepulse.sources.logs import FileLog, Log, open_table_log
from pagepulse.sources.workspace import work_folder
from pagepulse.streaming.runner import start_query

LOG_PARTITIONS = 5

# In file logs derived from the feed, the offset is the feed position, so it alone determines record order.
FEED_ORDER = ("log_offset",)


def _build_envelope_schema(field_type: DataType) -> StructType:
    return record(
        page_id=field_type,
        performer=record(user_id=field_type),
        meta=record(id=field_type, domain=field_type),
    )


# The fields intake inspects. Parsing them as strings accepts any JSON value and preserves integer precision.
ENVELOPE = _build_envelope_schema(STRING)

# Candidate key fields in priority order, and the JSON values other than "" that are not valid keys.
KEY_SOURCES = {
    "user_id": "performer.user_id",
    "page_id": "page_id",
    "event_id": "meta.id",
}
EMPTY_VALUES = ("false", "0", "0.0", "-0.0", "[]", "{}")
FALLBACK_KEY_SOURCE = "fallback"


def with_skip_reason(feed: DataFrame) -> DataFrame:
    """Add the parsed ``envelope`` and the first applicable skip ``reason``, which is null for valid messages.

    The envelope cannot distinguish a missing field from JSON null, so the few affected payloads are parsed again.
    """
    has_domain = F.array_contains(
        F.json_object_keys(F.from_json("payload", record(meta=STRING))["meta"]),
        "domain",
    )
    has_performer = F.array_contains(F.json_object_keys("payload"), "performer")
    reason = (
        F.when(~F.col("event_type").eqNullSafe("message"), "not_message")
        .when(F.col("envelope").isNull(), "not_object")
        .when(
            F.col("envelope.meta").isNull()
            | (F.col("envelope.meta.domain").isNull() & ~has_domain),
            "no_domain",
        )
        .when(F.col("envelope.performer").isNull() & has_performer, "bad_performer")
    )
    parsed = feed.withColumn(
        "envelope", evaluate_once(parse_json_object("payload", ENVELOPE))
    )
    return parsed.withColumn("reason", reason)


def _is_valid_key(path: str) -> Column:
    """Check whether a field is a valid key. Only ``EMPTY_VALUES`` are reparsed, to see if they were JSON strings."""
    raw_value = F.col(f"envelope.{path}")
    variant = reduce(
        getitem,
        path.split("."),
        F.from_json("payload", _build_envelope_schema(VariantType())),
    )
    return (raw_value != "") & (
        ~raw_value.isin(*EMPTY_VALUES) | (F.schema_of_variant(variant) == "STRING")
    )


def _key_and_source() -> Column:
    def build_key_struct(source: str, key: Column) -> Column:
        return F.struct(
            F.lit(source).alias("key_source"), key.cast("string").alias("msg_key")
        )

    candidates = [
        F.when(_is_valid_key(path), build_key_struct(name, F.col(f"envelope.{path}")))
        for name, path in KEY_SOURCES.items()
    ]
    # Hashing the message distributes keyless events evenly and, unlike a timestamp, is deterministic on retry.
    return F.coalesce(
        *candidates,
        build_key_struct(FALLBACK_KEY_SOURCE, F.xxhash64("message_id", "payload")),
    )


def build_input_records(feed: DataFrame) -> DataFrame:
    """Convert valid messages to log records, keeping the payload unchanged and adding the key source."""
    valid_messages = (
        with_skip_reason(feed)
        .filter(F.col("reason").isNull())
        .withColumn("key", _key_and_source())
    )
    return valid_messages.select(
        F.col("sent_at").alias("logged_at"),
        F.pmod(F.hash("key.msg_key"), F.lit(LOG_PARTITIONS)).alias("log_partition"),
        F.col("message_id").alias("log_offset"),
        "key.msg_key",
        F.col("payload").alias("msg_value"),
        "key.key_source",
    )


def start_intake(
    spark: SparkSession,
    feed: Feed,
    input_log: Log,
    checkpoint: str,
    follow: bool = False,
) -> StreamingQuery:
    """Start the stateless streaming query from the feed to the input log."""
    return start_query(
        spark,
        input_log.sink(build_input_records(feed.stream(spark))),
        checkpoint,
        follow,
    )


def feed_intake(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the feed's valid messages to an input log and return its records.

    Fallback keys do not identify an entity, so they are returned as null.
    """
    root = work_folder(spark, work_dir)
    input_log = FileLog(
        f"{root}/input_log", merge_schemas(LOG_RECORD, record(key_source=STRING))
    )
    start_intake(
        spark,
        open_table_log(data_dir, "feed_messages"),
        input_log,
        f"{root}/progress/intake",
    ).awaitTermination()
    return input_log.read(spark).select(
        F.col("log_offset").alias("message_id"),
        "key_source",
        F.when(F.col("key_source") != FALLBACK_KEY_SOURCE, F.col("msg_key")).alias(
            "msg_key"
        ),
        "msg_value",
    )

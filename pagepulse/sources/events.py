"""Parsers for the raw and clean event formats. Each record is parsed once, and parsing never drops a record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.columns import (
    ColumnOrName,
    all_not_null,
    column,
    evaluate_once,
)
from pagepulse.functions.json_text import parse_json_object
from pagepulse.functions.times import parse_timestamp
from pagepulse.schemas import CLEAN_EVENT, RAW_EVENT, REQUIRED_FIELDS

# Maps each flattened column to its field path in a raw event.
RAW_FIELD_PATHS = {
    "page_id": "page_id",
    "page_title": "page_title",
    "user_name": "performer.user_text",
    "user_id": "performer.user_id",
    "is_bot": "performer.user_is_bot",
    "domain": "meta.domain",
    "created_at": "meta.dt",
    "event_id": "meta.id",
}

# Composite key that identifies a creation event in both the raw and clean formats.
EVENT_KEY = ("domain", "page_id", "user_id", "created_at")


def _flatten_event(
    records: DataFrame, event: Column, paths: dict[str, str]
) -> DataFrame:
    fields = {name: F.col(f"event.{path}") for name, path in paths.items()}
    parsed = records.withColumn("event", evaluate_once(event))
    return parsed.withColumns({"is_object": F.col("event").isNotNull(), **fields}).drop(
        "event"
    )


def with_parsed_time(events: DataFrame) -> DataFrame:
    """Parse the ``created_at`` string as a timestamp. Unparseable values become null."""
    return events.withColumn("created_at", evaluate_once(parse_timestamp("created_at")))


def parse_raw_events(records: DataFrame, json_column: str = "msg_value") -> DataFrame:
    """Add ``is_object`` and the flattened raw event fields. Ids are numeric and ``created_at`` stays a string."""
    return _flatten_event(
        records, parse_json_object(json_column, RAW_EVENT), RAW_FIELD_PATHS
    )


def parse_clean_events(records: DataFrame) -> DataFrame:
    """Add ``is_object`` and the clean event fields. Ids are strings and ``created_at`` is a timestamp."""
    paths = {name: name for name in CLEAN_EVENT.names}
    return with_parsed_time(
        _flatten_event(records, parse_json_object("msg_value", CLEAN_EVENT), paths)
    )


def is_complete() -> Column:
    """Return a predicate that checks that all required fields of a raw event are non-null."""
    return all_not_null(REQUIRED_FIELDS)


def expected_clean_events(input_log: DataFrame) -> DataFrame:
    """Return the raw events that have all required fields, cast to the types of parsed clean events."""
    complete_events = with_parsed_time(
        parse_raw_events(input_log).filter(is_complete())
    )
    return complete_events.withColumns(
        {name: F.col(name).cast("string") for name in ("page_id", "user_id")}
    )


def user_key(user_id: ColumnOrName) -> Column:
    """Return the message key for the processed log: the SHA-256 hex digest of the user id as a string."""
    return F.sha2(column(user_id).cast("string"), 256)

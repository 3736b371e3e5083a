"""Explicit schemas for events and input tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def merge_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas, deduplicating by field name."""
    return StructType(
        list({field.name: field for schema in schemas for field in schema}.values())
    )


# Schema of a raw JSON event from the feed. All other fields are ignored.
RAW_EVENT = record(
    page_id=LONG,
    page_title=STRING,
    performer=record(user_text=STRING, user_id=LONG, user_is_bot=BOOLEAN),
    meta=record(id=STRING, domain=STRING, dt=STRING),
)

# Fields a raw event needs to pass the cleaner's validation, named as in the clean schema.
REQUIRED_FIELDS = (
    "page_id",
    "page_title",
    "user_name",
    "user_id",
    "domain",
    "created_at",
)

# Schema of a JSON event in the processed log. Ids are read as strings.
CLEAN_EVENT = record(
    page_id=STRING,
    page_title=STRING,
    user_name=STRING,
    user_id=STRING,
    is_bot=BOOLEAN,
    domain=STRING,
    created_at=STRING,
    date_hour=STRING,
)

# A record's position in a log. A greater position means a later record.
LOG_POSITION = record(logged_at=TIMESTAMP, log_partition=INT, log_offset=LONG)
LOG_ORDER = tuple(LOG_POSITION.names)
LOG_RECORD = merge_schemas(LOG_POSITION, record(msg_key=STRING, msg_value=STRING))

FEED_MESSAGE = record(
    message_id=LONG, sent_at=TIMESTAMP, event_type=STRING, payload=STRING
)

PAGE = record(
    page_id=STRING,
    user_id=STRING,
    user_name=STRING,
    domain=STRING,
    page_title=STRING,
    created_at=TIMESTAMP,
)
BUCKETED_PAGE = merge_schemas(record(date_hour=STRING), PAGE, record(is_bot=BOOLEAN))

API_REQUEST = record(
    request_id=LONG,
    requested_at=TIMESTAMP,
    endpoint=STRING,
    user_id=STRING,
    domain=STRING,
    page_id=STRING,
    from_hour=STRING,
    to_hour=STRING,
)

REPORT_RUN = record(run_id=LONG, started_at=TIMESTAMP)

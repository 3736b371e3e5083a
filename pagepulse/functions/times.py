"""UTC time expressions. They use epoch arithmetic, so they are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.columns import ColumnOrName, column, floor_div

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Components of an ISO-8601 timestamp.
_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})"
_HOUR_MINUTE_PATTERN = r"[T ](\d{2}:\d{2})"
_SECONDS_PATTERN = r"(:\d{2}(?:\.\d+)?)"
_OFFSET_PATTERN = r"(Z|[+-]\d{2}(?::?\d{2})?)"
_ISO_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}(?:{_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}?{_OFFSET_PATTERN}?)?\z"
# Fast path for the format nearly all events use. It needs no normalization and is much faster to match.
_UTC_TIMESTAMP_PATTERN = r"\A\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?Z\z"

# Hour format accepted from clients: year-month-day-hour, with optional leading zeros.
DATE_HOUR_PATTERN = r"([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})-([01]?[0-9]|2[0-3])"


def as_utc(moment: datetime | str) -> datetime:
    """Convert a datetime or ISO-8601 string to an aware UTC datetime. Naive values are treated as UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def format_hour_bucket(hour: datetime) -> str:
    """Format a datetime as ``yyyy-MM-dd-HH``."""
    return f"{hour.date().isoformat()}-{hour.hour:02}"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def descending_time_key(timestamp: ColumnOrName) -> Column:
    """Return a numeric key that orders timestamps newest first when sorted ascending."""
    return -F.unix_micros(timestamp)


def add_duration(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def period_index(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the epoch-based index of the period of length ``duration`` that contains the timestamp."""
    return floor_div(F.unix_micros(timestamp), to_micros(duration))


def period_start(index: ColumnOrName, duration: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return F.timestamp_micros(column(index).cast("long") * to_micros(duration))


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to its UTC hour."""
    return period_start(period_index(timestamp, HOUR), HOUR)


def hour_of_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return F.pmod(period_index(timestamp, HOUR), F.lit(24))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def _format_date_hour(timestamp: ColumnOrName, separator: str) -> Column:
    hour = F.lpad(hour_of_day(timestamp).cast("string"), 2, "0")
    return F.concat(utc_date(timestamp).cast("string"), F.lit(separator), hour)


def hour_bucket(timestamp: ColumnOrName) -> Column:
    """Format a timestamp's UTC hour as ``yyyy-MM-dd-HH``."""
    return _format_date_hour(timestamp, "-")


def generate_hour_buckets(
    spark: SparkSession, start: datetime, end: datetime
) -> DataFrame:
    """Generate one ``date_hour`` row per hour from ``start`` to ``end``, inclusive."""
    start_hour, end_hour = (
        int(as_utc(bound).timestamp() // HOUR.total_seconds()) for bound in (start, end)
    )
    hours = spark.range(start_hour, end_hour + 1, numPartitions=1)
    return hours.select(hour_bucket(period_start("id", HOUR)).alias("date_hour"))


def format_hour_bound(timestamp: ColumnOrName) -> Column:
    """Format the start of the UTC hour as ``yyyy-MM-dd HH:mm:ss``, as used for report window bounds."""
    return F.concat(_format_date_hour(timestamp, " "), F.lit(":00:00"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 string into a timestamp truncated to milliseconds, or null if it is invalid.

    Accepts only the extended format (hyphens, colons and a decimal point) with no surrounding characters. The offset
    defaults to UTC, a space may replace the ``T`` and a bare date means midnight. Short forms are normalized before
    the cast, which would otherwise apply the session time zone and also accept a bare year or time of day.
    """
    text = column(text)

    def extract(group: int, default: str | None) -> Column:
        return F.coalesce(
            F.nullif(F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group), F.lit("")),
            F.lit(default),
        )

    normalized = F.concat(
        extract(1, None),
        F.lit("T"),
        extract(2, "00:00"),
        extract(3, ":00"),
        extract(4, "Z"),
    )
    timestamp = (
        F.when(text.rlike(_UTC_TIMESTAMP_PATTERN), text)
        .otherwise(normalized)
        .try_cast("timestamp")
    )
    return F.timestamp_millis(F.unix_millis(timestamp))


def parse_hour(text: ColumnOrName) -> Column:
    """Parse a client-supplied hour into hours since the epoch, or null if the date or hour is invalid."""
    pattern = rf"\A(?!0000){DATE_HOUR_PATTERN}\z"
    day = F.regexp_extract(text, pattern, 1).try_cast("date")
    return F.unix_date(day).cast("long") * 24 + F.regexp_extract(
        text, pattern, 2
    ).try_cast("long")


def parse_hour_bucket(text: ColumnOrName) -> Column:
    """Parse a stored bucket into hours since the epoch, or null unless it exactly matches ``yyyy-MM-dd-HH``."""
    return F.when(F.length(text) == len("yyyy-MM-dd-HH"), parse_hour(text))

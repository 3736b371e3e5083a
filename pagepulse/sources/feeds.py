"""Read the live feed from a directory that a client continuously adds files to.

The files contain either ``schemas.FEED_MESSAGE`` rows in Parquet, or raw server-sent events (SSE)
in their wire format.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.schemas import FEED_MESSAGE
from pagepulse.sources.logs import FileLog, file_stream_reader

CAPTURE_SCHEME = "sse:"


@dataclass(frozen=True)
class CapturedFeed:
    """A directory of ``text/event-stream`` files, each ending on an event boundary.

    ``message_id`` is the largest number in the event's ``id``, which supports both plain counters and cursors
    containing offsets or timestamps. ``sent_at`` is the file modification time, an upper bound on the send time.
    """

    path: str
    newline: str = "\n"
    files_per_batch: int = 10_000

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the directory as a batch."""
        return _parse_messages(spark.read.text(self.path, lineSep=2 * self.newline))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages as their files arrive, starting from the earliest."""
        return _parse_messages(
            file_stream_reader(spark, self.files_per_batch).text(
                self.path, lineSep=2 * self.newline
            )
        )


def _field_values(name: str) -> Column:
    """Extract all values of an SSE field from an event, stripping one optional space after the colon."""
    return F.regexp_extract_all("value", F.lit(rf"(?:\A|[\r\n]){name}: ?([^\r\n]*)"))


def _last_field_value(name: str) -> Column:
    return F.nullif(F.try_element_at(_field_values(name), F.lit(-1)), F.lit(""))


def _parse_messages(events: DataFrame) -> DataFrame:
    """Parse each event with a ``data`` field into a message. Keep-alive comments have none and are dropped."""
    id_numbers = F.regexp_extract_all(
        _last_field_value("id"), F.lit(r"(\d+)")
    ).try_cast("array<bigint>")
    return events.filter(F.size(_field_values("data")) > 0).select(
        F.array_max(id_numbers).alias("message_id"),
        F.col("_metadata.file_modification_time").alias("sent_at"),
        F.coalesce(_last_field_value("event"), F.lit("message")).alias("event_type"),
        F.array_join(_field_values("data"), "\n").alias("payload"),
    )


Feed = FileLog | CapturedFeed


def open_feed(address: str) -> Feed:
    """Open a captured SSE feed for ``sse:<folder>``, or a Parquet feed for any other path."""
    if address.startswith(CAPTURE_SCHEME):
        return CapturedFeed(address.removeprefix(CAPTURE_SCHEME))
    return FileLog(address, FEED_MESSAGE)

"""Sessionization of creator activity. Late events can extend and merge sessions."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from pagepulse.functions.times import MINUTE, period_index, add_duration, utc_date
from pagepulse.schemas import LONG, STRING, TIMESTAMP, record
from pagepulse.sources.events import parse_clean_events
from pagepulse.sources.layouts import DayLayout
from pagepulse.sources.logs import open_table_log
from pagepulse.sources.store import PAGES_BY_USER
from pagepulse.sources.workspace import work_folder
from pagepulse.streaming.live.state import deduplicate_stream
from pagepulse.streaming.live.view import BatchContext, LiveView, build_view_spec

SESSION_GAP = 30 * MINUTE


class UserSessions(LiveView):
    """Sessions of each user's distinct page creations, split at gaps longer than ``SESSION_GAP``.

    Events in the same tumbling window of that length always share a session, so each batch is
    pre-aggregated to one interval per user and window. This gives at most 48 intervals per user per day.

    A session that spans midnight UTC is stored as one row per day and merged on read. A batch therefore
    touches only the date partitions of its own events, even for a continuously active bot.
    """

    spec = build_view_spec(
        "live_sessions",
        record(
            user_id=STRING, session_start=TIMESTAMP, session_end=TIMESTAMP, pages=LONG
        ),
        ("user_id", "session_start"),
        DayLayout("session_start"),
    )

    def changes(self, records: DataFrame) -> DataFrame:
        return deduplicate_stream(parse_clean_events(records), PAGES_BY_USER.key)

    def update(self, changes: DataFrame, batch: BatchContext) -> None:
        intervals = changes.groupBy(
            "user_id", period_index("created_at", SESSION_GAP)
        ).agg(
            F.min("created_at").alias("session_start"),
            F.max("created_at").alias("session_end"),
            F.count("*").alias("pages"),
        )
        staged = batch.stage(intervals.select(self.spec.columns.names))
        batch.save(
            self.table,
            _merge_sessions(
                staged, batch.known(self.table, staged, ["user_id"]).filter("pages > 0")
            ),
        )

    def read(self) -> DataFrame:
        ordered_window = Window.partitionBy("user_id").orderBy("session_start")
        sessions = _assign_session_numbers(
            self.table.read().filter("pages > 0"), ordered_window
        ).groupBy("user_id", "session")
        return sessions.agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("pages").alias("pages"),
        ).drop("session")


def _assign_session_numbers(intervals: DataFrame, window: WindowSpec) -> DataFrame:
    """Add a ``session`` number to each interval, and an ``opens`` flag for those that start a session."""
    cutoff = add_duration(
        F.max("session_end").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        SESSION_GAP,
    )
    intervals = intervals.withColumn(
        "opens", F.coalesce(F.col("session_start") > cutoff, F.lit(True))
    )
    return intervals.withColumn(
        "session", F.sum(F.col("opens").cast("int")).over(window)
    )


def _merge_sessions(new_intervals: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each day's new and updated sessions, plus tombstones (0 pages) for sessions merged into them."""
    intervals = new_intervals.withColumn("is_new", F.lit(True)).unionByName(
        sessions.withColumn("is_new", F.lit(False))
    )
    ordered_window = Window.partitionBy("user_id", "date").orderBy(
        "session_start", "is_new"
    )
    intervals = _assign_session_numbers(
        intervals.withColumn("date", utc_date("session_start")), ordered_window
    )

    session_window = Window.partitionBy("user_id", "date", "session")
    merged = intervals.withColumns(
        {
            "session_end": F.max("session_end").over(session_window),
            "pages": F.when(
                F.col("opens"), F.sum("pages").over(session_window)
            ).otherwise(0),
            "is_changed": F.max("is_new").over(session_window),
        }
    )
    return merged.filter(F.col("is_changed") & (F.col("opens") | ~F.col("is_new")))


def stream_user_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize each user's page creations from the clean stream and return the sessions.

    More than 30 minutes of inactivity ends a session. A late event extends or merges sessions as if it had
    arrived on time.
    """
    return UserSessions(spark, work_folder(spark, work_dir)).catch_up(
        open_table_log(data_dir, "processed_log")
    )

"""Cleaner latency, measured by matching the raw stream against the clean stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.times import (
    MINUTE,
    to_micros,
    descending_time_key,
    add_duration,
)
from pagepulse.operators.ordered import Ordering
from pagepulse.schemas import (
    BOOLEAN,
    LOG_ORDER,
    LOG_POSITION,
    LONG,
    STRING,
    TIMESTAMP,
    merge_schemas,
    record,
)
from pagepulse.sources.events import (
    EVENT_KEY,
    parse_clean_events,
    expected_clean_events,
)
from pagepulse.sources.keyed_table import KeyedTable
from pagepulse.sources.layouts import DayLayout
from pagepulse.sources.logs import open_table_log
from pagepulse.sources.workspace import work_folder
from pagepulse.streaming.live.view import BatchContext, LiveView, build_view_spec

LATENCY_SLA = 15 * MINUTE
DAY_LAYOUT = DayLayout("logged_at")

EVENT_OBSERVATIONS = build_view_spec(
    "live_sightings",
    merge_schemas(
        LOG_POSITION,
        record(
            is_raw=BOOLEAN,
            domain=STRING,
            page_id=STRING,
            user_id=STRING,
            created_at=TIMESTAMP,
        ),
    ),
    (*LOG_ORDER, "is_raw"),
    DAY_LAYOUT,
)


class CleanLatency(LiveView):
    """The latency between each valid raw record and its event's arrival in the processed log.

    A record is ``overdue`` until a match is found within ``LATENCY_SLA``. A stream-stream join would
    delay output for the latest records and pair every raw copy of an event with every clean copy. Instead,
    observations from both logs are stored, and each raw record is matched only to the next clean one.
    """

    spec = build_view_spec(
        "live_clean_latency",
        merge_schemas(LOG_POSITION, record(status=STRING, delay_us=LONG)),
        LOG_ORDER,
        DAY_LAYOUT,
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.sightings = KeyedTable(spark, root, EVENT_OBSERVATIONS)

    @property
    def tables(self) -> list[KeyedTable]:
        return [self.table, self.sightings]

    def changes(
        self, input_records: DataFrame, processed_records: DataFrame
    ) -> DataFrame:
        raw = expected_clean_events(input_records).withColumn("is_raw", F.lit(True))
        clean = parse_clean_events(processed_records).withColumn("is_raw", F.lit(False))
        columns = EVENT_OBSERVATIONS.columns.names
        return (
            raw.select(columns)
            .union(clean.select(columns))
            .dropna(subset=list(EVENT_KEY))
        )

    def update(self, changes: DataFrame, batch: BatchContext) -> None:
        staged = batch.stage(changes)
        batch.save(self.sightings, staged)
        bounds = F.array(
            add_duration("logged_at", -LATENCY_SLA),
            add_duration("logged_at", LATENCY_SLA),
        )
        lookup_times = staged.select(F.explode(bounds).alias("logged_at"))
        start, end = (
            lookup_times.agg(agg_func("logged_at")).scalar()
            for agg_func in (F.min, F.max)
        )
        in_range = batch.earlier_versions(self.sightings, lookup_times).filter(
            F.col("logged_at").between(start, end)
        )
        existing = in_range.join(staged, list(EVENT_KEY), "left_semi").select(
            staged.columns
        )
        observations = staged.withColumn("is_new", F.lit(True)).union(
            existing.withColumn("is_new", F.lit(False))
        )
        batch.save(self.table, _changed_outcomes(batch.stage(observations)))


def _changed_outcomes(observations: DataFrame) -> DataFrame:
    """Return the status and latency of each raw record that is new or has a new nearest match."""
    # Sort by descending time, with clean before raw on ties, so each raw record follows its candidate matches.
    latest_first = Ordering(
        EVENT_KEY,
        [descending_time_key("logged_at"), "is_raw", "log_partition", "log_offset"],
    )
    clean = F.when(
        ~F.col("is_raw"),
        F.struct(descending_time_key("logged_at").alias("age"), "is_new"),
    )
    raw = latest_first.with_previous(
        latest_first.sliced(observations), clean, "next_clean"
    ).filter("is_raw")
    delay = descending_time_key("logged_at") - F.col("next_clean.age")
    is_delivered = delay <= to_micros(LATENCY_SLA)
    return raw.filter(
        F.col("is_new") | (is_delivered & F.col("next_clean.is_new"))
    ).select(
        *LOG_ORDER,
        F.when(is_delivered, "delivered").otherwise("overdue").alias("status"),
        F.when(is_delivered, delay).alias("delay_us"),
    )


def stream_clean_latency(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Match the raw and clean streams and return the status and latency of each valid raw record.

    A record is ``delivered`` if its event reached the processed log within 15 minutes, and ``overdue`` otherwise.
    """
    view = CleanLatency(spark, work_folder(spark, work_dir))
    return view.catch_up(
        open_table_log(data_dir, "input_log"), open_table_log(data_dir, "processed_log")
    ).drop("logged_at")

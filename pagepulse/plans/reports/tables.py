"""The three report tables. Each is partitioned by window and overwritten per partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from pagepulse.functions.times import (
    HOUR,
    format_hour_bound,
    parse_hour_bucket,
    period_start,
)
from pagepulse.operators.joins import union_by_name
from pagepulse.schemas import INT, LONG, STRING, record
from pagepulse.sources.folder_table import PartitionedTable
from pagepulse.sources.layouts import HourLayout

# ``run_id`` is the scheduled run that wrote the row, or null for an ad hoc run.
DOMAIN_HOUR_STATS = record(
    date_hour=STRING, domain=STRING, count_pages=LONG, run_id=LONG
)
BOT_DOMAIN_STATS = record(
    time_start=STRING, time_end=STRING, domain=STRING, count_bots=LONG
)
# Very long title lists are split across several rows per user.
TOP_USERS_STATS = record(
    time_start=STRING,
    time_end=STRING,
    place=INT,
    user_id=STRING,
    user_name=STRING,
    page_count=LONG,
    title_part=LONG,
    page_titles=ArrayType(STRING),
)


def merge_title_parts(parts: DataFrame) -> DataFrame:
    """Merge each top user's partial title lists into one sorted array."""
    titles = F.sort_array(F.flatten(F.collect_list("page_titles"))).alias("page_titles")
    return parts.groupBy(
        "time_start", "time_end", "place", "user_id", "user_name", "page_count"
    ).agg(titles)


class WindowTable:
    """A table partitioned by its first column, which identifies the report window."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, measure: str
    ):
        self.schema = schema
        self.measure = measure
        self.layout = HourLayout(schema.names[0])
        self.folders = PartitionedTable(spark, path, schema, self.layout)

    def replace(self, rows: DataFrame, windows: DataFrame | None = None) -> None:
        """Overwrite the partitions present in ``rows`` or ``windows``, leaving the others unchanged.

        Only partitions that receive a row are overwritten. Each of ``windows`` therefore gets a marker
        row with a null count, which clears stale rows from windows that are now empty.
        """
        rows = union_by_name(
            [rows] if windows is None else [rows, windows.select(self.layout.column)]
        )
        columns = [
            F.col(name) if name in rows.columns else F.lit(None)
            for name in self.schema.names
        ]
        typed_columns = [
            col.cast(field.dataType).alias(field.name)
            for col, field in zip(columns, self.schema)
        ]
        self.folders.replace(rows.select(typed_columns))

    def read(self, window: str | None = None) -> DataFrame:
        """Read one window, or all windows by default, excluding marker rows."""
        df = self.folders.read() if window is None else self.folders.find([window])
        return df.filter(F.col(self.measure).isNotNull())

    def latest_window(self) -> str | None:
        """Return the latest non-empty window, if any."""
        return self.read().agg(F.max(self.layout.column)).first()[0]


class ReportTables:
    """The report tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.domain_hours = WindowTable(
            spark, f"{root}/domain_hour_stats", DOMAIN_HOUR_STATS, "count_pages"
        )
        self.bots = WindowTable(
            spark, f"{root}/bot_domain_stats", BOT_DOMAIN_STATS, "count_bots"
        )
        self.top_users = WindowTable(
            spark, f"{root}/top_users_stats", TOP_USERS_STATS, "page_count"
        )

    def create(self) -> "ReportTables":
        """No-op: each table is created on its first write."""
        return self

    def read_domain_hours(self) -> DataFrame:
        """Read the hourly counts, adding each hour's bounds as ``time_start`` and ``time_end``."""
        hour = parse_hour_bucket("date_hour")
        start = format_hour_bound(period_start(hour, HOUR))
        end = format_hour_bound(period_start(hour + 1, HOUR))
        return self.domain_hours.read().withColumns(
            {"time_start": start, "time_end": end}
        )

    def read_top_users(self, window: str | None = None) -> DataFrame:
        """Return one row per window and rank, with all of the user's titles in one sorted array.

        If a list is too large for one row, read its parts from ``top_users`` instead.
        """
        return merge_title_parts(self.top_users.read(window))

    def read_all(self) -> DataFrame:
        """Union all three reports, with the report name in ``report`` and the count in ``pages``."""
        reports = {
            "domain_hour_stats": self.read_domain_hours().withColumnRenamed(
                "count_pages", "pages"
            ),
            "bot_domain_stats": self.bots.read().withColumnRenamed(
                "count_bots", "pages"
            ),
            "top_users_stats": self.read_top_users().withColumnRenamed(
                "page_count", "pages"
            ),
        }
        all_reports = union_by_name(
            df.withColumn("report", F.lit(name)) for name, df in reports.items()
        )
        return all_reports.select(
            "report",
            "time_start",
            "time_end",
            "domain",
            "user_id",
            "user_name",
            "pages",
            "page_titles",
        )

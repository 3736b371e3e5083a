"""Keyed tables for the three reports, stored alongside the serving tables in Parquet or Cassandra.

Keyed tables support only upserts, and the top users key includes the page count, so a later run can leave stale rows
from an earlier one. Every row is therefore versioned by run, and reads return only the latest run of each window.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagepulse.functions.columns import all_not_null
from pagepulse.operators.ranking import least_per_key
from pagepulse.plans.reports import tables
from pagepulse.schemas import LONG, TIMESTAMP, merge_schemas, record
from pagepulse.session import run_concurrently
from pagepulse.sources.keyed_table import KeyedTable, TableSpec
from pagepulse.sources.layouts import DateLayout
from pagepulse.sources.store import open_table
from pagepulse.sources.workspace import materialize

RUN_VERSION = record(started_at=TIMESTAMP, run_id=LONG)


def _build_report_spec(name: str, schema: StructType, *key_cols: str) -> TableSpec:
    report_schema = StructType(
        [field for field in schema if field.name != "title_part"]
    )
    return TableSpec(
        name,
        merge_schemas(report_schema, RUN_VERSION),
        key_cols,
        RUN_VERSION,
        descending=("page_count",),
        layout=DateLayout(key_cols[0]),
    )


DOMAIN_HOUR_STATS = _build_report_spec(
    "domain_hour_stats", tables.DOMAIN_HOUR_STATS, "date_hour", "domain"
)
BOT_DOMAIN_STATS = _build_report_spec(
    "bot_domain_stats", tables.BOT_DOMAIN_STATS, "time_start", "domain"
)
TOP_USERS_STATS = _build_report_spec(
    "top_users_stats",
    tables.TOP_USERS_STATS,
    "time_start",
    "time_end",
    "page_count",
    "user_id",
)
REPORT_TABLES = (DOMAIN_HOUR_STATS, BOT_DOMAIN_STATS, TOP_USERS_STATS)


class KeyedReportTable:
    """The ``WindowTable`` read/write interface, backed by a keyed table whose first key column identifies the window."""

    def __init__(
        self, spark: SparkSession, root: str, spec: TableSpec, keyspace: str | None
    ):
        self.spec = spec
        self.window = spec.key[0]
        self.table = open_table(spark, root, spec, keyspace)
        self.rejects = KeyedTable(
            spark,
            root,
            TableSpec(
                f"{spec.name}_rejects", spec.columns, (self.window,), RUN_VERSION
            ),
        )

    def replace(self, rows: DataFrame, windows: DataFrame | None = None) -> None:
        """Upsert ``rows`` to supersede earlier runs, routing rows with a null key column to the rejects table.

        If ``windows`` has run columns, they set each window's version. Otherwise rows are versioned by the current time.
        """
        if windows is not None and "started_at" in windows.columns:
            rows = rows.drop(*RUN_VERSION.names).join(windows, self.window)
        else:
            rows = rows.withColumns(
                {
                    "started_at": F.lit(datetime.now(UTC)),
                    "run_id": F.lit(None).cast(LONG),
                }
            )
        rows = materialize(rows)
        has_valid_key = all_not_null(self.spec.key)
        writes = [
            partial(self.table.upsert, rows.filter(has_valid_key)),
            partial(self.rejects.upsert, rows.filter(~has_valid_key)),
        ]
        run_concurrently(rows.sparkSession, writes)

    def read(self, window: str | None = None) -> DataFrame:
        """Read the latest run's rows for ``window``, or for every window if it is omitted."""
        stored = self.table.read() if window is None else self.table.lookup(window)
        run_rank = F.rank().over(
            Window.partitionBy(self.window).orderBy(*map(F.desc, RUN_VERSION.names))
        )
        return (
            stored.withColumn("lateness", run_rank)
            .filter("lateness = 1")
            .drop("lateness")
        )

    def latest_window(self) -> str | None:
        """Return the latest non-empty window."""
        return self.table.lookup_values().agg(F.max(self.window)).first()[0]


class KeyedTopUsersTable(KeyedReportTable):
    """The top users table. Each key stores one merged title list and only the user name that sorts first."""

    def replace(self, rows: DataFrame, windows: DataFrame | None = None) -> None:
        super().replace(
            least_per_key(tables.merge_title_parts(rows), self.spec.key, ["place"]),
            windows,
        )


class KeyedReportTables(tables.ReportTables):
    """The report tables in the store at ``root``. If ``keyspace`` is set, all but the rejects tables use Cassandra."""

    def __init__(self, spark: SparkSession, root: str, keyspace: str | None = None):
        self.domain_hours = KeyedReportTable(spark, root, DOMAIN_HOUR_STATS, keyspace)
        self.bots = KeyedReportTable(spark, root, BOT_DOMAIN_STATS, keyspace)
        self.top_users = KeyedTopUsersTable(spark, root, TOP_USERS_STATS, keyspace)

    def create(self) -> "KeyedReportTables":
        """Create the Parquet tables if they do not exist."""
        for report in (self.domain_hours, self.bots, self.top_users):
            report.table.create()
            report.rejects.create()
        return self

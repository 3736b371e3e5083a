"""The serving store: four denormalized tables of page creations, each keyed for one query pattern."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pagepulse.functions.columns import all_not_null, null_column_names
from pagepulse.schemas import (
    BUCKETED_PAGE,
    INT,
    LOG_ORDER,
    LOG_POSITION,
    LONG,
    PAGE,
    STRING,
    TIMESTAMP,
    record,
)
from pagepulse.session import run_concurrently
from pagepulse.sources.cassandra import CassandraTable
from pagepulse.sources.keyed_table import KeyedTable, TableSpec
from pagepulse.sources.layouts import HourLayout
from pagepulse.sources.workspace import cached

log = logging.getLogger(__name__)

Table = KeyedTable | CassandraTable

_serving_spec = partial(
    TableSpec, version=LOG_POSITION, descending=("created_at",), buckets=16
)

PAGES_BY_ID = _serving_spec("pages_by_id", PAGE, ("page_id",))
PAGES_BY_USER = _serving_spec(
    "pages_by_user", PAGE, ("user_id", "created_at", "page_id")
)
PAGES_BY_DOMAIN = _serving_spec(
    "pages_by_domain", PAGE, ("domain", "created_at", "page_id")
)
PAGES_BY_TIME = _serving_spec(
    "pages_by_time",
    BUCKETED_PAGE,
    ("date_hour", "user_id", "created_at", "page_id"),
    layout=HourLayout("date_hour"),
)
SERVING_TABLES = (PAGES_BY_ID, PAGES_BY_USER, PAGES_BY_DOMAIN, PAGES_BY_TIME)

REJECTS = TableSpec(
    "store_rejects",
    record(
        log_offset=LONG,
        log_partition=INT,
        table_name=STRING,
        null_columns=ArrayType(STRING),
        msg_value=STRING,
    ),
    key=("log_offset", "log_partition", "table_name"),
    version=record(logged_at=TIMESTAMP),
)


def find_rejected_events(
    events: DataFrame, specs: Sequence[TableSpec] = SERVING_TABLES
) -> DataFrame:
    """Return one row, with the raw payload, per cleaned event and table for which it has a null key column."""
    null_keys = [
        F.struct(
            F.lit(spec.name).alias("table_name"),
            null_column_names(spec.key).alias("null_columns"),
        )
        for spec in specs
    ]
    invalid_df = events.filter(_has_null_key(specs))
    return invalid_df.select(
        *LOG_ORDER, "msg_value", F.inline(F.array(*null_keys))
    ).filter(F.size("null_columns") > 0)


def _has_null_key(specs: Sequence[TableSpec]) -> Column:
    return ~all_not_null(sorted({name for spec in specs for name in spec.key}))


def select_store_columns(events: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Select the columns needed by the serving and rejects tables. Only invalid events keep their raw payload."""
    invalid_payload = F.when(_has_null_key(specs), F.col("msg_value")).alias(
        "msg_value"
    )
    return events.select(*BUCKETED_PAGE.names, *LOG_ORDER, invalid_payload)


def mask_version_columns(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Null out the log position columns that are not in ``order``, so they do not affect upsert precedence.

    Rows with no ordering columns, such as an imported snapshot, are superseded by any log record.
    """
    masked_fields = [field for field in LOG_POSITION if field.name not in order]
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in masked_fields}
    )


def open_table(
    spark: SparkSession, root: str, spec: TableSpec, keyspace: str | None = None
) -> Table:
    """Open a store table in Cassandra if ``keyspace`` is given, otherwise in Parquet under ``root``."""
    return (
        CassandraTable(spark, keyspace, spec)
        if keyspace
        else KeyedTable(spark, root, spec)
    )


def _upsert_tables(
    spark: SparkSession, rows_by_table: dict[Table, DataFrame], batch_name: str | None
) -> None:
    """Upsert a batch into the tables concurrently, skipping those that already have a receipt for it.

    Receipts are written only when another table fails, so they do not accumulate in a healthy stream.
    """
    written_tables = []

    def upsert(table: Table) -> None:
        if not (batch_name and table.has_receipt(batch_name)):
            table.upsert(rows_by_table[table])
            written_tables.append(table)

    try:
        run_concurrently(spark, [partial(upsert, table) for table in rows_by_table])
    except Exception:
        if batch_name:
            for table in written_tables:
                table.leave_receipt(batch_name)
        raise


@dataclass(frozen=True)
class ServingStore:
    """The serving tables by name, plus a dead-letter table for rejected events."""

    tables: dict[str, Table]
    rejects: KeyedTable

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        specs: Sequence[TableSpec] = SERVING_TABLES,
        keyspace: str | None = None,
    ) -> "ServingStore":
        """Open the store under ``root``. With a ``keyspace``, all tables except the rejects are in Cassandra."""
        tables = {spec.name: open_table(spark, root, spec, keyspace) for spec in specs}
        return cls(tables, KeyedTable(spark, root, REJECTS))

    def __getitem__(self, spec: TableSpec) -> Table:
        return self.tables[spec.name]

    def create(self, buckets: int | None = None) -> "ServingStore":
        """Create any missing Parquet tables."""
        for table in self.tables.values():
            table.create(buckets)
        self.rejects.create()
        return self

    def write(
        self,
        events: DataFrame,
        label: str,
        order: Sequence[str] = LOG_ORDER,
        name: str | None = None,
    ) -> None:
        """Upsert a batch of cleaned events into every table, routing invalid events to the rejects table.

        The batch is read and parsed once for all tables. The write is idempotent, even after a partial
        failure. If the batch has a unique ``name`` and some tables fail, a retry writes only to the
        failed tables.
        """
        specs = [table.spec for table in self.tables.values()]
        with cached(select_store_columns(events, specs)) as batch_df:
            valid_count_exprs = [
                F.count_if(all_not_null(spec.key)).alias(spec.name) for spec in specs
            ]
            counts = batch_df.agg(
                F.count("*").alias("records"), *valid_count_exprs
            ).first()
            rows_by_table = {}
            for spec in specs:
                log.info(
                    "%s: %s takes %d of %d rows",
                    label,
                    spec.name,
                    counts[spec.name],
                    counts.records,
                )
                if counts[spec.name]:
                    rows_by_table[self[spec]] = mask_version_columns(
                        batch_df.filter(all_not_null(spec.key)), order
                    )
            if any(counts[spec.name] < counts.records for spec in specs):
                rows_by_table[self.rejects] = find_rejected_events(batch_df, specs)
            # Include the count: if its checkpointed offsets are deleted, a batch reuses its name but may have new rows.
            _upsert_tables(
                batch_df.sparkSession,
                rows_by_table,
                name and f"{name}-{counts.records}",
            )

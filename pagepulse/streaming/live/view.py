"""Shared infrastructure for live views: tables, checkpoints and micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pagepulse.operators.ranking import greatest_per_key
from pagepulse.schemas import LONG, record
from pagepulse.sources.keyed_table import KeyedTable, TableSpec
from pagepulse.sources.layouts import PartitionLayout
from pagepulse.sources.logs import Log
from pagepulse.sources.workspace import DoubleBuffer
from pagepulse.streaming.runner import start_query


def build_view_spec(
    name: str,
    columns: StructType,
    key: tuple[str, ...],
    layout: PartitionLayout | None = None,
) -> TableSpec:
    """Build the spec of a last-write-wins table, versioned by batch ID."""
    return TableSpec(name, columns, key, version=record(batch_id=LONG), layout=layout)


@dataclass(frozen=True)
class BatchContext:
    """Read and write access to a view's tables for one micro-batch.

    Reads see only rows written by earlier batches. This makes replay after a failure idempotent:
    the batch computes and writes the same rows again, and nothing is double-counted.
    """

    number: int
    staging: DoubleBuffer

    def stage(self, changes: DataFrame) -> DataFrame:
        """Materialize this batch's changes so that multiple steps can read them.

        Caching is not enough: when a plan reads a micro-batch twice, Spark misses the cache and
        reruns the stream's stateful operator. The last two staged results remain readable.
        """
        return self.staging.hold(changes)

    def earlier_versions(self, table: KeyedTable, changes: DataFrame) -> DataFrame:
        """Read earlier batches' rows, including superseded ones, from the partitions affected by ``changes``.

        No other partition is listed or read, so the cost of a batch does not grow with the view's history.
        """
        lookup_rows = changes if self.number else changes.limit(0)
        return table.versions_beside(lookup_rows).filter(
            F.col("batch_id") < self.number
        )

    def known(
        self, table: KeyedTable, changes: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Return the current rows in the affected partitions that match ``changes`` on ``join_keys``."""
        matches = self.earlier_versions(table, changes).join(
            changes.select(*join_keys), list(join_keys), "left_semi"
        )
        return table.spec.winners(matches).select(table.spec.columns.names)

    def save(self, table: KeyedTable, rows: DataFrame) -> None:
        """Upsert rows, tagged with this batch's ID."""
        table.upsert(rows.withColumn("batch_id", F.lit(self.number).cast("long")))


class LiveView(ABC):
    """A keyed table under ``root`` and the streaming query that maintains it."""

    spec: ClassVar[TableSpec]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = KeyedTable(spark, root, self.spec)
        self.checkpoint = f"{root}/progress/{self.spec.name}"

    @property
    def tables(self) -> list[KeyedTable]:
        """The view's main table and any auxiliary tables."""
        return [self.table]

    @abstractmethod
    def changes(self, *records: DataFrame) -> DataFrame:
        """Build the streaming plan that turns the view's log records into per-batch changes."""

    @abstractmethod
    def update(self, changes: DataFrame, batch: BatchContext) -> None:
        """Apply one batch's changes to the tables. ``changes`` must be staged to be read more than once."""

    def create(self, buckets: int | None = None) -> "LiveView":
        """Create any missing tables, using ``buckets`` as the bucket count for hash-bucketed ones."""
        for table in self.tables:
            table.create(buckets)
        return self

    def start(self, *logs: Log, follow: bool = False) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        self.create()
        staging = DoubleBuffer(self.spark)

        def write_batch(changes: DataFrame, batch_id: int) -> None:
            self.update(changes, BatchContext(batch_id, staging))

        stream = self.changes(*[log.stream(self.spark) for log in logs])
        writer = stream.writeStream.outputMode("update").foreachBatch(write_batch)
        return start_query(self.spark, writer, self.checkpoint, follow)

    def catch_up(self, *logs: Log) -> DataFrame:
        """Process all currently available log records and return the view."""
        self.start(*logs).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Return the view's current rows."""
        return self.table.read()

    def compact(self) -> None:
        """Remove superseded row versions. The stream must be stopped.

        Versions superseded by the last batch are retained, since that batch may still be replayed.
        """
        for table in self.tables:
            versions = table.versions()
            last_batch_id = versions.agg(F.max("batch_id")).first()[0]
            flagged = versions.withColumn("is_last", F.col("batch_id") == last_batch_id)
            table.replace(
                greatest_per_key(flagged, [*table.spec.key, "is_last"], ["batch_id"])
            )

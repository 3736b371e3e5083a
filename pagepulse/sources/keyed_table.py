"""Parquet tables with a primary key, deduplicated by version on read."""

import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagepulse.functions.columns import all_not_null
from pagepulse.functions.times import format_hour_bucket
from pagepulse.operators.ranking import greatest_per_key, least_per_key
from pagepulse.schemas import merge_schemas
from pagepulse.sources.files import HadoopPath
from pagepulse.sources.layouts import HashLayout, PartitionLayout
from pagepulse.sources.workspace import is_scratch


@dataclass(frozen=True)
class TableSpec:
    """The definition of a keyed table.

    The first key column is the lookup key. Rows are hash-partitioned on it into ``buckets``, unless the table
    has a time-based ``layout``. Files are sorted by the key, with the ``descending`` columns reversed.
    ``version`` defines the columns that order writes to the same key, nulls first. The last write wins,
    unless ``first_wins`` is set.
    """

    name: str
    columns: StructType
    key: tuple[str, ...]
    version: StructType
    descending: tuple[str, ...] = ()
    layout: PartitionLayout | None = None
    buckets: int = 1
    first_wins: bool = False

    @property
    def stored_schema(self) -> StructType:
        return merge_schemas(self.columns, self.version)

    @property
    def value_names(self) -> list[str]:
        return [name for name in self.columns.names if name not in self.key]

    def stored_order(self) -> list[Column]:
        return [
            F.desc(name) if name in self.descending else F.asc(name)
            for name in self.key
        ]

    def winners(self, rows: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the entire row with the winning version, including its nulls."""
        deduplicate = least_per_key if self.first_wins else greatest_per_key
        return deduplicate(rows, self.key, self.version.names)


class KeyedTable:
    """A merge-on-read table: upserts append rows and reads deduplicate them.

    Write cost depends on the batch size, not the table size. Rows are versioned, so batches can be
    replayed or arrive out of order, even after compaction, without changing the result.
    Concurrent writers are not supported.

    Files are never overwritten. A rewrite appends its rows before retiring the files they replace, so a failure
    at any point loses no data. Retired files are recorded in manifests under ``_retired`` and are no longer read.
    Deleting them, and then their manifest, is left to the table's owner, who knows when they have no readers left.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self._bucket_count = HadoopPath(spark, f"{self.path}/_buckets")
        self._retired = f"{self.path}/_retired"
        self._receipts = f"{self.path}/_receipts"

    def create(self, buckets: int | None = None) -> "KeyedTable":
        """Create the table if it does not exist. The bucket count is stored with it and never changes."""
        if self.spec.layout:
            HadoopPath(self.spark, self.path).make_folder()
        elif not self._bucket_count.exists():
            self._bucket_count.create_text(str(buckets or self.spec.buckets))
        return self

    @cached_property
    def layout(self) -> PartitionLayout:
        if not HadoopPath(self.spark, self.path).exists():
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return self.spec.layout or HashLayout(
            self.spec.key[0], int(self._bucket_count.read_text())
        )

    def upsert(self, rows: DataFrame) -> None:
        """Upsert rows, which must have the table's data and version columns and no null key columns."""
        self.layout.append(
            rows.select(self.spec.stored_schema.names),
            self.path,
            self.spec.stored_order(),
        )

    def leave_receipt(self, batch_name: str) -> None:
        """Write a receipt: a marker that the table's current files contain all of its rows from this batch."""
        self._receipt(batch_name).create_text("")

    def has_receipt(self, batch_name: str) -> bool:
        """Return whether the batch has a receipt and the table's files have not changed since.

        A later change, such as a rebuild, may have dropped the batch's rows.
        """
        return (
            HadoopPath(self.spark, f"{self._receipts}/{batch_name}").exists()
            and self._receipt(batch_name).exists()
        )

    def replace(self, rows: DataFrame) -> None:
        """Like ``upsert``, but replace the entire contents of the table."""
        self._rewrite(self.files(), rows)

    def remove(
        self, keys: DataFrame | Column, snapshot_df: DataFrame | None = None
    ) -> None:
        """Delete all versions of the given keys, rewriting only the files that contain them.

        ``keys`` is a DataFrame or a predicate on key columns. A predicate avoids a join and is pushed down.
        If ``snapshot_df`` is an earlier result of ``versions``, rows written since then are preserved.
        """
        if snapshot_df is None:
            snapshot_df = (
                self.versions()
                if isinstance(keys, Column)
                else self.versions_beside(keys)
            )
        matched_df, _ = self._split(
            snapshot_df.select(
                *self.spec.key, self.layout.file_of_row().alias("_file")
            ),
            keys,
        )
        files = matched_df.agg(F.collect_set("_file")).first()[0]
        _, remaining_df = self._split(
            snapshot_df.filter(self.layout.lies_in(files)), keys
        )
        self._rewrite(files, remaining_df)

    def versions(self) -> DataFrame:
        """Return all stored rows, including superseded ones, with their version and partition columns."""
        return self._unretired(
            lambda: self.layout.read(self.spark, self.path, self.spec.stored_schema)
        )

    def versions_beside(self, rows: DataFrame) -> DataFrame:
        """Like ``versions``, but read only the partitions that ``rows`` map to."""
        return self._unretired(
            lambda: self.layout.beside(rows, self.path, self.spec.stored_schema)
        )

    def read(self) -> DataFrame:
        """Return the current row for each key. Filters on key columns are pushed down to the scan."""
        return self._current(self.versions())

    def lookup(self, *values: str | None) -> DataFrame:
        """Return the current rows whose first key column is in ``values``, reading only their partitions."""
        matched_df = self._unretired(
            lambda: self.layout.find(
                self.spark, self.path, self.spec.stored_schema, values
            )
        )
        return self._current(matched_df)

    def lookup_all(self, keys_df: DataFrame) -> DataFrame:
        """Like ``lookup``, for any number of values. ``keys_df`` must contain the first key column."""
        return self._current(
            self.versions_beside(keys_df).join(keys_df, self.spec.key[0], "left_semi")
        )

    def lookup_hours(self, start: datetime, end: datetime) -> DataFrame:
        """Return the current rows in an inclusive hour range, listing only its days and reading only its hours."""
        start_hour = format_hour_bucket(start)
        end_hour = format_hour_bucket(end)
        entries = HadoopPath(self.spark, self.path).names()
        days = [
            name
            for name in entries
            if f"day={start.date()}" <= name <= f"day={end.date()}"
        ]
        df = self._unretired(
            lambda: self.layout.read_folders(
                self.spark, self.path, self.spec.stored_schema, days
            )
        )
        return self._current(
            df.filter(F.concat_ws("-", "day", "hour").between(start_hour, end_hour))
        )

    def lookup_values(self) -> DataFrame:
        """Return the distinct values of the first key column.

        Upserts never change a key, so versions do not need to be resolved.
        """
        return self.versions().select(self.spec.key[0]).distinct()

    def compact(self, **partition_values: str | int) -> None:
        """Rewrite the table into a few large files, dropping superseded rows.

        Partition values such as ``day="2024-12-01"`` or ``bucket=3`` limit compaction to those
        partitions. The table's writer must be paused while this runs.
        """
        unknown_columns = set(partition_values) - set(self.layout.folder_schema.names)
        if unknown_columns:
            raise ValueError(
                f"{self.spec.name} is not partitioned by {', '.join(sorted(unknown_columns))}."
            )
        path_segments = {f"{name}={value}" for name, value in partition_values.items()}
        files = [file for file in self.files() if path_segments <= set(file.split("/"))]
        self._rewrite(
            files, self.spec.winners(self.versions().filter(self.layout.lies_in(files)))
        )

    def files(self) -> list[str]:
        """List the active data files, relative to the table directory."""
        return sorted(self.layout.files_of(self.versions()) - set(self.retired_files()))

    def retired_files(self) -> list[str]:
        """List the files that are no longer read and may be deleted, relative to the table directory."""
        manifests = [
            f"{self._retired}/{name}"
            for name in HadoopPath(self.spark, self._retired).names()
        ]
        return [
            file
            for path in manifests
            for file in HadoopPath(self.spark, path).read_text().splitlines()
        ]

    def _unretired(self, read_files: Callable[[], DataFrame]) -> DataFrame:
        """Exclude retired files from a read. Spark prunes them from its file listing without opening them.

        Manifests are read before data files are listed. Otherwise a rewrite in between would hide both the old
        and new files.
        """
        retired = self.retired_files()
        return (
            read_files().filter(~self.layout.lies_in(retired))
            if retired
            else read_files()
        )

    def _current(self, versions_df: DataFrame) -> DataFrame:
        return self.spec.winners(versions_df).select(self.spec.columns.names)

    def _receipt(self, batch_name: str) -> HadoopPath:
        file_list_hash = hashlib.sha256("\n".join(self.files()).encode()).hexdigest()
        return HadoopPath(self.spark, f"{self._receipts}/{batch_name}/{file_list_hash}")

    def _split(
        self, rows: DataFrame, keys: DataFrame | Column
    ) -> tuple[DataFrame, DataFrame]:
        """Split rows into those that match ``keys`` and those that do not. A key containing a null never matches."""
        key_columns = list(self.spec.key)
        if isinstance(keys, Column):
            is_match = all_not_null(key_columns) & keys
            return rows.filter(is_match), rows.filter(~is_match | keys.isNull())
        return rows.join(keys, key_columns, "left_semi"), rows.join(
            keys, key_columns, "left_anti"
        )

    def _rewrite(self, files: list[str], rows: DataFrame) -> None:
        self.upsert(rows)
        self._retire(files)

    def _retire(self, files: list[str]) -> None:
        """Mark files as retired. Files in this application's scratch space have no other readers and are deleted."""
        if is_scratch(self.path):
            for file in files:
                HadoopPath(self.spark, f"{self.path}/{file}").remove_file()
        elif files:
            HadoopPath(self.spark, f"{self._retired}/{uuid.uuid4().hex}").create_text(
                "\n".join(files) + "\n"
            )

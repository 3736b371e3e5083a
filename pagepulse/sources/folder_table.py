"""Parquet tables that are updated by overwriting whole partitions."""

from collections.abc import Callable, Sequence
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pagepulse.sources.files import HadoopPath
from pagepulse.sources.layouts import PartitionLayout

# The last line of a manifest. A manifest without it was truncated by a failed write.
_END_MARKER = "end"


class PartitionedTable:
    """A table in which each partition contains the rows of the latest write to that partition.

    A write appends its data files and then commits them in a numbered manifest under ``_writes``. Readers only see
    committed files, so writes are atomic and a failed write has no effect. Concurrent writers are not supported.

    Files are never deleted. Cleanup is left to the table's owner, who knows when a stale file has no readers left.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: PartitionLayout,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.layout = layout

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, leaving other partitions unchanged."""
        HadoopPath(self.spark, self.path).make_folder()
        existing_files = self.layout.files_of(self._stored())
        self.layout.append(rows, self.path)
        added_files = sorted(self.layout.files_of(self._stored()) - existing_files)
        self._list(max(self._writes(), default=0) + 1).create_text(
            "\n".join([*added_files, _END_MARKER])
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows that is unaffected by later writes."""
        return self._current(self._stored)

    def find(self, values: Sequence[str | None]) -> DataFrame:
        """Return the current rows for a few values of the layout column, reading only their partitions."""
        return self._current(
            lambda: self.layout.find(self.spark, self.path, self.schema, values)
        )

    def is_written(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return any(
            self._files_added(write_id) is not None for write_id in self._writes()
        )

    def stale_files(self) -> list[str]:
        """List files from overwritten partitions and failed writes. They are safe to delete while no write runs."""
        return self._stale(self._writes(), self._stored())

    def _stored(self) -> DataFrame:
        return self.layout.read(self.spark, self.path, self.schema)

    def _current(self, read_files: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, excluding stale files.

        Manifests are listed before data files. Otherwise a write in between would hide both the old and new files.
        """
        write_ids = self._writes()
        stored_df = read_files()
        return stored_df.filter(
            ~self.layout.lies_in(self._stale(write_ids, stored_df))
        ).select(self.schema.names)

    def _stale(self, write_ids: list[int], stored_df: DataFrame) -> list[str]:
        """Find stale files by scanning manifests newest first, stopping once every partition is resolved."""
        stale_files = self.layout.files_of(stored_df)
        pending_partitions = set(map(dirname, stale_files))
        for write_id in sorted(write_ids, reverse=True):
            if not pending_partitions:
                break
            active_files = {
                file
                for file in self._files_added(write_id) or ()
                if dirname(file) in pending_partitions
            }
            stale_files -= active_files
            pending_partitions -= set(map(dirname, active_files))
        return sorted(stale_files)

    def _writes(self) -> list[int]:
        return [
            int(name) for name in HadoopPath(self.spark, f"{self.path}/_writes").names()
        ]

    def _files_added(self, write_id: int) -> list[str] | None:
        *files, last_line = self._list(write_id).read_text().split("\n")
        return files if last_line == _END_MARKER else None

    def _list(self, write_id: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/_writes/{write_id:09}")


def overwrite_partitions(
    rows: DataFrame, path: str, layout: PartitionLayout
) -> DataFrame:
    """Overwrite the partitions present in ``rows`` and return the updated table."""
    table = PartitionedTable(rows.sparkSession, path, rows.schema, layout)
    table.replace(rows)
    return table.read()

"""Scratch space on the cluster's shared storage, so intermediate data survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession

from pagepulse.session import is_single_machine, preferred_settings
from pagepulse.sources.files import HadoopPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_folders: list[str] = []


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pagepulse-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch directory under the shared one. It is deleted on application exit."""
    scratch_dir = f"{shared_folder(spark)}/pagepulse-{uuid.uuid4().hex}"
    HadoopPath(spark, scratch_dir).make_temporary_folder()
    _scratch_folders.append(f"{scratch_dir}/")
    return scratch_dir


def is_scratch(path: str) -> bool:
    """Return whether a path is in this application's scratch space, the only place files are ever deleted."""
    return path.startswith(tuple(_scratch_folders)) and ".." not in path.split("/")


def work_folder(spark: SparkSession, work_dir: str | None) -> str:
    """Return the directory for a job's tables: the persistent ``work_dir`` if given, otherwise scratch space."""
    return work_dir or scratch_folder(spark)


class StagingTable:
    """A table in its own scratch directory that stages one DataFrame at a time."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = f"{scratch_folder(spark)}/rows"

    def hold(self, rows: DataFrame) -> DataFrame:
        """Overwrite the staging table with ``rows`` and read them back."""
        with preferred_settings(rows.sparkSession):
            rows.write.mode("overwrite").parquet(self._path)
        return self._spark.read.schema(rows.schema).parquet(self._path)


class DoubleBuffer:
    """Two alternating staging tables, so each loop iteration can read the previous iteration's output."""

    def __init__(self, spark: SparkSession):
        self._tables = cycle([StagingTable(spark), StagingTable(spark)])

    def hold(self, rows: DataFrame) -> DataFrame:
        """Overwrite the data staged two iterations ago with ``rows`` and read them back."""
        return next(self._tables).hold(rows)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to scratch space and read them back.

    This truncates the lineage, lets several plans share one computation, and gives Spark accurate
    size statistics for choosing a join strategy.
    """
    return StagingTable(rows.sparkSession).hold(rows)


def load_or_compute(
    spark: SparkSession, output_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a completed result from ``output_dir``, computing and writing it first if there is none.

    Each attempt writes to its own subdirectory, so partial output from a failed one is neither read nor deleted.
    """
    attempt_dirs = [
        f"{output_dir}/{name}" for name in sorted(HadoopPath(spark, output_dir).names())
    ]
    result_dir = next(
        (
            path
            for path in attempt_dirs
            if HadoopPath(spark, f"{path}/_FINISHED").exists()
        ),
        None,
    )
    if result_dir is None:
        result_dir = f"{output_dir}/attempt-{uuid.uuid4().hex}"
        with preferred_settings(spark):
            compute().write.parquet(result_dir)
        # Write a custom marker because deployments can disable Spark's _SUCCESS file.
        HadoopPath(spark, f"{result_dir}/_FINISHED").create_text("")
    return spark.read.parquet(result_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows for the duration of a ``with`` block. Partitions lost with an executor are recomputed."""
    with preferred_settings(rows.sparkSession):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

"""Preferred Spark settings for the jobs. Values set by the deployment always take precedence."""

import sys
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike INT96, this type has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The live views accept arbitrarily late events, so their state must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_settings_lock = threading.Lock()
# Number of active ``preferred_settings`` contexts using each applied setting.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def _get_preferred_settings(spark: SparkSession, many_folders: bool) -> dict[str, str]:
    settings = dict(PREFERRED_SETTINGS)
    if is_single_machine(spark):
        # Streaming queries keep a state store per shuffle partition, and the default of 200 overloads one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        if many_folders:
            # Creating partition directories dominates small writes, so avoid coalescing them into a single task.
            settings["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "8k"
    return settings


def get_spark_session(app_name: str = "pagepulse") -> SparkSession:
    """Get or create the Spark session. Master, memory and parallelism come from ``spark-submit``."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    if spark.conf.get("spark.sql.session.timeZone", None) is None:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def preferred_settings(
    spark: SparkSession, many_folders: bool = False
) -> Iterator[None]:
    """Temporarily apply the preferred settings, restoring the session configuration on exit.

    Contexts may nest or overlap across threads. A setting is unset when the last context using it exits.
    """
    settings = _get_preferred_settings(spark, many_folders)
    with _settings_lock:
        managed_keys = [
            key
            for key in settings
            if _setting_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            _setting_ref_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _settings_lock:
            for key in managed_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> None:
    """Run independent Spark actions concurrently, wait for all of them, then raise the first failure, if any.

    The threads inherit the caller's job group, so stopping a stream also cancels its writes.
    """

    def run_with_active_session(action: Callable[[], object]) -> None:
        # Spark resolves registered data sources through the calling thread's active session.
        spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(
            spark._jsparkSession
        )
        action()

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(run_with_active_session), action
            )
            for action in actions
        ]
    for future in futures:
        future.result()


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

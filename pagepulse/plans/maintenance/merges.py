"""Merge a backlog of clean events into an existing table and report the changes."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.columns import all_not_null
from pagepulse.operators.joins import union_by_name
from pagepulse.schemas import LOG_ORDER, STRING, merge_schemas, record
from pagepulse.session import run_concurrently
from pagepulse.sources.datasets import read_table
from pagepulse.sources.events import parse_clean_events
from pagepulse.sources.keyed_table import KeyedTable, TableSpec
from pagepulse.sources.store import (
    PAGES_BY_ID,
    PAGES_BY_TIME,
    REJECTS,
    select_store_columns,
    find_rejected_events,
)
from pagepulse.sources.workspace import cached, materialize, work_folder


def merge_events(snapshot: DataFrame, events: DataFrame, spec: TableSpec) -> DataFrame:
    """Upsert events into a snapshot and return one row per key with its merge ``outcome``.

    A key's last event replaces the entire row, regardless of their timestamps. Rows with no matching
    event have no log position, so any later write replaces them too. For time-partitioned tables,
    buckets with no events bypass the join.
    """
    valid_events = events.filter(all_not_null(spec.key))
    if not spec.layout:
        return _join_snapshot_events(snapshot, valid_events, spec)
    bucket_col = spec.layout.column
    affected_buckets = materialize(valid_events.select(bucket_col).distinct())
    unaffected_rows = snapshot.join(affected_buckets, bucket_col, "left_anti").select(
        *spec.columns.names, F.lit("kept").alias("outcome")
    )
    return union_by_name(
        [
            _join_snapshot_events(
                snapshot.join(affected_buckets, bucket_col, "left_semi"),
                valid_events,
                spec,
            ),
            unaffected_rows,
        ]
    )


def _join_snapshot_events(
    snapshot: DataFrame, events: DataFrame, spec: TableSpec
) -> DataFrame:
    values = F.struct(*spec.value_names)
    existing_rows = snapshot.select(*spec.key, values.alias("stored"))
    latest_events = spec.winners(events).select(
        *spec.key, *LOG_ORDER, values.alias("logged")
    )
    outcome = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("logged").isNull(), "kept")
        .when(F.equal_null("stored", "logged"), "unchanged")
        .otherwise("updated")
    )
    joined = existing_rows.join(latest_events, list(spec.key), "full")
    merged = joined.withColumns(
        {"current": F.coalesce("logged", "stored"), "outcome": outcome}
    )
    return merged.select(*spec.key, "current.*", "outcome", *LOG_ORDER)


def merge_backlog(
    snapshot: DataFrame, backlog: DataFrame, spec: TableSpec, root: str
) -> DataFrame:
    """Merge a backlog into a snapshot, write the result as table ``spec`` under ``root`` and read it back.

    The snapshot is not modified, and records with a null key column go to the store's rejects table. The
    output files contain one row per key, with an extra ``outcome`` column that the table's other readers
    ignore. The operation is idempotent.
    """
    spark = snapshot.sparkSession
    output_spec = replace(
        spec, columns=merge_schemas(spec.columns, record(outcome=STRING))
    )
    table = KeyedTable(spark, root, output_spec).create()
    rejects = KeyedTable(spark, root, REJECTS).create()
    with cached(select_store_columns(parse_clean_events(backlog), [spec])) as events:
        writes = [
            partial(table.replace, merge_events(snapshot, events, spec)),
            partial(rejects.upsert, find_rejected_events(events, [spec])),
        ]
        run_concurrently(spark, writes)
    return table.versions().select(output_spec.columns.names)


def reconcile_bucket_counts(outcomes: DataFrame) -> DataFrame:
    """Count rows per hour bucket before and after a merge, with inserted, updated and unchanged totals."""
    outcome = F.col("outcome")
    return outcomes.groupBy("date_hour").agg(
        F.count_if(outcome != "inserted").alias("rows_before"),
        *[
            F.count_if(outcome == name).alias(name)
            for name in ("inserted", "updated", "unchanged")
        ],
        F.count("*").alias("rows_after"),
    )


def _merge_table(
    spark: SparkSession, data_dir: str, work_dir: str | None, spec: TableSpec
) -> DataFrame:
    snapshot = read_table(spark, data_dir, spec.name)
    backlog = read_table(spark, data_dir, "processed_log")
    return merge_backlog(
        snapshot, backlog, spec, f"{work_folder(spark, work_dir)}/store"
    )


def merge_pages_by_id(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the processed log into the by-id table and return every page with its outcome.

    This backfills the table after a writer outage. A page is ``inserted``, ``updated`` or ``unchanged`` if it
    has a log record, and ``kept`` otherwise.
    """
    return _merge_table(spark, data_dir, work_dir, PAGES_BY_ID)


def merge_pages_by_time(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the processed log into the hour-bucketed table and reconcile row counts per bucket.

    Replayed records are counted as ``unchanged``, and late-arriving records as ``inserted`` in old buckets.
    """
    return reconcile_bucket_counts(
        _merge_table(spark, data_dir, work_dir, PAGES_BY_TIME)
    )

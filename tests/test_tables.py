"""Tests for keyed tables, the serving store, scratch space and session settings."""

import logging
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pagepulse.session import preferred_settings
from pagepulse.sources.events import parse_clean_events
from pagepulse.sources.keyed_table import KeyedTable
from pagepulse.sources.store import PAGES_BY_ID, PAGES_BY_TIME, ServingStore
from pagepulse.sources.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_folder,
    shared_folder,
)
from tests.support.rows import (
    utc_time,
    clean_event,
    make_df,
    log_record,
    page,
    collect_tuples,
)


def upsert(table: KeyedTable, offset: int, *pages: dict) -> None:
    log_position = {
        "logged_at": utc_time("12:00"),
        "log_partition": 0,
        "log_offset": offset,
    }
    table.upsert(
        make_df(
            table.spark, [row | log_position for row in pages], table.spec.stored_schema
        )
    )


def test_latest_version_replaces_entire_row_regardless_of_write_order(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAGES_BY_ID).create()
    upsert(table, 2, page(1, page_title=None, domain="new"))
    upsert(table, 1, page(1, domain="old"), page("01", domain="other"))
    assert collect_tuples(table.read(), "page_id", "domain", "page_title") == [
        ("01", "other", "Title_01"),
        ("1", "new", None),
    ]


def test_compaction_drops_superseded_versions_and_replay_does_not_restore_them(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), PAGES_BY_ID).create(buckets=2)
    for offset in range(3):
        upsert(
            table,
            offset,
            *[page(page_id, page_title=f"Version {offset}") for page_id in range(10)],
        )
    rows_before = collect_tuples(table.read())
    table.compact()
    assert (table.versions().count(), len(table.files())) == (10, 2)
    upsert(table, 0, page(1, page_title="Version 0"))
    assert collect_tuples(table.read()) == rows_before


def test_compaction_soft_deletes_caller_owned_files_for_later_cleanup(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAGES_BY_ID).create(buckets=2)
    upsert(table, 0, *map(page, range(10)))
    original_files = set(tmp_path.rglob("*.parquet"))
    rows_before = collect_tuples(table.read())
    table.compact()
    assert {Path(table.path, file) for file in table.retired_files()} == original_files
    pre_deletion_df = table.read()
    for file in original_files:
        file.unlink()
    assert (
        collect_tuples(pre_deletion_df) == collect_tuples(table.read()) == rows_before
    )


def test_compaction_in_scratch_space_deletes_old_files_immediately(spark):
    table = KeyedTable(spark, scratch_folder(spark), PAGES_BY_ID).create(buckets=1)
    for offset in range(3):
        upsert(table, offset, page(1))
    table.compact()
    assert len(list(Path(table.path).rglob("*.parquet"))) == 1
    assert collect_tuples(table.versions(), "log_offset") == [(2,)]


@pytest.mark.parametrize("step", ["upsert", "_retire"])
def test_failed_compaction_leaves_rows_unchanged(spark, tmp_path, monkeypatch, step):
    def raise_connection_error(*_):
        raise ConnectionError("application lost")

    table = KeyedTable(spark, str(tmp_path), PAGES_BY_ID).create(buckets=2)
    for offset in range(2):
        upsert(
            table,
            offset,
            *[page(page_id, page_title=f"Version {offset}") for page_id in range(6)],
        )
    rows_before = collect_tuples(table.read())
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(KeyedTable, step, raise_connection_error)
        table.compact()
    assert collect_tuples(table.read()) == rows_before
    table.compact()
    assert (collect_tuples(table.read()), table.versions().count()) == (rows_before, 6)


def test_remove_by_key_deletes_all_versions_and_preserves_unaffected_files(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), PAGES_BY_ID).create(buckets=1)
    upsert(table, 0, page(3))
    unaffected_files = table.files()
    upsert(table, 1, page(1), page(2))
    upsert(table, 2, page(1))
    table.remove(make_df(spark, [("1",), ("9",)], "page_id string"))
    assert collect_tuples(table.versions(), "page_id", "log_offset") == [
        ("2", 1),
        ("3", 0),
    ]
    assert table.lookup("1").isEmpty() and set(unaffected_files) < set(table.files())


def test_remove_keeps_keys_where_predicate_is_false_or_null(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAGES_BY_ID).create(buckets=1)
    upsert(table, 0, page(3))
    unaffected_files = table.files()
    upsert(table, 1, page(1), page(2), page("no number"))
    upsert(table, 2, page(1))
    table.remove(F.col("page_id").try_cast("int") < 2)
    assert collect_tuples(table.versions(), "page_id") == [
        ("2",),
        ("3",),
        ("no number",),
    ]
    assert set(unaffected_files) < set(table.files())


def test_partition_pruning_on_empty_table_does_not_evaluate_input(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAGES_BY_ID).create()
    failing_df = spark.range(1).select(
        F.raise_error("the rows were read").cast("string").alias("page_id")
    )
    result_df = table.versions_beside(failing_df)
    assert result_df.isEmpty() and result_df.columns == table.versions().columns


def test_compaction_can_target_specific_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAGES_BY_TIME).create()
    for offset in range(2):
        upsert(table, offset, page(1, "2024-12-01 10:00"), page(2, "2024-12-02 10:00"))
    table.compact(day="2024-12-01")
    assert collect_tuples(table.versions(), "page_id", "log_offset") == [
        ("1", 1),
        ("2", 0),
        ("2", 1),
    ]
    with pytest.raises(ValueError, match="not partitioned by bucket"):
        table.compact(bucket=1)


def test_lookup_reads_single_bucket_using_persisted_bucket_count(spark, tmp_path):
    upsert(
        KeyedTable(spark, str(tmp_path), PAGES_BY_ID).create(buckets=3),
        0,
        *map(page, range(30)),
    )
    result_df = (
        KeyedTable(spark, str(tmp_path), PAGES_BY_ID).create(buckets=99).lookup("17")
    )
    assert len(result_df.inputFiles()) == 1
    assert collect_tuples(result_df, "page_id") == [("17",)]


def test_rows_are_written_in_table_sort_order(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAGES_BY_TIME).create()
    upsert(
        table,
        0,
        page(1, "12:10", "86"),
        page(2, "12:20", "4711"),
        page(3, "12:30", "86"),
        page(10, "12:30", "86"),
    )
    [file] = tmp_path.rglob("*.parquet")
    assert pq.ParquetFile(file).read()["page_id"].to_pylist() == ["2", "10", "3", "1"]


def test_arbitrary_hour_bucket_strings_round_trip(spark, tmp_path):
    buckets = ["", "2024-12-01-14", "2024-12-01-14 ", "../up", "a=b/c", "x" * 400]
    table = KeyedTable(spark, str(tmp_path), PAGES_BY_TIME).create()
    upsert(table, 0, *[page(1, date_hour=bucket) for bucket in buckets])
    assert collect_tuples(table.read(), "date_hour") == sorted(
        (bucket,) for bucket in buckets
    )
    assert collect_tuples(table.lookup("", "2024-12-01-14"), "date_hour") == [
        ("",),
        ("2024-12-01-14",),
    ]


@pytest.mark.parametrize(
    "spec", [PAGES_BY_ID, PAGES_BY_TIME], ids=lambda spec: spec.name
)
def test_lookup_distinguishes_missing_table_from_empty_table(spark, tmp_path, spec):
    table = KeyedTable(spark, str(tmp_path), spec)
    with pytest.raises(FileNotFoundError):
        table.lookup("1")
    assert table.create().lookup("1", None).isEmpty()


def test_each_table_rejects_only_rows_with_nulls_in_its_key_columns(
    spark, tmp_path, caplog
):
    payloads = [
        clean_event(1),
        clean_event(2, domain=None),
        clean_event(3, created_at="unknown"),
    ]
    events_df = parse_clean_events(
        make_df(
            spark,
            [log_record(*entry) for entry in enumerate(payloads)],
            "processed_log",
        )
    )
    store = ServingStore.open(spark, str(tmp_path)).create()
    with caplog.at_level(logging.INFO, "pagepulse"):
        store.write(events_df, "batch 0")
    assert "batch 0: pages_by_domain takes 1 of 3 rows" in caplog.text
    assert [table.read().count() for table in store.tables.values()] == [3, 2, 1, 2]
    assert collect_tuples(
        store.rejects.read(), "log_offset", "table_name", "null_columns"
    ) == [
        (1, "pages_by_domain", ["domain"]),
        (2, "pages_by_domain", ["created_at"]),
        (2, "pages_by_time", ["created_at"]),
        (2, "pages_by_user", ["created_at"]),
    ]
    assert all(
        payload.startswith('{"page_id"')
        for (payload,) in collect_tuples(store.rejects.read(), "msg_value")
    )


def test_materialize_writes_to_shared_folder(spark):
    shared_uri = Path(spark.conf.get(SHARED_FOLDER_SETTING)).as_uri()
    assert all(
        file.startswith(shared_uri) for file in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_setting_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_preferred_settings_preserve_existing_config_and_revert_on_exit(spark):
    original_conf = spark.conf.getAll
    with preferred_settings(spark):
        with preferred_settings(spark):
            assert spark.conf.getAll.items() > original_conf.items()
        assert (
            spark.conf.get("spark.sql.parquet.outputTimestampType")
            == "TIMESTAMP_MICROS"
        )
    assert spark.conf.getAll == original_conf

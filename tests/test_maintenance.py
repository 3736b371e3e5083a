"""Test table contents after merge, rebuild, repair, archive, recovery and backfill jobs."""

import pytest
from pyspark.sql import functions as F

from pagepulse.plans.maintenance.archive import archive_old_pages, archive_rows
from pagepulse.plans.maintenance.merges import merge_backlog, merge_events
from pagepulse.plans.maintenance.rebuild import (
    rebuild_table,
    get_rejects_spec,
    repair_by_id,
)
from pagepulse.plans.maintenance.recovery import republish, republish_lost_events
from pagepulse.plans.maintenance.refiling import rebuild_pages_by_time
from pagepulse.plans.quality.cleaner_checks import reconcile_logs
from pagepulse.plans.reports.backfill import (
    backfill_bots,
    backfill_domain_hours,
    backfill_top_users,
)
from pagepulse.plans.reports.hourly import ReportWindow, write_reports
from pagepulse.plans.reports.tables import ReportTables
from pagepulse.sources.datasets import read_table
from pagepulse.sources.events import parse_clean_events
from pagepulse.sources.keyed_table import KeyedTable
from pagepulse.sources.logs import FileLog
from pagepulse.sources.store import (
    PAGES_BY_DOMAIN,
    PAGES_BY_ID,
    PAGES_BY_TIME,
    ServingStore,
    mask_version_columns,
)
from pagepulse.streaming.cleaner import start_cleaner
from tests.support.rows import (
    append,
    utc_time,
    clean_event,
    make_df,
    log_record,
    page,
    get_physical_plan,
    raw_event,
    collect_tuples,
    write_data_folder,
)


def make_log_df(spark, *values, first_offset=0):
    return make_df(
        spark,
        [log_record(*entry) for entry in enumerate(values, first_offset)],
        "processed_log",
    )


def test_merge_backlog_is_idempotent(spark, tmp_path):
    snapshot_df = make_df(spark, [page(1), page(2, "2030-01-01")], "pages_by_id")
    backlog_df = make_log_df(spark, clean_event(2, domain=None), clean_event(3))
    first_run_df = merge_backlog(
        snapshot_df, backlog_df, PAGES_BY_ID, f"{tmp_path}/once"
    )
    second_run_df = merge_backlog(
        first_run_df, backlog_df, PAGES_BY_ID, f"{tmp_path}/twice"
    )
    assert collect_tuples(first_run_df, "page_id", "outcome") == [
        ("1", "kept"),
        ("2", "updated"),
        ("3", "inserted"),
    ]
    assert collect_tuples(second_run_df, "page_id", "outcome") == [
        ("1", "kept"),
        ("2", "unchanged"),
        ("3", "unchanged"),
    ]
    assert collect_tuples(second_run_df.drop("outcome")) == collect_tuples(
        first_run_df.drop("outcome")
    )


def test_merged_table_stores_rejects_and_accepts_later_batches(spark, tmp_path):
    snapshot_df = make_df(spark, [page(1)], "pages_by_id")
    backlog_df = make_log_df(
        spark, clean_event(2, page_title="Merged"), "no event", first_offset=10
    )
    merge_backlog(snapshot_df, backlog_df, PAGES_BY_ID, str(tmp_path))

    store = ServingStore.open(spark, str(tmp_path), [PAGES_BY_ID])
    older_log_df = make_log_df(
        spark, clean_event(1, page_title="Streamed"), clean_event(2, page_title="Stale")
    )
    store.write(parse_clean_events(older_log_df), "replay")
    assert collect_tuples(store[PAGES_BY_ID].read(), "page_id", "page_title") == [
        ("1", "Streamed"),
        ("2", "Merged"),
    ]
    assert collect_tuples(store.rejects.read(), "log_offset", "msg_value") == [
        (11, "no event")
    ]


def test_domain_lookup_on_rebuilt_table_reads_one_bucket(spark, tmp_path):
    pages = [page(page_id, domain=f"site{page_id % 8}") for page_id in range(16)] + [
        page(99, domain=None)
    ]
    table = rebuild_table(
        make_df(spark, pages, "pages_by_time"),
        PAGES_BY_DOMAIN,
        str(tmp_path),
        buckets=4,
    )
    result_df = table.lookup("site3")
    assert collect_tuples(result_df, "page_id") == [("11",), ("3",)]
    assert len(result_df.inputFiles()) == 1 < len(table.versions().inputFiles())
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/pages_by_domain_rejects"), "page_id"
    ) == [("99",)]


def test_repair_preserves_newer_rows_in_by_id_table(spark, tmp_path):
    by_id_rows = [
        page(page_id, page_title="Served", written_at=utc_time("13:00"))
        for page_id in (1, 2, 3)
    ]
    by_time_rows = [
        page(page_id, page_title="Filed", written_at=utc_time(write_time))
        for page_id, write_time in [(2, "12:00"), (3, "14:00")]
    ]
    by_time_rows.append(page(4, page_title="Filed"))
    changes_df = repair_by_id(
        make_df(spark, by_id_rows, "pages_by_id"),
        make_df(spark, by_time_rows, "pages_by_time"),
        str(tmp_path),
    )
    repaired_df = KeyedTable(spark, str(tmp_path), PAGES_BY_ID).read()
    assert collect_tuples(changes_df, "page_id", "repair") == [
        ("3", "refreshed"),
        ("4", "added"),
    ]
    assert collect_tuples(repaired_df, "page_id", "page_title") == list(
        zip("1234", ["Served", "Served", "Filed", "Filed"])
    )


def test_backfill_matches_sequential_scheduled_runs(spark, odd_dir, tmp_path):
    pages_df = read_table(spark, odd_dir, "pages_by_time")
    start_times = [utc_time("12:00"), utc_time("12:50"), utc_time("15:10")]
    sequential_tables = ReportTables(spark, f"{tmp_path}/in_turn")
    backfill_tables = ReportTables(spark, f"{tmp_path}/at_once")
    for started_at in start_times:
        write_reports(
            pages_df.filter(F.col("written_at") <= started_at),
            ReportWindow.due_at(started_at),
            sequential_tables,
        )
    for backfill in (backfill_domain_hours, backfill_bots, backfill_top_users):
        backfill(
            pages_df,
            make_df(spark, list(enumerate(start_times)), "report_runs"),
            backfill_tables,
        )
    assert (
        collect_tuples(backfill_tables.read_all())
        == collect_tuples(sequential_tables.read_all())
        != []
    )


def test_rebuild_from_smaller_source_removes_stale_rows(spark, tmp_path):
    pages = [page(page_id, domain=f"site{page_id}") for page_id in range(8)] + [
        page(99, domain=None)
    ]
    for source in (pages, pages[:1]):
        table = rebuild_table(
            make_df(spark, source, "pages_by_time"), PAGES_BY_DOMAIN, str(tmp_path)
        )
    assert (
        collect_tuples(table.versions(), "page_id") == [("0",)]
        and table.lookup("site5").isEmpty()
    )
    assert (
        KeyedTable(spark, str(tmp_path), get_rejects_spec(PAGES_BY_DOMAIN))
        .read()
        .isEmpty()
    )


def test_merge_skips_join_for_unaffected_hours(spark):
    snapshot_df = make_df(
        spark, [page(1, user_id=7), page(2), page(3, "05:00")], "pages_by_time"
    )
    merged_df = merge_events(
        snapshot_df,
        parse_clean_events(make_log_df(spark, clean_event(1))),
        PAGES_BY_TIME,
    )
    assert all(
        operator in get_physical_plan(merged_df)
        for operator in ("Union", "LeftSemi", "LeftAnti")
    )
    assert collect_tuples(merged_df, "page_id", "outcome") == [
        ("1", "updated"),
        ("2", "kept"),
        ("3", "kept"),
    ]


def test_rebuild_pages_by_time_clears_wrong_bucket_and_is_idempotent(spark, tmp_path):
    wrong_bucket = {"date_hour": "2024-12-01-14", "page_title": "Misfiled"}
    pages_df = make_df(
        spark,
        [page(1), page(2, **wrong_bucket), page(3), page(3, **wrong_bucket)],
        "pages_by_time",
    )
    table = KeyedTable(spark, str(tmp_path), PAGES_BY_TIME).create()
    table.upsert(mask_version_columns(pages_df, order=()))
    first_run_df = rebuild_pages_by_time(pages_df, str(tmp_path))
    expected = [
        ("1", "Title_1", "kept"),
        ("2", "Misfiled", "moved"),
        ("3", "Misfiled", "merged"),
    ]
    assert collect_tuples(first_run_df, "page_id", "page_title", "outcome") == expected
    assert (
        table.lookup("2024-12-01-14").isEmpty()
        and table.lookup("2024-12-01-12").count() == 3
    )
    second_run_df = rebuild_pages_by_time(first_run_df.drop("outcome"), str(tmp_path))
    assert collect_tuples(second_run_df) == collect_tuples(
        first_run_df.withColumn("outcome", F.lit("kept"))
    )


def test_crash_between_archive_and_delete_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    def crash(*_):
        raise ConnectionError("application lost")

    expired = {"created_at": "2024-11-01T00:00:00Z"}
    cutoff = "2024-12-01 12:00"
    # Page 2 was recreated later, page 3's latest version has an old created_at, and page 4's is null.
    events = [
        clean_event(1, **expired),
        clean_event(2, **expired),
        clean_event(2),
        clean_event(3),
        clean_event(3, **expired),
    ]
    store = ServingStore.open(spark, f"{tmp_path}/store", [PAGES_BY_ID]).create(
        buckets=1
    )
    table = store[PAGES_BY_ID]
    store.write(
        parse_clean_events(
            make_log_df(spark, *events, clean_event(4, created_at=None))
        ),
        "load",
    )
    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(KeyedTable, "remove", crash)
        archive_rows(table, f"{tmp_path}/archive", cutoff)
    assert table.read().count() == 4
    for _ in range(2):
        assert collect_tuples(
            archive_rows(table, f"{tmp_path}/archive", cutoff), "page_id"
        ) == [("1",), ("3",)]
        assert collect_tuples(table.read(), "page_id") == [("2",), ("4",)]


def load(table: KeyedTable, *pages: dict) -> KeyedTable:
    table.create().upsert(
        mask_version_columns(
            make_df(table.spark, list(pages), "pages_by_time"), order=()
        )
    )
    return table


@pytest.mark.parametrize(
    "spec, scans", [(PAGES_BY_TIME, 3), (PAGES_BY_ID, 4)], ids=["by_time", "by_id"]
)
def test_archive_joins_only_to_delete_keys_without_a_timestamp(
    spark, tmp_path, written_plans, spec, scans
):
    table = load(
        KeyedTable(spark, str(tmp_path), spec),
        page(1, "10:00"),
        page(2, "12:10"),
        page(3, "12:30"),
    )
    archived_df = archive_rows(table, f"{tmp_path}/archive", utc_time("12:30"))
    assert (
        collect_tuples(archived_df, "page_id"),
        collect_tuples(table.versions(), "page_id"),
    ) == ([("1",), ("2",)], [("3",)])
    paths_with_join = [path for path, plan in written_plans.items() if "Join" in plan]
    assert paths_with_join == ([table.path] if spec is PAGES_BY_ID else [])
    assert sum(plan.count("ReadSchema") for plan in written_plans.values()) == scans


def test_old_page_written_during_archiving_is_not_lost(spark, tmp_path, monkeypatch):
    table = load(KeyedTable(spark, str(tmp_path), PAGES_BY_TIME), page(1, "10:00"))
    original_remove = KeyedTable.remove
    monkeypatch.setattr(
        table,
        "remove",
        lambda *args: original_remove(load(table, page(2, "10:00")), *args),
    )
    assert collect_tuples(
        archive_rows(table, f"{tmp_path}/archive", utc_time("12:00")), "page_id"
    ) == [("1",)]
    assert collect_tuples(table.read(), "page_id") == [("2",)]


def test_archive_handles_null_keys_duplicate_ids_and_empty_tables(spark, tmp_path):
    def archive_and_count(name: str, **tables: list[dict]) -> list[tuple]:
        return collect_tuples(
            archive_old_pages(
                spark,
                write_data_folder(tmp_path / name, **tables),
                cutoff=utc_time("12:00"),
            )
        )

    pages = [
        page(1, "01:00") | {"page_id": None},
        page("", "01:00"),
        page(2, "02:00"),
        page(2, "02:00"),
        page(3, "02:00") | {"created_at": None},
        page(4, "04:00"),
        page(4, "12:00"),
        page(5, "05:00", written_at=utc_time("20:00")),
        page(5, "15:00"),
    ]
    assert archive_and_count("empty") == []
    assert archive_and_count("odd", pages_by_id=pages, pages_by_time=pages) == [
        ("pages_by_id", utc_time("01:00"), 1, 1),
        ("pages_by_id", utc_time("02:00"), 0, 2),
        ("pages_by_id", utc_time("04:00"), 1, 0),
        ("pages_by_id", utc_time("05:00"), 0, 1),
        ("pages_by_id", utc_time("12:00"), 1, 0),
        ("pages_by_time", None, 1, 0),
        ("pages_by_time", utc_time("01:00"), 1, 2),
        ("pages_by_time", utc_time("02:00"), 0, 1),
        ("pages_by_time", utc_time("04:00"), 0, 1),
        ("pages_by_time", utc_time("05:00"), 0, 1),
        ("pages_by_time", utc_time("12:00"), 1, 0),
        ("pages_by_time", utc_time("15:00"), 1, 0),
    ]


def test_recovery_restores_lost_events_without_adding_duplicates(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        republish_lost_events(spark, odd_dir, str(tmp_path))
    raw_df, clean_df = (
        read_table(spark, odd_dir, name) for name in ("input_log", "processed_log")
    )
    before, after = (
        reconcile_logs(raw_df, processed_df)
        .agg(F.sum("input_only"), F.sum("multiplied"))
        .first()
        for processed_df in (
            clean_df,
            clean_df.unionByName(FileLog(f"{tmp_path}/recovered_log").read(spark)),
        )
    )
    assert before[0] > 0 and tuple(after) == (0, before[1])


def test_republish_rejects_streaming_sink_as_target(spark, tmp_path):
    input_log = FileLog(f"{tmp_path}/input")
    processed_log = FileLog(f"{tmp_path}/processed")
    append(input_log, [log_record(0, raw_event())])
    start_cleaner(
        spark, input_log, processed_log, f"{tmp_path}/progress", from_latest=True
    ).awaitTermination()
    with pytest.raises(ValueError, match="another folder"):
        republish(spark, input_log, processed_log, target=processed_log)

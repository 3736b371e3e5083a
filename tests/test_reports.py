"""Tests for report windows and for writing repeated, overlapping and newly empty windows to report tables."""

import pytest

from pagepulse.jobs import JOBS
from pagepulse.plans.reports.documents import (
    build_bots_document,
    build_domain_hour_documents,
    top_users_document,
)
from pagepulse.plans.reports.hourly import ReportWindow, rank_top_users, write_reports
from pagepulse.plans.reports.keyed_tables import KeyedReportTables
from pagepulse.plans.reports.refresh import count_pages_by_bucket, refresh_counts
from pagepulse.plans.reports.schedule import (
    count_visible_pages,
    explode_window_hours,
    with_window_bounds,
)
from pagepulse.plans.reports.tables import ReportTables
from pagepulse.sources.datasets import read_table
from tests.support.rows import (
    utc_time,
    clean_event,
    collect_dicts,
    make_df,
    log_record,
    page,
    get_physical_plan,
    collect_tuples,
)

MORNING = ReportWindow.due_at("2024-12-01 10:00")
AFTERNOON = ReportWindow.due_at("2024-12-01 16:20")


def test_window_ends_one_hour_before_run_hour():
    assert AFTERNOON == ReportWindow(utc_time("09:00"), utc_time("15:00"))
    assert ReportWindow.due_at("2024-12-01T05:59:59+05:30", hours=2).buckets() == [
        "2024-11-30-21",
        "2024-11-30-22",
    ]
    with pytest.raises(ValueError, match="at least one hour"):
        ReportWindow.due_at("2024-12-01", hours=0)


def test_window_filter_is_pushed_down_to_file_scan(spark, sample_dir):
    plan = get_physical_plan(
        AFTERNOON.select(read_table(spark, sample_dir, "pages_by_time"))
    )
    assert "GreaterThanOrEqual(created_at" in plan and "LessThan(created_at" in plan


def test_overwriting_window_replaces_its_rows_and_preserves_other_windows(
    spark, tmp_path
):
    tables = ReportTables(spark, str(tmp_path))
    pages = [
        page(1, "08:59:59.999", is_bot=True),
        page(2, "09:00", is_bot=True),
        page(3, "15:00"),
    ]
    for window in (MORNING, AFTERNOON):
        write_reports(make_df(spark, pages, "pages_by_time"), window, tables)
    assert collect_tuples(build_bots_document(tables), "time_start") == [
        ("2024-12-01 09:00:00",)
    ]

    write_reports(
        make_df(spark, [page(4, "14:00", user_id=2)], "pages_by_time"),
        AFTERNOON,
        tables,
    )
    assert [
        row["time_start"][11:]
        for row in collect_dicts(build_domain_hour_documents(tables))
    ] == ["08:00:00", "14:00:00"]
    assert collect_tuples(build_bots_document(tables), "time_start") == [
        ("2024-12-01 03:00:00",)
    ]
    assert collect_tuples(tables.read_top_users(), "user_id", "page_titles") == [
        ("1", ["Title_1"]),
        ("2", ["Title_4"]),
    ]


def test_long_title_list_is_stored_in_chunks_and_reassembled_on_read(spark, tmp_path):
    pages = [
        page(page_id, page_title=f"Title {page_id % 50}") for page_id in range(200)
    ] + [page(-1, page_title=None)]
    tables = ReportTables(spark, str(tmp_path))
    windowed_df = AFTERNOON.select(make_df(spark, pages, "pages_by_time"))
    tables.top_users.replace(
        rank_top_users(windowed_df, most_windows=1, titles_per_part=20)
    )

    assert (
        max(
            len(chunk["page_titles"])
            for chunk in collect_dicts(tables.top_users.read())
        )
        < 40
    )
    [(top_users,)] = collect_tuples(top_users_document(tables), "top_users")
    expected_titles = sorted(row["page_title"] for row in pages[:-1])
    assert top_users == [
        {
            "user_id": "1",
            "user_name": "Name 1",
            "page_titles": expected_titles,
            "total": 201,
        }
    ]


def test_keyed_reports_serve_only_latest_run_and_quarantine_null_domains(
    spark, tmp_path
):
    tables = KeyedReportTables(spark, str(tmp_path)).create()
    initial_pages = [
        page(1, is_bot=True),
        page(2, user_id=2, user_name="Zed"),
        page(3, user_id=2, user_name="Abe"),
    ]
    for pages in (initial_pages, [*initial_pages, page(4, is_bot=True, domain=None)]):
        write_reports(make_df(spark, pages, "pages_by_time"), AFTERNOON, tables)
    [(top_users,)] = collect_tuples(top_users_document(tables), "top_users")
    assert [(user["user_name"], user["total"]) for user in top_users] == [
        ("Name 1", 2),
        ("Abe", 1),
    ]
    assert collect_tuples(build_bots_document(tables), "statistics") == [
        ([{"domain": "en.site.example", "created_by_bots": 1}],)
    ]
    assert collect_tuples(build_domain_hour_documents(tables), "statistics") == [
        ([[("en.site.example", 3)]],)
    ]
    assert collect_tuples(tables.bots.rejects.read(), "domain", "count_bots") == [
        (None, 1)
    ]


def test_page_counts_are_preaggregated_before_window_expansion(spark):
    pages = [
        page(page_id, written_at=utc_time("14:30" if page_id < 3 else "12:00"))
        for page_id in range(50)
    ]
    runs_df = make_df(
        spark, [(hour, utc_time(f"{hour}:10")) for hour in (14, 15, 16)], "report_runs"
    )
    counts_df = count_visible_pages(
        make_df(spark, pages, "pages_by_time"),
        explode_window_hours(with_window_bounds(runs_df)),
        "user_id",
    )
    assert collect_tuples(counts_df, "run_id", "count") == [
        (14, 47),
        (15, 3),
        (15, 47),
        (16, 3),
        (16, 47),
    ]


def test_refresh_removes_empty_groups_and_is_idempotent(spark, tmp_path):
    pages_df = make_df(
        spark,
        [page(1, user_id=7, domain="old"), page(2, domain="same"), page(3, "05:00")],
        "pages_by_time",
    )
    backlog_df = make_df(
        spark, [log_record(0, clean_event(1, domain=None))], "processed_log"
    )
    stats_table = ReportTables(spark, str(tmp_path)).domain_hours
    stats_table.replace(count_pages_by_bucket(pages_df))

    changes_df = refresh_counts(stats_table, pages_df, backlog_df)
    assert collect_tuples(changes_df) == [
        ("2024-12-01-12", None, 0, 1),
        ("2024-12-01-12", "old", 1, 0),
    ]
    assert refresh_counts(stats_table, pages_df, backlog_df).isEmpty()
    assert collect_tuples(stats_table.read(), "domain", "count_pages") == [
        (None, 1),
        ("en.site.example", 1),
        ("same", 1),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "hourly_reports",
        "domain_hour_stats_runs",
        "bot_domain_stats_runs",
        "top_users_stats_runs",
        "merge_pages_by_id",
        "merge_pages_by_time",
        "rebuild_pages_by_domain",
        "feed_rejects",
        "publish_keyed_reports",
        "archive_old_pages",
    ],
)
def test_rerun_in_same_work_dir_is_idempotent(spark, odd_dir, tmp_path, name):
    first_result, second_result = (
        collect_tuples(JOBS[name](spark, odd_dir, work_dir=str(tmp_path)))
        for _ in range(2)
    )
    assert first_result == second_result

"""Boundary tests with hand-computed results for rows at and just around each job's thresholds."""

from datetime import date, timedelta
from itertools import count

import pytest

from pagepulse.jobs import JOBS
from tests.support.rows import (
    utc_time,
    clean_event,
    log_record,
    page,
    raw_event,
    collect_tuples,
    write_data_folder,
)

PAGE_IDS = count()


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: collect_tuples(
        JOBS[job_name](spark, write_data_folder(tmp_path, **tables))
    )


def make_pages(num_pages: int, *args, **kwargs) -> list[dict]:
    return [page(next(PAGE_IDS), *args, **kwargs) for _ in range(num_pages)]


def test_log_gap_threshold_and_post_gap_window_exclude_exactly_five_minutes(run):
    timestamps = [
        "10:00",
        "10:05",
        "10:10:00.000001",
        "10:10:00.000001",
        "10:15",
        "10:15:00.000001",
    ]
    records = [
        log_record(offset, None, ts, partition=offset % 2)
        for offset, ts in enumerate(timestamps)
    ]
    actual = run("log_silences", input_log=records, processed_log=records[:1])
    assert actual == [("input_log", utc_time("10:05"), utc_time("10:10:00.000001"), 3)]


def test_spike_requires_ten_pages_and_five_times_trailing_24_hour_mean(run):
    def make_domain_pages(
        domain: str, baseline_count: int, current_count: int
    ) -> list[dict]:
        hours = [
            utc_time("12:00") - timedelta(hours=24 - i % 24)
            for i in range(baseline_count)
        ] + [utc_time("2024-11-30 11:59")]
        history = [row for hour in hours for row in make_pages(1, hour, domain=domain)]
        return (
            history
            + make_pages(5, "12:00", 9, domain=domain)
            + make_pages(current_count - 5, "12:59", 10, domain=domain)
        )

    rows = (
        make_domain_pages("on the limit", 48, 10)
        + make_domain_pages("too busy before", 49, 10)
        + make_domain_pages("too few", 0, 9)
    )
    assert run("domain_hour_spikes", pages_by_time=rows) == [
        ("on the limit", utc_time("12:00"), 10, 48, "10", 5)
    ]


def test_burst_requires_ten_unflagged_pages_in_under_ten_minutes(run):
    after_midnight = "2024-12-02 00:05"
    rows = make_pages(1, "23:55:00.001", "fast", is_bot=None) + make_pages(
        9, after_midnight, "fast"
    )
    rows += make_pages(1, "23:55", "slow") + make_pages(9, after_midnight, "slow")
    rows += make_pages(1, "12:00", "flagged", is_bot=True) + make_pages(
        9, "12:00", "flagged"
    )
    assert run("unflagged_mass_creation", pages_by_time=rows) == [
        ("fast", 10, utc_time(after_midnight), 9)
    ]


def test_concentration_when_top_creator_has_exactly_half_of_pages(run):
    page_counts = {"even": [2, 2, 2], "half": [4, 3, 1], "single": [5]}
    rows = [
        row
        for domain in page_counts
        for user, n in enumerate(page_counts[domain])
        for row in make_pages(n, "12:00", user, domain=domain)
    ]
    assert run("creator_concentration", pages_by_time=rows) == [
        ("even", 3, 6, 1 / 3, 2, 0.0),
        ("half", 3, 8, 0.5, 1, pytest.approx((1 + 3 + 2) / (3 * 8))),
        ("single", 1, 5, 1.0, 1, 0.0),
    ]


def test_cross_domain_title_first_day_window_excludes_upper_bound(run):
    creations = [
        ("b", "12:00"),
        ("a", "12:00"),
        ("c", "2024-12-02 11:59:59.999"),
        ("d", "2024-12-02 12:00"),
    ]
    rows = [
        row
        for domain, ts in creations
        for row in make_pages(1, ts, domain=domain, page_title="Été X")
    ]
    rows += make_pages(1, "2024-12-09", domain="a", page_title="été_x") + make_pages(
        2, page_title="One site only"
    )
    assert run("cross_domain_titles", pages_by_time=rows) == [
        ("été_x", 4, "a", utc_time("12:00"), 3)
    ]


def test_report_run_covers_six_hours_and_includes_rows_written_at_start_time(run):
    rows = (
        make_pages(1, "08:59:59.999") + make_pages(1, "09:00") + make_pages(1, "15:00")
    )
    rows += make_pages(1, "14:59", written_at=utc_time("16:59")) + make_pages(
        1, "14:00", written_at=utc_time("16:59:00.000001")
    )
    runs = [
        {"run_id": 1, "started_at": utc_time("16:00")},
        {"run_id": 2, "started_at": utc_time("16:59")},
    ]
    assert run("report_coverage", pages_by_time=rows, report_runs=runs) == [
        (utc_time("08:00"), 1, 0, None, 1),
        (utc_time("09:00"), 1, 2, utc_time("16:59"), 0),
        (utc_time("14:00"), 2, 2, utc_time("16:59"), 1),
        (utc_time("15:00"), 1, 0, None, 1),
    ]


def test_delivered_status_requires_latency_of_0_to_15_minutes_inclusive(run):
    deliveries = [
        (0, "12:00"),
        (1, "12:15"),
        (2, "12:15:00.000001"),
        (3, "11:59:59.999999"),
        (4, "12:02"),
        (4, "12:01"),
    ]
    raw_records = [
        log_record(page_id, raw_event(page_id), "12:00") for page_id in range(5)
    ]
    clean_records = [
        log_record(offset, clean_event(page_id), ts)
        for offset, (page_id, ts) in enumerate(deliveries)
    ]
    assert [
        row[2:]
        for row in run(
            "stream_clean_latency", input_log=raw_records, processed_log=clean_records
        )
    ] == [
        ("delivered", 0),
        ("delivered", 900_000_000),
        ("overdue", None),
        ("overdue", None),
        ("delivered", 60_000_000),
    ]


def test_write_delay_is_measured_from_end_of_hour(run):
    write_times = ["11:00", "12:59:59.999999", "13:00", "15:30"]
    rows = [
        row
        for ts in write_times
        for row in make_pages(1, "12:30", written_at=utc_time(ts))
    ]
    day = date(2024, 12, 1)
    assert run("hour_settling", pages_by_time=rows) == [
        (day, 0, 2, 2, 0.5),
        (day, 1, 1, 1, 0.75),
        (day, 3, 1, 0, 1.0),
    ]


def test_duplicate_requests_require_same_hour_and_identical_parameters(run):
    request_specs = [
        ("10:00", "7"),
        ("10:30", "7"),
        ("10:59:59.999999", "7"),
        ("10:10", "7 "),
        ("10:20", None),
        ("11:00", "7"),
    ]
    requests = [
        {
            "request_id": i,
            "requested_at": utc_time(ts),
            "endpoint": "pages_by_user",
            "user_id": user,
        }
        for i, (ts, user) in enumerate(request_specs)
    ]
    assert run("request_traffic", api_requests=requests) == [
        ("pages_by_user", utc_time("10:00"), 5, 3, 3, pytest.approx(0.4)),
        ("pages_by_user", utc_time("11:00"), 1, 1, 1, 0.0),
    ]

"""Tests for point-in-time replay of lookups against the store as of each request."""

import re

import pytest
from pyspark.sql import functions as F

from pagepulse.plans.serving import staleness
from pagepulse.sources.workspace import materialize
from tests.support.rows import (
    utc_time,
    clean_event,
    make_df,
    log_record,
    page,
    get_physical_plan,
    collect_tuples,
    write_data_folder,
)


@pytest.fixture
def planned_as_large(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate plans for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def timelines(monkeypatch) -> list:
    """Capture each replay's timeline DataFrame before materialization, so its query plan can be inspected."""
    captured_dfs = []

    def capture_and_materialize(df):
        captured_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(staleness, "materialize", capture_and_materialize)
    return captured_dfs


def make_api_requests_df(spark, *request_times: str):
    base_request = {"endpoint": "pages_by_user", "user_id": "1"}
    rows = [
        base_request
        | {"request_id": request_id, "requested_at": utc_time(request_time)}
        for request_id, request_time in enumerate(request_times)
    ]
    return make_df(spark, rows, "api_requests")


def make_one_page_per_second(spark):
    """Generate one user's pages from 10:00 to 11:59:59, one per second, each written 500 ms after creation."""
    epoch_seconds = F.col("id") + int(utc_time("10:00").timestamp())
    return spark.range(7200).select(
        F.lit("1").alias("user_id"),
        F.lit("en.site.example").alias("domain"),
        F.col("id").cast("string").alias("page_id"),
        F.timestamp_seconds(epoch_seconds).alias("created_at"),
        F.timestamp_millis(epoch_seconds * 1000 + 500).alias("written_at"),
    )


@pytest.mark.usefixtures("planned_as_large")
def test_hot_key_is_distributed_across_partitions(spark, timelines):
    result_df = staleness.replay_lookups(
        make_one_page_per_second(spark),
        make_api_requests_df(spark, "09:00", "11:00", "13:00"),
    )
    assert [row[2:] for row in collect_tuples(result_df)] == [
        (0, 0, None),
        (3600, 1, utc_time("11:00:00.5")),
        (7200, 0, None),
    ]
    [timeline_df] = timelines
    partition_sizes = [
        size
        for _, size in collect_tuples(
            timeline_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4
    assert "SortMergeJoin" not in get_physical_plan(timeline_df)


def test_timeline_is_limited_to_request_time_range(spark, timelines):
    result_df = staleness.replay_lookups(
        make_one_page_per_second(spark),
        make_api_requests_df(spark, "11:00", "11:00:01"),
    )
    assert [row[2:] for row in collect_tuples(result_df)] == [
        (3600, 1, utc_time("11:00:00.5")),
        (3601, 1, utc_time("11:00:01.5")),
    ]
    [timeline_df] = timelines
    changes_df = timeline_df.filter("request_id IS NULL")
    assert collect_tuples(changes_df, "at") == [
        (utc_time("11:00"),),
        (utc_time("11:00:00.5"),),
        (utc_time("11:00:01"),),
    ]


def test_replay_handles_pages_at_and_outside_request_time_bounds(spark):
    page_specs = [
        (1, "08:00", "08:01"),
        (1, "08:00", "15:00"),
        (2, "09:00", "10:00"),
        (3, "09:00", "10:00:00.000001"),
        (4, "09:30", "13:00"),
        (5, "11:00", "12:00"),
        (6, "12:00", "14:00"),
        (7, "12:00:00.001", "16:00"),
        (8, "17:00", "09:00"),
    ]
    writes = [
        page(page_id, created_at, written_at=utc_time(written_at))
        for page_id, created_at, written_at in page_specs
    ]
    result_df = staleness.replay_lookups(
        make_df(spark, writes, "pages_by_time"),
        make_api_requests_df(spark, "10:00", "12:00"),
    )
    assert [row[2:] for row in collect_tuples(result_df)] == [
        (3, 2, utc_time("13:00")),
        (5, 2, utc_time("14:00")),
    ]


def test_partition_count_scales_with_write_count(
    spark, timelines, monkeypatch, tmp_path
):
    monkeypatch.setattr(staleness, "WRITES_PER_TASK", 10, raising=False)
    data_dir = write_data_folder(
        tmp_path,
        pages_by_time=[
            page(page_id, "09:00", written_at=utc_time("09:01"))
            for page_id in range(200)
        ],
        processed_log=[
            log_record(i, clean_event(i, user_id=1), "23:00") for i in range(200, 301)
        ],
        api_requests=[
            {
                "request_id": 1,
                "requested_at": utc_time("22:00"),
                "endpoint": "pages_by_user",
                "user_id": "1",
            }
        ],
    )
    assert collect_tuples(staleness.stale_answers(spark, data_dir)) == [
        (1, "pages_by_user", 200, 101, utc_time("23:00"))
    ]
    [timeline_df] = timelines
    assert re.findall(
        r"hashpartitioning\(.*page_id#\d+, (\d+)\)", get_physical_plan(timeline_df)
    ) == ["31"]


def test_page_visibility_starts_at_first_write_per_user_and_per_domain(spark):
    write_specs = [
        ("1", "a.example", "09:01"),
        ("2", "a.example", "11:00"),
        ("1", "b.example", "12:00"),
        (None, "1", "13:00"),
    ]
    writes = [
        page(7, "09:00")
        | {"user_id": user_id, "domain": domain, "written_at": utc_time(written_at)}
        for user_id, domain, written_at in write_specs
    ]
    lookups = [
        {"endpoint": "pages_by_user", "user_id": user_id}
        for user_id in ("1", "2", None)
    ]
    lookups += [
        {"endpoint": "domain_count", "domain": domain}
        for domain in ("a.example", "b.example", "1", "c.example")
    ]
    requests = [
        row | {"request_id": request_id, "requested_at": utc_time("10:00")}
        for request_id, row in enumerate(lookups)
    ]
    result_df = staleness.replay_lookups(
        make_df(spark, writes, "pages_by_time"),
        make_df(spark, requests, "api_requests"),
    )
    expected_user_rows = [(1, 0, None), (0, 1, utc_time("11:00")), (0, 0, None)]
    expected_domain_rows = [
        (1, 0, None),
        (0, 1, utc_time("12:00")),
        (0, 1, utc_time("13:00")),
        (0, 0, None),
    ]
    assert [
        row[2:] for row in collect_tuples(result_df)
    ] == expected_user_rows + expected_domain_rows

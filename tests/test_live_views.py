"""Test that live view results are independent of batching, arrival order, failures and compaction."""

from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from pagepulse.sources.datasets import read_table
from pagepulse.sources.logs import FileLog
from pagepulse.statements import build_query
from pagepulse.streaming.live.board import TopUsersBoard
from pagepulse.streaming.live.counts import BotWindows, DomainHourCounts
from pagepulse.streaming.live.deliveries import FirstDeliveries
from pagepulse.streaming.live.latency import CleanLatency
from pagepulse.streaming.live.newcomers import NewCreators
from pagepulse.streaming.live.sessions import UserSessions
from pagepulse.streaming.live.view import BatchContext
from tests.support.odd_tables import odd_tables
from tests.support.rows import (
    append,
    utc_time,
    clean_event,
    log_record,
    raw_event,
    collect_tuples,
)
from tests.support.sql import assert_matches_sql, connect

VIEWS = {
    "stream_first_deliveries": (FirstDeliveries, ["input_log"]),
    "stream_domain_hour_counts": (DomainHourCounts, ["processed_log"]),
    "stream_bot_windows": (BotWindows, ["processed_log"]),
    "stream_top_users": (TopUsersBoard, ["processed_log"]),
    "stream_user_sessions": (UserSessions, ["processed_log"]),
    "stream_new_creators": (NewCreators, ["processed_log"]),
    "stream_clean_latency": (CleanLatency, ["input_log", "processed_log"]),
}


@pytest.mark.parametrize("name", VIEWS)
def test_view_matches_sql_after_out_of_order_batches_crash_and_compaction(
    spark, tmp_path, odd_dir, monkeypatch, name
):
    view_cls, log_names = VIEWS[name]
    static_dfs = (
        [read_table(spark, odd_dir, "pages_by_time")] if view_cls is NewCreators else []
    )
    view = view_cls(spark, f"{tmp_path}/view", *static_dfs)
    logs = [FileLog(f"{tmp_path}/{log_name}") for log_name in log_names]
    original_update = view.update

    def append_batch(batch_index: int) -> None:
        for log, log_name in zip(logs, log_names):
            records = odd_tables()[log_name]
            append(log, Random(1).sample(records, len(records))[batch_index::3])

    def crash_before_checkpoint(changes, batch):
        original_update(changes, batch)
        raise ConnectionError("executor lost")

    append_batch(0)
    view.catch_up(*logs)
    append_batch(1)
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="executor lost"
    ):
        patched.setattr(view, "update", crash_before_checkpoint)
        view.catch_up(*logs)
    view.compact()
    append_batch(2)
    result_df = view.catch_up(*logs)

    with connect(odd_dir) as connection:
        columns = connection.sql(build_query(name)).columns
    assert_matches_sql(result_df.select(columns), build_query(name), odd_dir)


def make_page_creation_records(*creations: tuple[int, str]) -> list[dict]:
    """Build page creation log records from ``(user_id, event_time)`` pairs."""
    return [
        log_record(
            offset,
            clean_event(
                event_time, user_id=user_id, created_at=utc_time(event_time).isoformat()
            ),
        )
        for offset, (user_id, event_time) in enumerate(creations)
    ]


def test_late_event_merges_two_sessions(spark, tmp_path):
    log = FileLog(f"{tmp_path}/log")
    view = UserSessions(spark, str(tmp_path))
    assert (
        view.catch_up(
            append(
                log,
                make_page_creation_records(
                    (7, "10:00"), (7, "11:00"), (7, "11:30:00.001")
                ),
            )
        ).count()
        == 3
    )
    assert collect_tuples(
        view.catch_up(append(log, make_page_creation_records((7, "10:30"))))
    ) == [
        ("7", utc_time("10:00"), utc_time("11:00"), 3),
        ("7", utc_time("11:30:00.001"), utc_time("11:30:00.001"), 1),
    ]


def test_outranked_user_is_removed_from_leaderboard(spark, tmp_path):
    log = FileLog(f"{tmp_path}/log")
    view = TopUsersBoard(spark, str(tmp_path), places=1)
    leaderboard_df = view.catch_up(
        append(
            log, make_page_creation_records((1, "10:00"), (1, "10:01"), (2, "10:02"))
        )
    )
    assert collect_tuples(leaderboard_df, "user_id", "pages") == [("1", 2)]
    leaderboard_df = view.catch_up(
        append(
            log, make_page_creation_records((1, "10:00"), (2, "10:03"), (2, "10:04"))
        )
    )
    assert collect_tuples(leaderboard_df, "user_id", "pages") == [("2", 3)]


def test_session_spans_midnight_with_out_of_order_events(spark, tmp_path):
    log = FileLog(f"{tmp_path}/log")
    view = UserSessions(spark, str(tmp_path))
    assert (
        view.catch_up(
            append(
                log, make_page_creation_records((7, "23:20"), (7, "2024-12-02 00:20"))
            )
        ).count()
        == 2
    )
    merged_df = view.catch_up(append(log, make_page_creation_records((7, "23:50"))))
    assert collect_tuples(merged_df) == [
        ("7", utc_time("23:20"), utc_time("2024-12-02 00:20"), 3)
    ]


def test_duplicate_is_not_written_regardless_of_lateness(spark, tmp_path):
    log = FileLog(f"{tmp_path}/log")
    view = FirstDeliveries(spark, str(tmp_path))
    first = log_record(1, raw_event(), "10:00")
    for record in [
        first,
        log_record(2, raw_event(), "10:59"),
        log_record(3, raw_event(title="Resent"), "2024-12-09"),
    ]:
        deduplicated_df = view.catch_up(append(log, [record]))
        assert collect_tuples(
            deduplicated_df, "log_offset", "msg_key", "msg_value"
        ) == [(1, first["msg_key"], first["msg_value"])]
    assert (
        collect_tuples(view.table.versions(), "log_offset")
        == collect_tuples(view.seen.versions(), "log_offset")
        == [(1,)]
    )


def test_deduplicator_caches_and_joins_only_for_redelivered_ids(
    spark, tmp_path, written_plans
):
    log = FileLog(f"{tmp_path}/log")
    view = FirstDeliveries(spark, str(tmp_path)).create(buckets=1)
    for offsets, has_seen_id in [((0, 1), False), ((2,), False), ((3, 4), True)]:
        deduplicated_df = view.catch_up(
            append(
                log, [log_record(offset, raw_event(offset // 2)) for offset in offsets]
            )
        )
        records_plan = written_plans[view.table.path]
        ids_plan = written_plans[view.seen.path]
        assert (
            ("InMemoryRelation" in records_plan)
            == ("Join" in records_plan)
            == has_seen_id
        )
        assert "msg_value" not in ids_plan
    assert (
        collect_tuples(deduplicated_df, "log_offset")
        == collect_tuples(view.seen.versions(), "log_offset")
        == [(0,), (2,), (4,)]
    )


def test_deduplicator_handles_missing_ids_exact_duplicates_and_empty_batches(
    spark, tmp_path
):
    log = FileLog(f"{tmp_path}/log")
    view = FirstDeliveries(spark, str(tmp_path))
    # The truncated JSON is synthetic test data.
    values = [
        None,
        '{"meta": {"id"',
        {"meta": {"id": ""}},
        {"meta": {"id": ""}},
        raw_event(title=None),
        raw_event(),
    ]
    records = [
        log_record(offset, value, key=None) for offset, value in enumerate(values)
    ]
    for batch in ([], records + records, records, []):
        view.start(append(log, batch)).awaitTermination()
    expected = [
        (record["log_offset"], None, record["msg_value"]) for record in records[:5]
    ]
    assert (
        collect_tuples(view.table.versions(), "log_offset", "msg_key", "msg_value")
        == expected
    )
    deduplicated_df = view.catch_up(
        append(log, [log_record(6, raw_event(title="Undated")) | {"logged_at": None}])
    )
    assert collect_tuples(deduplicated_df, "event_id", "page_title") == 4 * [
        (None, None)
    ] + [("event-1", "Undated")]


@pytest.mark.parametrize(
    "name", [name for name in VIEWS if name != "stream_new_creators"]
)
def test_batch_reads_only_affected_day_partitions(spark, tmp_path, name):
    view_cls, log_names = VIEWS[name]
    view = view_cls(spark, f"{tmp_path}/view")
    logs = [FileLog(f"{tmp_path}/{log_name}") for log_name in log_names]

    def process_batch(page_id: int, *days: int) -> None:
        event_times = {
            10 * page_id + day: f"2024-12-0{day}T12:00:00Z" for day in days
        }.items()
        records = {
            "input_log": [
                log_record(n, raw_event(n, dt=ts), ts) for n, ts in event_times
            ],
            "processed_log": [
                log_record(n, clean_event(n, created_at=ts, is_bot=True), ts)
                for n, ts in event_times
            ],
        }
        for log, log_name in zip(logs, log_names):
            append(log, records[log_name])
        view.start(*logs).awaitTermination()

    process_batch(1, 1, 2, 3)
    process_batch(2, 3, 4, 5)
    # Corrupt the intermediate day partitions so the next batch fails if it reads any of them.
    original_contents = {
        file: file.read_bytes()
        for file in tmp_path.glob("view/*/day=2024-12-0[234]/*.parquet")
    }
    for file in original_contents:
        file.write_bytes(b"not Parquet")
    process_batch(3, 1, 5)
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert original_contents and not view.read().isEmpty()

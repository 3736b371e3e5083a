"""Tests for the intake, cleaner and writer streams: output, termination, failures and checkpoint recovery."""

import hashlib
import json
import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pagepulse.schemas import FEED_MESSAGE
from pagepulse.sources.keyed_table import KeyedTable
from pagepulse.sources.logs import FileLog
from pagepulse.sources.store import PAGES_BY_DOMAIN, PAGES_BY_ID, ServingStore
from pagepulse.statements import build_query
from pagepulse.streaming.chain import Deployment
from pagepulse.streaming.cleaner import build_processed_records, start_cleaner
from pagepulse.streaming.intake import build_input_records, with_skip_reason
from pagepulse.streaming.writer import start_writer, read_stored_rows
from tests.support.odd_tables import odd_tables
from tests.support.rows import (
    append,
    clean_event,
    feed_message,
    make_df,
    log_record,
    get_physical_plan,
    raw_event,
    collect_tuples,
)
from tests.support.sql import assert_matches_sql


@pytest.fixture
def outage(monkeypatch):
    """Make upserts to ``pages_by_domain`` fail until ``outage.undo()`` is called."""
    original_upsert = KeyedTable.upsert

    def failing_upsert(table, df):
        if table.spec is PAGES_BY_DOMAIN:
            raise ConnectionError("table unreachable")
        original_upsert(table, df)

    monkeypatch.setattr(KeyedTable, "upsert", failing_upsert)
    return monkeypatch


def make_feed_df(spark, payloads):
    return make_df(
        spark, [feed_message(*entry) for entry in enumerate(payloads)], FEED_MESSAGE
    )


def test_intake_distinguishes_json_null_from_missing_field(spark):
    cases = [
        ({"meta": {"domain": None}}, None),
        ({"meta": {"domain": "d"}, "performer": {}}, None),
        ({"meta": {"domain": "d"}, "performer": None}, "bad_performer"),
        ({"meta": {"domain": "d"}, "performer": ["Name"]}, "bad_performer"),
        ('{"meta": {"domain": {"a": 1, "a": 2}}}', None),
        ({"meta": '{"domain": "d"}'}, "no_domain"),
        ({"meta": {"Domain": "d"}}, "no_domain"),
        ({"meta": ["domain"]}, "no_domain"),
        ('[{"meta": {"domain": "d"}}]', "not_object"),
    ]
    flagged_df = with_skip_reason(
        make_feed_df(spark, [payload for payload, _ in cases])
    )
    assert collect_tuples(flagged_df, "message_id", "reason") == [
        (message_id, reason) for message_id, (_, reason) in enumerate(cases)
    ]


def test_message_key_uses_first_non_empty_id(spark):
    keyless_payload = {"meta": {"domain": "d", "id": ""}, "page_id": []}
    id_pairs = [
        (5, 7),
        (5, "0"),
        (5, 0),
        (0.0, False),
        (5, 2**70),
        (5, 10**44 + 1),
        (5, "[]"),
    ]
    payloads = [raw_event(*ids) for ids in id_pairs] + [keyless_payload]
    *keyed_rows, fallback_row = collect_tuples(
        build_input_records(make_feed_df(spark, payloads)),
        "log_offset",
        "key_source",
        "msg_key",
    )
    assert keyed_rows == [
        (0, "user_id", "7"),
        (1, "user_id", "0"),
        (2, "page_id", "5"),
        (3, "event_id", "event-0.0"),
        (4, "user_id", str(2**70)),
        (5, "user_id", str(10**44 + 1)),
        (6, "user_id", "[]"),
    ]
    assert fallback_row[1] == "fallback" and fallback_row[2]


def test_clean_event_includes_message_key_and_omits_null_fields(spark):
    event = raw_event(dt="unknown") | {"performer": {"user_text": "", "user_id": 7}}
    processed_df = build_processed_records(
        make_df(spark, [log_record(0, event)], "input_log")
    )
    [(key, value)] = collect_tuples(processed_df, "msg_key", "msg_value")
    assert key == hashlib.sha256(b"7").hexdigest()
    assert json.loads(value) == {
        "page_id": 1,
        "page_title": "Title",
        "user_name": "",
        "user_id": 7,
        "domain": "en.site.example",
        "created_at": "unknown",
        "key": key,
    }


def test_cleaner_parses_each_record_once_without_shuffle(spark, tmp_path):
    plan = get_physical_plan(
        build_processed_records(FileLog(str(tmp_path)).read(spark))
    )
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan


def test_cleaner_starts_from_latest_then_resumes_from_checkpoint(spark, tmp_path):
    input_log = FileLog(f"{tmp_path}/input")
    processed_log = FileLog(f"{tmp_path}/processed")

    def append_and_run(*offsets: int) -> list[int]:
        append(input_log, [log_record(offset, raw_event()) for offset in offsets])
        start_cleaner(
            spark, input_log, processed_log, f"{tmp_path}/progress", from_latest=True
        ).awaitTermination()
        return [
            offset
            for (offset,) in collect_tuples(processed_log.read(spark), "log_offset")
        ]

    assert append_and_run(1, 2) == []
    assert append_and_run(3) == [3]
    assert append_and_run(4, 5) == [3, 4, 5]
    assert append_and_run() == [3, 4, 5]


def test_cleaner_processes_restored_file_with_old_modification_time(spark, tmp_path):
    input_log = FileLog(f"{tmp_path}/input")
    processed_log = FileLog(f"{tmp_path}/processed")
    for offset, days_old in [(1, 0), (2, 8), (3, 0)]:
        existing_files = set(tmp_path.glob("input/*"))
        append(input_log, [log_record(offset, raw_event())])
        [new_file] = set(tmp_path.glob("input/*")) - existing_files
        os.utime(new_file, 2 * (time.time() - days_old * 86_400,))
        start_cleaner(
            spark, input_log, processed_log, f"{tmp_path}/progress"
        ).awaitTermination()
    assert collect_tuples(processed_log.read(spark), "log_offset") == [(1,), (2,), (3,)]


def test_writer_recovers_from_failure_between_table_writes(
    spark, tmp_path, odd_dir, outage
):
    records = odd_tables()["processed_log"]
    log = FileLog(f"{tmp_path}/processed", files_per_batch=1)
    append(append(log, records[1::2]), records[::2])
    store = ServingStore.open(spark, f"{tmp_path}/store").create(buckets=2)

    with pytest.raises(StreamingQueryException, match="table unreachable"):
        start_writer(spark, log, store, f"{tmp_path}/progress").awaitTermination()
    assert (
        not store[PAGES_BY_ID].read().isEmpty()
        and store[PAGES_BY_DOMAIN].read().isEmpty()
    )

    outage.undo()
    restarted_query = start_writer(spark, log, store, f"{tmp_path}/progress")
    restarted_query.awaitTermination()
    assert [progress.batchId for progress in restarted_query.recentProgress] == [0, 1]
    assert_matches_sql(read_stored_rows(store), build_query("store_stream"), odd_dir)
    rejects_df = store.rejects.read().select(
        "log_partition", "log_offset", "table_name", "null_columns"
    )
    assert_matches_sql(rejects_df, build_query("store_rejects"), odd_dir)


def assert_write_fails(
    spark, log: FileLog, store: ServingStore, checkpoint_dir: str
) -> None:
    with pytest.raises(StreamingQueryException, match="table unreachable"):
        start_writer(spark, log, store, checkpoint_dir).awaitTermination()


def test_restarts_during_outage_write_each_batch_exactly_once_per_table(
    spark, tmp_path, outage
):
    payloads = [
        clean_event(1),
        clean_event(1),
        clean_event(None),
        clean_event("", domain=None, page_title=None),
        None,
    ]
    log = append(
        FileLog(f"{tmp_path}/processed"),
        [log_record(*entry) for entry in enumerate(payloads)],
    )
    store = ServingStore.open(spark, f"{tmp_path}/store").create(buckets=1)
    for _ in range(2):
        assert_write_fails(spark, log, store, f"{tmp_path}/progress")
    outage.undo()
    commit_markers = set(tmp_path.glob("store/*/_receipts/*"))
    start_writer(
        spark,
        append(log, [log_record(5, clean_event(2))]),
        store,
        f"{tmp_path}/progress",
    ).awaitTermination()
    written_offsets = [
        [offset for (offset,) in collect_tuples(table.versions(), "log_offset")]
        for table in store.tables.values()
    ]
    assert written_offsets == [[0, 1, 3, 5], [0, 1, 3, 5], [0, 1, 5], [0, 1, 3, 5]]
    assert store.rejects.versions().count() == store.rejects.read().count() == 9
    assert set(tmp_path.glob("store/*/_receipts/*")) == commit_markers


@pytest.mark.parametrize(
    "change", ["table rebuilt", "another stream", "offsets deleted"]
)
def test_commit_marker_is_valid_only_for_same_batch_and_files(
    spark, tmp_path, outage, change
):
    log = append(FileLog(f"{tmp_path}/processed"), [log_record(0, clean_event(1))])
    checkpoint_dir = f"{tmp_path}/progress"
    store = ServingStore.open(
        spark, f"{tmp_path}/store", [PAGES_BY_ID, PAGES_BY_DOMAIN]
    ).create(buckets=1)
    table = store[PAGES_BY_ID]
    new_records = [log_record(1, clean_event(2))]
    assert_write_fails(spark, log, store, checkpoint_dir)
    outage.undo()
    if change == "table rebuilt":
        table.replace(table.versions().withColumn("page_id", F.lit("2")))
    elif change == "another stream":
        log = append(FileLog(f"{tmp_path}/other"), new_records)
        checkpoint_dir = f"{tmp_path}/other_progress"
    else:
        append(log, new_records)
        for filename in ("0", ".0.crc"):
            (tmp_path / "progress/offsets" / filename).unlink()
    start_writer(spark, log, store, checkpoint_dir).awaitTermination()
    assert collect_tuples(table.read(), "page_id") == [("1",), ("2",)]


@pytest.mark.usefixtures("outage")
@pytest.mark.parametrize("follow", [False, True])
def test_stream_failure_stops_entire_pipeline(spark, tmp_path, follow):
    input_log = append(FileLog(f"{tmp_path}/input"), [log_record(0, raw_event())])
    with pytest.raises(StreamingQueryException, match="table unreachable"):
        Deployment(spark, f"{tmp_path}/site").run_from_input_log(input_log, follow)
    assert spark.streams.active == []


def test_last_feed_message_takes_precedence_regardless_of_timestamp(spark, tmp_path):
    feed = FileLog(f"{tmp_path}/feed", FEED_MESSAGE)
    deployment = Deployment(spark, f"{tmp_path}/site")
    deployment.run_from_feed(
        append(feed, [feed_message(1, raw_event(title="First"), sent_at="13:00")])
    )
    deployment.run_from_feed(
        append(feed, [feed_message(2, raw_event(title="Second"), sent_at="12:00")])
    )
    assert deployment.processed_log.read(spark).count() == 2
    assert collect_tuples(deployment.store[PAGES_BY_ID].read(), "page_title") == [
        ("Second",)
    ]

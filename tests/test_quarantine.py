"""Tests that quarantine tables contain exactly the records each stage rejects, with their raw payloads."""

import pytest

from pagepulse.plans.quality.rejects import clean_rejects, feed_rejects, store_rejects
from pagepulse.sources.datasets import read_table
from pagepulse.streaming.cleaner import build_processed_records
from pagepulse.streaming.intake import build_input_records
from tests.support.rows import (
    feed_message,
    log_record,
    collect_tuples,
    write_data_folder,
)

LOG_POSITION_COLUMNS = ("log_partition", "log_offset")


def test_accepted_and_quarantined_messages_reconcile_with_feed(
    spark, odd_dir, tmp_path
):
    feed_df = read_table(spark, odd_dir, "feed_messages")
    feed_rejects(spark, odd_dir, str(tmp_path))
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/feed_rejects").select(
        "message_id", "payload"
    )
    accepted_df = build_input_records(feed_df).select("log_offset", "msg_value")
    assert collect_tuples(quarantined_df.union(accepted_df)) == collect_tuples(
        feed_df, "message_id", "payload"
    )


def test_published_and_quarantined_records_reconcile_with_input_log(spark, odd_dir):
    log_df = read_table(spark, odd_dir, "input_log")
    output_positions = collect_tuples(
        clean_rejects(spark, odd_dir), *LOG_POSITION_COLUMNS
    ) + collect_tuples(build_processed_records(log_df), *LOG_POSITION_COLUMNS)
    assert sorted(output_positions) == collect_tuples(log_df, *LOG_POSITION_COLUMNS)


@pytest.mark.parametrize(
    "job, log_name", [(clean_rejects, "input_log"), (store_rejects, "processed_log")]
)
def test_quarantined_records_preserve_raw_payload(
    spark, odd_dir, tmp_path, job, log_name
):
    result_df = job(spark, odd_dir, str(tmp_path))
    stored_rows = collect_tuples(
        spark.read.parquet(f"{tmp_path}/quarantine/{job.__name__}"),
        *LOG_POSITION_COLUMNS,
        "msg_value",
    )
    assert len(stored_rows) == result_df.count() > 0
    assert set(stored_rows) <= set(
        collect_tuples(
            read_table(spark, odd_dir, log_name), *LOG_POSITION_COLUMNS, "msg_value"
        )
    )


@pytest.mark.parametrize(
    "job, position",
    [
        (feed_rejects, "message_id"),
        (clean_rejects, "log_offset"),
        (store_rejects, "log_offset"),
    ],
)
def test_second_run_on_same_day_preserves_earlier_rejects(
    spark, tmp_path, job, position
):
    for offset in (1, 2):
        records = [log_record(offset, "broken")]
        messages = [feed_message(offset, "broken")]
        tables = {
            "feed_messages": messages,
            "input_log": records,
            "processed_log": records,
        }
        quarantined_df = job(
            spark,
            write_data_folder(tmp_path / str(offset), **tables),
            f"{tmp_path}/work",
        )
    assert set(collect_tuples(quarantined_df, position)) == {(1,), (2,)}

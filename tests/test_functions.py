"""Test column expressions against hard-coded expected values and Python's standard parsers."""

import json

from pyspark.sql import functions as F

from pagepulse.functions.ranges import point_to_blocks, range_to_blocks
from pagepulse.functions.times import (
    HOUR,
    format_hour_bound,
    hour_bucket,
    parse_hour,
    parse_timestamp,
    period_start,
    utc_date,
)
from pagepulse.functions.titles import title_namespace, title_topic, title_words
from pagepulse.sources.events import parse_raw_events
from tests.support.rows import utc_time, collect_dicts, make_df, raw_event


def evaluate_expression(spark, expression, inputs, data_type="string") -> dict:
    """Evaluate the expression on a ``value`` column of inputs and map each input to its result."""
    input_df = make_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return {
        row["value"]: row["result"]
        for row in collect_dicts(input_df.withColumn("result", expression))
    }


def test_timestamps_are_parsed_as_utc_and_truncated_to_milliseconds(spark):
    expected = {
        "2024-12-01T14:05:06Z": utc_time("14:05:06"),
        "2024-12-01T14:05:06.123999Z": utc_time("14:05:06.123"),
        "2024-12-01T14:05:06.123456789+00:00": utc_time("14:05:06.123"),
        "2024-12-01T23:59:59+02:00": utc_time("21:59:59"),
        "2024-12-01T01:00:00-0530": utc_time("06:30"),
        "2024-12-01 14:05:06": utc_time("14:05:06"),
        "2024-12-01T14:05": utc_time("14:05"),
        "2024-12-01": utc_time("00:00"),
        "1969-12-31T23:59:59.9999Z": utc_time("1969-12-31 23:59:59.999"),
    }
    invalid = [
        None,
        "",
        "unknown",
        "now",
        "2024",
        "2024-12",
        "14:05",
        "2024-11-31",
        "03/12/2024 14:05",
    ]
    invalid += [
        " 2024-12-01T10:00:00Z",
        "2024-12-01 ",
        "2024-12-01\n",
        "2024-12-01T10:00:00,5Z",
        "20241201T100000Z",
    ]
    expected |= dict.fromkeys(invalid)
    assert evaluate_expression(spark, parse_timestamp("value"), expected) == expected


def test_hour_and_date_functions_ignore_session_time_zone(spark):
    timestamps = [
        utc_time("23:59:59.999999"),
        utc_time("00:00"),
        utc_time("1969-12-31 23:30"),
    ]
    parts = F.array(
        hour_bucket("value"),
        format_hour_bound("value"),
        utc_date("value").cast("string"),
    )
    assert evaluate_expression(spark, parts, timestamps, "timestamp") == {
        ts: [f"{ts:%Y-%m-%d-%H}", f"{ts:%Y-%m-%d %H}:00:00", f"{ts:%Y-%m-%d}"]
        for ts in timestamps
    }


def test_parse_hour_returns_null_for_invalid_hours(spark):
    invalid = [
        None,
        "",
        "2023-02-29-00",
        "2024-12-01-24",
        "24-12-01-10",
        "2024-12-01-10 ",
        "2024-12-01-10\n",
    ]
    expected = {
        "2024-2-29-7": "2024-02-29-07",
        "0001-01-01-00": "0001-01-01-00",
        **dict.fromkeys(invalid),
    }
    assert (
        evaluate_expression(
            spark, hour_bucket(period_start(parse_hour("value"), HOUR)), expected
        )
        == expected
    )


def test_point_shares_one_block_only_with_containing_ranges(spark):
    numbers = range(-9, 12)
    blocks_by_point = evaluate_expression(
        spark, point_to_blocks(F.col("value"), 5), numbers, "long"
    )
    ranges_df = make_df(
        spark,
        [(first, last) for first in numbers for last in numbers],
        "first long, last long",
    )
    for row in collect_dicts(
        ranges_df.withColumn(
            "blocks", range_to_blocks(F.col("first"), F.col("last"), 5)
        )
    ):
        for point, blocks in blocks_by_point.items():
            assert sum(block in blocks for block in row["blocks"]) == (
                row["first"] <= point <= row["last"]
            )


def is_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_only_valid_json_objects_are_parsed(spark):
    # Corrupt a synthetic event in several ways at every position.
    valid_json = json.dumps(raw_event())
    payloads = [
        valid_json + " x",
        valid_json + valid_json,
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        f" {valid_json}\n",
        valid_json + "]",
    ]
    payloads += [
        valid_json + suffix
        for suffix in (",null]", ",{}] junk", ',{"_seal":0}]', ',{"_seal":null}]')
    ]
    for position in range(len(valid_json)):
        before, after = valid_json[:position], valid_json[position:]
        payloads += [
            before,
            after,
            before + after[1:],
            *[before + char + after for char in '"},x\\'],
        ]
    events = collect_dicts(
        parse_raw_events(
            make_df(spark, [(payload,) for payload in payloads], "msg_value string")
        )
    )
    assert [
        event["msg_value"]
        for event in events
        if event["is_object"] != is_json_object(event["msg_value"])
    ] == []
    assert all(event["page_id"] is None for event in events if not event["is_object"])


def test_type_mismatch_nulls_only_the_affected_field(spark):
    documents = [
        raw_event(page_id="2"),
        raw_event(page_id=1.0),
        raw_event(page_id=2**63),
        raw_event(user_id={"id": [7]}),
        raw_event() | {"performer": "Name"},
        raw_event(title=77),
    ]
    messages_df = make_df(
        spark, [(json.dumps(document),) for document in documents], "msg_value string"
    )
    events = collect_dicts(parse_raw_events(messages_df))
    assert [
        (event["page_id"], event["user_id"], event["page_title"]) for event in events
    ] == [
        *3 * [(None, 7, "Title")],
        *2 * [(1, None, "Title")],
        (1, 7, "77"),
    ]
    assert {event["domain"] for event in events} == {"en.site.example"}


def test_title_namespaces(spark):
    expected = {"Talk:A:B": "Talk", "User_talk:A": "User_talk", None: None}
    expected |= dict.fromkeys(["talk:A", "Talk", ""], "Main")
    assert evaluate_expression(spark, title_namespace("value"), expected) == expected


def test_title_topics_and_words(spark):
    assert evaluate_expression(spark, title_topic("value"), [" Große Straße"]) == {
        " Große Straße": "_große_straße"
    }
    expected = {
        "File:Red_red:Fox2go": ["red", "fox", "go"],
        "Café": ["café"],
        "Talk:12": [],
    }
    assert evaluate_expression(spark, title_words("value"), expected) == expected

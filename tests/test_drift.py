"""Tests comparing field profiles with Python's JSON parser on synthetic, deliberately corrupted records."""

import json
from collections import Counter

from pagepulse.plans.quality.drift import JSON_TYPES, profile_fields
from tests.support.rows import make_df, log_record, collect_tuples


def get_field_type_counts(spark, payloads: list[str]) -> Counter:
    records_df = make_df(
        spark, [log_record(*entry) for entry in enumerate(payloads)], "input_log"
    )
    return Counter(
        {
            (path, json_type): count
            for path, json_type, count, *_ in collect_tuples(profile_fields(records_df))
        }
    )


def collect_typed_paths(value, prefix: str = "") -> set:
    fields = value.items() if isinstance(value, dict) else []
    typed_paths = {(prefix + name, JSON_TYPES[type(child)]) for name, child in fields}
    return typed_paths.union(
        *(collect_typed_paths(child, f"{prefix}{name}.") for name, child in fields)
    )


def test_profile_matches_python_json_parser_on_corrupted_records(spark):
    valid_json = r'{"a:12": -10, "b": {"c": "x\\\": [1", "d" : 1.0e+05, "c": null}, "e": [0, {"f": "\u00e9"}], "": true}'
    payloads = [valid_json, "{}", "[0]", "[-1]", '{"a": NaN}']
    payloads += [f'{{"long": {5000 * "7"}}}', json.dumps({"text": 50_000 * "a\n"})]
    for split_index in range(len(valid_json) + 1):
        prefix, suffix = valid_json[:split_index], valid_json[split_index:]
        payloads += [
            prefix,
            suffix,
            prefix + suffix[1:],
            *[prefix + char + suffix for char in '"{}[],:0 7\\\n'],
        ]
    expected = Counter()
    for payload in payloads:
        try:
            expected.update(
                collect_typed_paths(
                    json.loads(payload, parse_int=len, parse_constant=int)
                )
            )
        except ValueError:
            continue
    assert get_field_type_counts(spark, payloads) == expected


def test_profile_handles_deeply_nested_json(spark):
    nested_objects = 1100 * '{"a":' + "1" + 1100 * "}"
    nested_arrays = '{"b":' + 50_000 * "[" + 50_000 * "]" + "}"
    counts = get_field_type_counts(spark, [nested_objects, nested_arrays])
    assert (
        len(counts) == 1101
        and counts[".".join(1100 * "a"), "integer"] == counts["b", "array"] == 1
    )

"""Detect schema drift by profiling the JSON fields of raw events, their types and when they first appeared.

Spark first normalises every record to its shape (the same JSON with string values emptied and numbers shortened)
and counts the shapes. Only the distinct shapes are then parsed in Python, because Spark's JSON functions are limited
to a nesting depth of 1,000 and do not preserve the original notation of long numbers.
"""

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.session import register_module_by_value
from pagepulse.sources.datasets import read_table

register_module_by_value(__name__)

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
    int: "integer",
    float: "float",
}

_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_STRINGS_AND_BRACKETS = re.compile(r'("(?:[^"\\]++|\\.)*+"?|[][{}])')
_FIELDS_SCHEMA = "array<struct<field_path:string,json_type:string>>"


def _normalize_json_values(text: Column) -> Column:
    """Empty string values and shorten numbers, preserving field names, types and whether the JSON is valid.

    Each match is anchored to the end of the previous one, so the patterns never lose track of string boundaries.
    """
    strings_emptied = F.regexp_replace(
        text,
        rf'\G((?:[^"]++|{_JSON_STRING_PATTERN}(?=\s*+:))*+){_JSON_STRING_PATTERN}',
        '$1""',
    )
    return F.regexp_replace(
        strings_emptied,
        rf'\G(?<kept>(?:[^"1-9]++|{_JSON_STRING_PATTERN})*+)[1-9][0-9]*+',
        "${kept}1",
    )


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_containers(text: str) -> list[dict | list]:
    """Parse JSON into a flat list of its objects and arrays, root last. A nested ``[n]`` refers to container n.

    Containers are decoded one at a time as they close, so there is no limit on nesting depth.
    """
    decode = json.JSONDecoder(parse_constant=_reject_json_constant).decode
    containers, stack = [], [[]]
    for token in _STRINGS_AND_BRACKETS.split(text):
        if token in ("{", "["):
            stack.append([])
        stack[-1].append(token)
        if token in ("}", "]"):
            containers.append(decode("".join(stack.pop())))
            stack[-1].append(f"[{len(containers) - 1}]")
    if len(stack) > 1 or decode("".join(stack[0])) != [len(containers) - 1]:
        raise ValueError("The text is not one object or array.")
    return containers


def _iter_field_types(text: str) -> Iterator[tuple[str, str]]:
    """Yield the path and type of every field outside arrays, or nothing if the text is not a valid JSON object."""
    try:
        containers = _parse_containers(text)
    except ValueError:
        return
    stack = [("", containers[-1])] if type(containers[-1]) is dict else []
    while stack:
        prefix, fields = stack.pop()
        for name, value in fields.items():
            value = containers[value[0]] if type(value) is list else value
            # An escaped lone surrogate is valid JSON but cannot be encoded as UTF-8.
            path = prefix + name.encode(errors="replace").decode()
            yield path, JSON_TYPES[type(value)]
            if type(value) is dict:
                stack.append((f"{path}.", value))


def _extract_fields(shapes: pd.Series) -> pd.Series:
    return shapes.map(lambda shape: list(set(_iter_field_types(shape))))


def profile_fields(records: DataFrame) -> DataFrame:
    """Return one row per field path and JSON type found in JSON object records, at any depth outside arrays."""
    shapes = records.groupBy(
        _normalize_json_values(F.coalesce("msg_value", F.lit(""))).alias("shape")
    ).agg(
        F.count("*").alias("records"),
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
    )
    return (
        shapes.withColumn(
            "fields", F.pandas_udf(_extract_fields, _FIELDS_SCHEMA)("shape")
        )
        .select("records", "first_at", "last_at", F.inline_outer("fields"))
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("records").alias("records"),
            F.min("first_at").alias("first_logged_at"),
            F.max("last_at").alias("last_logged_at"),
        )
        .dropna(subset="json_type")
    )


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields of the input log to detect schema drift.

    A recent ``first_logged_at`` indicates a new path or type, and an old ``last_logged_at`` indicates one that
    no longer appears.
    """
    return profile_fields(read_table(spark, data_dir, "input_log"))

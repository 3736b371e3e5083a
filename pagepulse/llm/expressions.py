"""Helpers for operators implemented entirely as Spark SQL expressions."""

import json
from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row regardless of how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nested_literal(value: list, data_type: str) -> Column:
    """Build a nested literal, such as a model's lookup table. Spark constant-folds it before the job starts."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def total(
    values: Column, term: Callable[[Column], Column], data_type: str = "long"
) -> Column:
    """Sum ``term`` over the elements of an array, returning 0 for an empty array."""
    return F.aggregate(
        values, F.lit(0).cast(data_type), lambda acc, value: acc + term(value)
    )


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute the running sums or maxima of an array of non-negative integers.

    Uses a Hillis-Steele scan, doubling the stride on each pass. Appending to an array would take quadratic time.
    """

    def apply_pass(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, index: combine(
                value, F.coalesce(F.get(acc, index - stride), F.lit(0))
            ),
        )

    def scan(items: Column) -> Column:
        passes = F.sequence(F.lit(0), F.floor(F.log2(F.size(items) + 1)))
        return F.aggregate(
            F.transform(passes, lambda exponent: F.pow(2, exponent).cast("int")),
            items,
            apply_pass,
        )

    return let(values, scan)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name

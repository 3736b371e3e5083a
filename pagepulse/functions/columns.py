"""General-purpose column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def evaluate_once(expr: Column) -> Column:
    """Prevent predicate pushdown from duplicating an expensive expression, such as a JSON parse.

    Spark pushes a filter through a projection by inlining the projected expression for every
    field the filter references. It does not push the filter through a generator.
    """
    return F.explode(F.array(expr))


def all_not_null(col_names: Iterable[str]) -> Column:
    """Check that all columns are non-null. Empty strings and zeros count as non-null."""
    return reduce(and_, [F.col(name).isNotNull() for name in col_names])


def matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )


def null_column_names(col_names: Iterable[str]) -> Column:
    """Return an array of the names of the columns that are null."""
    return matching_names({name: F.col(name).isNull() for name in col_names})


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding towards positive infinity."""
    return floor_div(dividend + (divisor - 1), divisor)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the non-null ``value_col`` with the highest ``count_col``, breaking ties by smallest value."""
    return F.min(
        F.when(F.col(value_col).isNotNull(), F.struct(-F.col(count_col), value_col))
    )[value_col]


def is_non_bot() -> Column:
    """Check whether an event's ``is_bot`` flag is false or null."""
    return F.col("is_bot").isNull() | ~F.col("is_bot")

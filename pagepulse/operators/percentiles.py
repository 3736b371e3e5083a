"""Exact percentiles without a full sort of any group."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.functions.columns import ceil_div
from pagepulse.sources.workspace import materialize

BAND_BITS = 17


def exact_percentiles(
    df: DataFrame, group_col: str, value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one row per group, with a column for each entry of ``percentiles``.

    Percentile ``p`` of ``n`` integers is the value at rank ``ceil(p * n / 100)`` in ascending order.
    The first scan builds a histogram with bands of width ``2 ** BAND_BITS`` and finds the band of each
    target rank. The second scan counts each distinct value in those bands only. Window sizes therefore
    depend on the range of the values, not on the number of rows.
    Neither ``group_col`` nor ``value_col`` may contain nulls.
    """
    banded = df.select(
        group_col, value_col, F.shiftright(value_col, BAND_BITS).alias("band")
    )
    histogram = banded.groupBy(group_col, "band").count()
    histogram = histogram.withColumns(
        {
            "before": _count_before([group_col], "band"),
            "total": F.sum("count").over(Window.partitionBy(group_col)),
        }
    )
    is_target = F.array_contains(
        F.array(*[_contains_percentile(p) for p in percentiles.values()]), True
    )
    target_bands = materialize(
        histogram.filter(is_target).select(group_col, "band", "before", "total")
    )

    value_counts = (
        banded.join(target_bands, [group_col, "band"])
        .groupBy(group_col, "band", "before", "total", value_col)
        .count()
    )
    value_counts = value_counts.withColumn(
        "before", F.col("before") + _count_before([group_col, "band"], value_col)
    )
    agg_exprs = [
        F.max(F.when(_contains_percentile(p), F.col(value_col))).alias(name)
        for name, p in percentiles.items()
    ]
    return value_counts.groupBy(group_col).agg(*agg_exprs)


def _count_before(group_cols: list[str], order: str) -> Column:
    return F.sum("count").over(Window.partitionBy(*group_cols).orderBy(order)) - F.col(
        "count"
    )


def _contains_percentile(percentile: int) -> Column:
    """Return whether the percentile's rank is between ``before + 1`` and ``before + count``, inclusive."""
    rank = ceil_div(F.col("total") * percentile, 100)
    return rank.between(F.col("before") + 1, F.col("before") + F.col("count"))

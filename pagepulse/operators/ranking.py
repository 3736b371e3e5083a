"""Top-N rows per group.

Spark applies a limit of up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000) inside each
task before the shuffle, so a skewed group shuffles at most that many rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.functions.columns import ColumnOrName


def top_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def greatest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` for each key. Nulls compare less than any value."""
    return top_per_group(rows, key, [F.desc(name) for name in order], 1, "_place").drop(
        "_place"
    )


def least_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the least ``order`` for each key. Nulls compare less than any value."""
    return top_per_group(rows, key, order, 1, "_place").drop("_place")

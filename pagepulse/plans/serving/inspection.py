"""Inspect table rows in stored order to verify a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.times import descending_time_key
from pagepulse.operators.joins import union_by_name
from pagepulse.operators.ordered import Ordering
from pagepulse.operators.ranking import top_per_group
from pagepulse.schemas import BUCKETED_PAGE, PAGE
from pagepulse.sources.datasets import read_table
from pagepulse.sources.keyed_table import TableSpec
from pagepulse.sources.store import PAGES_BY_ID, PAGES_BY_TIME

PREVIEW_ROWS = 10


def read_hour_bucket(pages: DataFrame, date_hour: str) -> DataFrame:
    """Return the numbered rows of one hour bucket, ordered by user and then newest first."""
    ordering = Ordering(
        ["date_hour"], ["user_id", descending_time_key("created_at"), "page_id"]
    )
    bucket = ordering.sliced(pages.filter(F.col("date_hour") == date_hour))
    return ordering.numbered(bucket, "place").select("place", *BUCKETED_PAGE.names)


def preview(df: DataFrame, spec: TableSpec, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``limit`` rows in key order, adding ``table_name`` and ``place``."""
    first_rows = (
        df.orderBy(spec.stored_order())
        .limit(limit)
        .withColumn("table_name", F.lit(spec.name))
    )
    return top_per_group(first_rows, ["table_name"], spec.stored_order(), limit)


def hour_bucket_rows(
    spark: SparkSession, data_dir: str, date_hour: str = "2024-12-01-14"
) -> DataFrame:
    """Read all rows of one hour bucket in stored order.

    Rows are filtered on the stored ``date_hour``, regardless of ``created_at``. ``place`` is the row number.
    """
    return read_hour_bucket(read_table(spark, data_dir, "pages_by_time"), date_hour)


def table_preview(
    spark: SparkSession, data_dir: str, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Show the first rows of each stored table.

    Rows are selected in key order, so the preview is deterministic across loads of the same data.
    """
    previews = [
        preview(read_table(spark, data_dir, spec.name), spec, limit)
        for spec in (PAGES_BY_ID, PAGES_BY_TIME)
    ]
    return union_by_name(previews).select(
        "table_name", "place", "date_hour", *PAGE.names
    )

"""Move rows that a cleaner bucketed in the wrong time zone to their correct UTC hour buckets."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.times import hour_bucket
from pagepulse.operators.joins import broadcast_if_small, union_by_name
from pagepulse.plans.serving.lookups import FILING_ORDER
from pagepulse.schemas import BUCKETED_PAGE, STRING, TIMESTAMP, merge_schemas, record
from pagepulse.sources.datasets import read_table
from pagepulse.sources.keyed_table import KeyedTable
from pagepulse.sources.store import PAGES_BY_TIME, PAGES_BY_USER, mask_version_columns
from pagepulse.sources.workspace import materialize, work_folder

CREATION_KEY = list(PAGES_BY_USER.key)
# The hour-bucketed table with two extra columns that its other readers ignore.
REBUCKETED_SPEC = replace(
    PAGES_BY_TIME,
    columns=merge_schemas(BUCKETED_PAGE, record(written_at=TIMESTAMP, outcome=STRING)),
)


def rebucket_rows(pages: DataFrame) -> DataFrame:
    """Return one row per page creation, in its UTC hour bucket, with the most recently written values.

    Only creations with a misbucketed row are aggregated. All others have a single row, which passes through.
    """
    is_misbucketed = F.col("date_hour") != hour_bucket("created_at")
    affected_keys = materialize(
        pages.filter(is_misbucketed).select(CREATION_KEY).distinct()
    )
    affected_keys = broadcast_if_small(affected_keys, affected_keys.count())
    latest = F.max(F.struct(*FILING_ORDER, *PAGES_BY_TIME.value_names))
    outcome = F.when(F.bool_and(is_misbucketed), "moved").otherwise("merged")
    rebucketed = (
        pages.join(affected_keys, CREATION_KEY, "left_semi")
        .groupBy(CREATION_KEY)
        .agg(latest.alias("last"), outcome.alias("outcome"))
        .select(*CREATION_KEY, "last.*", "outcome")
        .withColumn("date_hour", hour_bucket("created_at"))
    )
    return union_by_name(
        [
            rebucketed,
            pages.join(affected_keys, CREATION_KEY, "left_anti").withColumn(
                "outcome", F.lit("kept")
            ),
        ]
    )


def rebuild_pages_by_time(pages: DataFrame, root: str) -> DataFrame:
    """Overwrite ``pages_by_time`` under ``root`` with the rebucketed rows and read it back."""
    table = KeyedTable(pages.sparkSession, root, REBUCKETED_SPEC).create()
    table.replace(mask_version_columns(rebucket_rows(pages), order=()))
    return table.versions().select(*REBUCKETED_SPEC.key, *REBUCKETED_SPEC.value_names)


def refile_hour_buckets(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Move misbucketed rows of the hour-bucketed table to their UTC hour and return the repaired table.

    A page creation is ``kept`` if none of its rows were misbucketed, ``moved`` if all were, and ``merged`` otherwise.
    """
    return rebuild_pages_by_time(
        read_table(spark, data_dir, "pages_by_time"),
        f"{work_folder(spark, work_dir)}/store",
    )

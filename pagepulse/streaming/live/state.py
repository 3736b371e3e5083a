"""Stateful operators for streams in update mode.

These are aggregations, so each task partially aggregates its duplicates before the shuffle. ``dropDuplicates``
would send every row of a hot key to one task. In a stream, ``current_timestamp`` is the batch
timestamp, which is checkpointed with the offsets, so it identifies the batch even on replay.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _with_batch_time(df: DataFrame) -> DataFrame:
    return df.withColumn("batch_time", F.current_timestamp())


def sightings(
    df: DataFrame, key_columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each fully non-null key in a batch, with an ``is_new`` flag and aggregates over all batches."""
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        _with_batch_time(df.dropna(subset=list(key_columns)))
        .groupBy(*key_columns)
        .agg(is_new.alias("is_new"), *aggregates)
    )


def deduplicate_stream(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Emit each fully non-null key once, in the first batch that contains it."""
    return sightings(df, key_columns).filter("is_new").drop("is_new")


def running_min_by_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Emit each key's minimum row by ``order`` whenever a batch contains a new minimum."""
    value_columns = [name for name in df.columns if name != key and name not in order]
    row = F.struct(*order, "batch_time", *value_columns)
    min_rows = (
        _with_batch_time(df)
        .groupBy(key)
        .agg(F.min(row).alias("least"))
        .select(key, "least.*")
    )
    return min_rows.filter(F.col("batch_time") == F.current_timestamp()).drop(
        "batch_time"
    )

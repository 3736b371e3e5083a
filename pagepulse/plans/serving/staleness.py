"""Replay lookups against the state of the store as of each request.

Joining requests to pages would produce a Cartesian product for each hot key. Instead, creations, writes and requests
are unioned into one timeline per query key, and each request reads the running totals at its timestamp.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.operators.joins import prepare_skew_join, union_by_name
from pagepulse.operators.ordered import Ordering
from pagepulse.session import shuffle_partitions
from pagepulse.sources.datasets import read_table
from pagepulse.sources.events import parse_clean_events
from pagepulse.sources.workspace import materialize

# Maps each replayed endpoint to its lookup parameter.
ENDPOINT_PARAMETERS = {"pages_by_user": "user_id", "domain_count": "domain"}
# Deltas have a null request id, so they sort before requests with the same timestamp.
TIMELINE_ORDER = Ordering(["question"], ["at", "request_id"])
# Each task holds its pages in memory, so the partition count scales with the number of writes.
WRITES_PER_TASK = 250_000


def _query_key(endpoint: str) -> Column:
    return F.struct(
        F.lit(endpoint).alias("endpoint"),
        F.col(ENDPOINT_PARAMETERS[endpoint]).alias("key"),
    )


def _page_visibility(writes: DataFrame, write_count: int) -> DataFrame:
    """Return one row per query key and page, with the earliest write time as ``visible_at``."""
    page_key = ["created_at", "page_id"]
    num_partitions = max(
        shuffle_partitions(writes.sparkSession),
        math.ceil(write_count / WRITES_PER_TASK),
    )
    return (
        writes.dropna(subset=page_key)
        # A single shuffle covers all query keys and distributes a hot key's pages across all partitions.
        .repartition(num_partitions, *page_key)
        .withColumn(
            "question", F.explode(F.array(*map(_query_key, ENDPOINT_PARAMETERS)))
        )
        .filter("question.key IS NOT NULL")
        .groupBy("question", *page_key)
        .agg(F.min("written_at").alias("visible_at"))
    )


def _visibility_deltas(pages: DataFrame, request_events: DataFrame) -> DataFrame:
    """Compute served and missing page deltas, and the latest visibility time, per requested key and timestamp."""
    # If a page was written before its creation time, both of its deltas take the write timestamp.
    missing_delta = [F.least("created_at", "visible_at"), F.lit(0), F.lit(1)]
    visible_delta = [F.col("visible_at"), F.lit(1), F.lit(-1)]
    page_deltas = F.stack(F.lit(2), *missing_delta, *visible_delta).alias(
        "at", "served", "missing"
    )
    # Drop deltas after the last request, which no request sees. Merge those before the first, which all requests see.
    first_request_at, last_request_at = (
        request_events.agg(agg_func("at")).scalar() for agg_func in (F.min, F.max)
    )
    event_time = F.col("at")
    deltas = (
        pages.select("question", "visible_at", page_deltas)
        .filter(event_time.isNull() | (event_time <= last_request_at))
        .withColumn(
            "at",
            F.when(event_time < first_request_at, first_request_at).otherwise(
                event_time
            ),
        )
        .groupBy("question", "at")
        .agg(
            F.sum("served").alias("served"),
            F.sum("missing").alias("missing"),
            F.max("visible_at").alias("due_at"),
        )
    )
    # A shuffle hash join streams a hot key's deltas, whereas a sort-merge join would sort them in one task.
    query_keys = prepare_skew_join(request_events.select("question").distinct()).hint(
        "shuffle_hash"
    )
    # Avoid a semi join: Spark could push it below the aggregations, putting all pages of a key in one task.
    return deltas.join(query_keys, "question").repartition("question", "at")


def replay_lookups(
    writes: DataFrame, requests: DataFrame, write_count: int | None = None
) -> DataFrame:
    """Count the pages that were visible, and those created but not yet visible, as of each user or domain request.

    A page is visible from its earliest ``written_at``. ``write_count`` only determines the number of partitions.
    If it is omitted, ``writes`` is counted.
    """
    pages = _page_visibility(
        writes, writes.count() if write_count is None else write_count
    )
    query_key = F.coalesce(
        *[
            F.when(F.col("endpoint") == endpoint, _query_key(endpoint))
            for endpoint in ENDPOINT_PARAMETERS
        ]
    )
    supported_requests = requests.filter(F.col("endpoint").isin(*ENDPOINT_PARAMETERS))
    request_events = supported_requests.select(
        "request_id", query_key.alias("question"), F.col("requested_at").alias("at")
    )
    timeline = TIMELINE_ORDER.sliced(
        materialize(
            union_by_name([request_events, _visibility_deltas(pages, request_events)])
        )
    )
    totals = TIMELINE_ORDER.with_running(
        timeline,
        sums={"served_pages": "served", "missing_pages": "missing"},
        maxima={"last_due_at": "due_at"},
    )
    return totals.dropna(subset="request_id").select(
        "request_id",
        "question.endpoint",
        "served_pages",
        "missing_pages",
        F.when(F.col("missing_pages") > 0, F.col("last_due_at")).alias("complete_at"),
    )


def stale_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which user and domain lookups returned stale results that omitted existing pages.

    Write times come from both the stored table and the processed log. ``complete_at`` is when the last missing
    page became visible. Null and unknown keys have counts of 0.
    """
    stored_pages, log = (
        read_table(spark, data_dir, name) for name in ("pages_by_time", "processed_log")
    )
    writes = union_by_name(
        [
            stored_pages,
            parse_clean_events(log).withColumnRenamed("logged_at", "written_at"),
        ]
    )
    # Count the inputs, since counting ``writes`` would parse the log a second time.
    return replay_lookups(
        writes,
        read_table(spark, data_dir, "api_requests"),
        stored_pages.count() + log.count(),
    )

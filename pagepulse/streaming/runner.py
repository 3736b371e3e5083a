"""Helpers for starting and awaiting streaming queries."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pagepulse.session import preferred_settings

POLL_SECONDS = 1
# The trigger interval in follow mode, such as "1 minute". Longer intervals produce fewer files.
TRIGGER_INTERVAL_SETTING = "spark.pagepulse.triggerInterval"

QueryStarter = Callable[[], StreamingQuery]


def start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, follow: bool
) -> StreamingQuery:
    """Start or resume a streaming query with ``checkpoint`` as its checkpoint location.

    With ``follow``, it runs until stopped. Otherwise it terminates after processing the available data.
    """
    writer = writer.queryName(checkpoint).option("checkpointLocation", checkpoint)
    if follow:
        writer = writer.trigger(
            processingTime=spark.conf.get(TRIGGER_INTERVAL_SETTING, "0 seconds")
        )
    else:
        writer = writer.trigger(availableNow=True)
    with preferred_settings(spark):
        return writer.start()


def batch_name(spark: SparkSession, batch_id: int) -> str | None:
    """Return a batch name that is stable across restarts and unique across queries. Call inside ``foreachBatch``."""
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return query_id and f"{query_id}-{batch_id}"


def run_streams(starters: Sequence[QueryStarter], follow: bool) -> None:
    """Run streaming queries concurrently. If one fails, stop the others and raise its error.

    Without ``follow``, they also stop once each has caught up, so list producers before consumers.
    """
    with ExitStack() as stack:
        queries = []
        for start in starters:
            queries.append(start())
            stack.callback(queries[-1].stop)
        if follow:
            while not any(query.awaitTermination(POLL_SECONDS) for query in queries):
                continue
        else:
            for query in queries:
                query.processAllAvailable()

"""Traffic metrics for the query service, used for capacity planning and estimating cache hit rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.times import hour_start
from pagepulse.sources.datasets import read_table

REQUEST_PARAMETERS = ("user_id", "domain", "page_id", "from_hour", "to_hour")


def measure_traffic(requests: DataFrame) -> DataFrame:
    """Compute the request count, distinct query count and repeat rate per endpoint and UTC hour.

    A query is identified by its raw parameter values, without normalization.
    """
    query_counts = requests.groupBy(
        "endpoint", hour_start("requested_at").alias("hour_start"), *REQUEST_PARAMETERS
    ).count()
    return query_counts.groupBy("endpoint", "hour_start").agg(
        F.sum("count").alias("requests"),
        F.count("*").alias("questions"),
        F.max("count").alias("top_question_requests"),
        (1 - F.count("*") / F.sum("count")).alias("repeat_share"),
    )


def request_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the hourly load on each endpoint and the share of repeated queries.

    ``repeat_share`` is the hit rate that a cache cleared every hour could achieve.
    """
    return measure_traffic(read_table(spark, data_dir, "api_requests"))

"""Measure the lag from event creation to the input log and to the store, in microseconds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.times import HOUR, hour_start, to_micros, micros_between
from pagepulse.operators.percentiles import exact_percentiles
from pagepulse.sources.datasets import read_table
from pagepulse.sources.events import parse_raw_events, with_parsed_time

WRITE_LAG_PERCENTILES = {"p50_us": 50, "p95_us": 95, "p99_us": 99}
LATE_THRESHOLD = HOUR

ARRIVAL_LAG_QUANTILES = {"p50_us": 0.5, "p90_us": 0.9, "p99_us": 0.99}
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def measure_write_lag(pages: DataFrame) -> DataFrame:
    """Compute exact percentiles of the lag from creation to storage, per write hour."""
    lag = F.col("lag")
    lags = pages.select(
        hour_start("written_at").alias("hour_start"),
        micros_between("created_at", "written_at").alias("lag"),
    )
    totals = lags.groupBy("hour_start").agg(
        F.count("*").alias("written_rows"),
        F.max(lag).alias("max_us"),
        F.count_if(lag > to_micros(LATE_THRESHOLD)).alias("late_rows"),
        F.count_if(lag < 0).alias("early_rows"),
    )
    hourly_stats = totals.join(
        exact_percentiles(lags, "hour_start", "lag", WRITE_LAG_PERCENTILES),
        "hour_start",
    )
    return hourly_stats.select(
        "hour_start",
        "written_rows",
        *WRITE_LAG_PERCENTILES,
        "max_us",
        "late_rows",
        "early_rows"
    )


def estimate_arrival_lag(input_log: DataFrame) -> DataFrame:
    """Estimate per-domain quantiles of the lag from creation to the input log, using mergeable sketches."""
    events = with_parsed_time(parse_raw_events(input_log)).dropna(
        subset=["domain", "created_at"]
    )
    lag = micros_between("created_at", "logged_at")
    quantiles = F.percentile_approx(
        lag, list(ARRIVAL_LAG_QUANTILES.values()), QUANTILE_ACCURACY
    )
    domain_stats = events.groupBy("domain").agg(
        F.count("*").alias("records"), quantiles.alias("quantiles")
    )
    quantile_cols = [
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(ARRIVAL_LAG_QUANTILES)
    ]
    return domain_stats.select("domain", "records", *quantile_cols)


def write_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the store's freshness with exact percentiles of the write lag per hour.

    ``late_rows`` took more than an hour, so the first report for their hour may have missed them.
    ``early_rows`` have a negative lag, which indicates clock skew.
    """
    return measure_write_lag(read_table(spark, data_dir, "pages_by_time"))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long events take to reach the input log, per domain.

    Use this to find sites that deliver late. Each quantile's rank error is at most 0.1% of the domain's records.
    """
    return estimate_arrival_lag(read_table(spark, data_dir, "input_log"))

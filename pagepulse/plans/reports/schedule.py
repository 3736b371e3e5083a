"""Coverage and data completeness of the scheduled report runs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagepulse.functions.times import (
    HOUR,
    hour_start,
    period_index,
    add_duration,
    utc_date,
)
from pagepulse.operators.joins import prepare_skew_join
from pagepulse.plans.reports.hourly import LAG_HOURS, WINDOW_HOURS
from pagepulse.sources.datasets import read_table


def with_window_bounds(runs: DataFrame) -> DataFrame:
    """Add the bounds of each run's reporting window."""
    end = add_duration(hour_start("started_at"), -LAG_HOURS * HOUR)
    return runs.withColumns(
        {"window_start": add_duration(end, -WINDOW_HOURS * HOUR), "window_end": end}
    )


def explode_window_hours(windows: DataFrame) -> DataFrame:
    """Explode each window into one row per ``hour_start``, turning a range join on creation time into an equi-join."""
    hours = [
        add_duration("window_start", offset * HOUR) for offset in range(WINDOW_HOURS)
    ]
    return windows.withColumn("hour_start", F.explode(F.array(*hours)))


def join_visible_pages(pages: DataFrame, run_hours: DataFrame) -> DataFrame:
    """Join each page to the runs that cover its creation hour and started at or after its write time."""
    joined = pages.withColumn("hour_start", hour_start("created_at")).join(
        prepare_skew_join(run_hours), "hour_start"
    )
    return joined.filter(F.col("written_at") <= F.col("started_at"))


def count_visible_pages(
    pages: DataFrame, run_hours: DataFrame, *group_cols: str
) -> DataFrame:
    """Like ``join_visible_pages``, but return a ``count`` per hour and ``group_cols`` instead of individual pages.

    Each page is counted once, for the first run it is visible to, and only the counts are replicated for later runs.
    Each hour must have at most one run per window.
    """
    run_starts = run_hours.groupBy("hour_start").agg(
        F.sort_array(F.collect_list("started_at")).alias("starts")
    )
    sorted_starts = [F.get("starts", i) for i in range(WINDOW_HOURS)]
    first_seen = F.coalesce(
        *[F.when(F.col("written_at") <= start, start) for start in sorted_starts]
    )
    counts = (
        pages.withColumn("hour_start", hour_start("created_at"))
        .join(prepare_skew_join(run_starts), "hour_start")
        .groupBy("hour_start", *group_cols, first_seen.alias("first_seen"))
        .count()
    )
    return counts.join(prepare_skew_join(run_hours), "hour_start").filter(
        F.col("first_seen") <= F.col("started_at")
    )


def measure_coverage(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Count missed rows per creation hour: those written after its latest run, or all rows if no run covered it."""
    coverage = (
        explode_window_hours(with_window_bounds(runs))
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("covering_runs"),
            F.max("started_at").alias("last_run_at"),
        )
    )
    is_missed = F.col("last_run_at").isNull() | (
        F.col("written_at") > F.col("last_run_at")
    )
    return (
        pages.withColumn("hour_start", hour_start("created_at"))
        .join(prepare_skew_join(coverage), "hour_start", "left")
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("stored_rows"),
            F.zeroifnull(F.max("covering_runs")).alias("covering_runs"),
            F.max("last_run_at").alias("last_run_at"),
            F.count_if(is_missed).alias("missed_rows"),
        )
    )


def measure_completeness_by_lag(pages: DataFrame) -> DataFrame:
    """Compute cumulative completeness per creation date and lag, in whole hours since the creation hour ended.

    Only lags at which new rows arrived appear in the result.
    """
    lag_hours = F.greatest(
        period_index("written_at", HOUR) - period_index("created_at", HOUR), F.lit(0)
    )
    activity_date = utc_date("created_at").alias("activity_date")
    lag_counts = pages.groupBy(activity_date, lag_hours.alias("wait_hours")).agg(
        F.count("*").alias("new_rows")
    )
    window_spec = Window.partitionBy("activity_date").orderBy("wait_hours")
    running_total = F.sum("new_rows").over(window_spec)
    total = F.sum("new_rows").over(
        window_spec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return lag_counts.withColumns(
        {"missing_rows": total - running_total, "completeness": running_total / total}
    )


def hour_settling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long an hour's data takes to arrive in the store, to help tune the report lag and window.

    For each creation date, ``completeness`` is the fraction of rows visible to a run ``wait_hours`` after
    the end of their creation hour.
    """
    return measure_completeness_by_lag(read_table(spark, data_dir, "pages_by_time"))


def report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows per hour that no report included, due to late arrival or missed runs.

    Hours with many ``missed_rows`` are good candidates for a report refresh.
    """
    return measure_coverage(
        read_table(spark, data_dir, "pages_by_time"),
        read_table(spark, data_dir, "report_runs"),
    )

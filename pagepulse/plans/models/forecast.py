"""Forecast each domain's hourly page creations for one day.

Each hour of the day is forecast by its weighted mean over all earlier days, with older and incomplete days
down-weighted. Outliers are clipped, since bursts do not recur at the same hour. That mean is noisy, so it is
shrunk towards a prior: the domain's daily volume distributed by the hourly profile of all domains combined.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagepulse.functions.times import (
    DAY,
    HOUR,
    as_utc,
    hour_of_day,
    period_index,
    period_start,
)
from pagepulse.plans.models.history import compute_completeness_weights
from pagepulse.sources.datasets import read_table
from pagepulse.sources.workspace import materialize

# Age at which a day's recency weight drops to one half. The weight never reaches zero.
HALF_LIFE_DAYS = 14
# Counts are clipped at this many Poisson standard deviations above their hour's median.
OUTLIER_DEVIATIONS = 3
# An hour's own mean and the prior get equal weight when its expected page count over the history equals this.
SHRINKAGE_PRIOR_PAGES = 100

DOMAIN_HOUR_KEY = ["domain", "hour"]


def forecast_day(pages: DataFrame, day: datetime | str) -> DataFrame:
    """Return the forecast, actual and previous-day counts per hour of ``day`` for each domain seen before it.

    Only pages created before that UTC day influence the forecast.
    """
    day_index = (as_utc(day) - datetime.fromtimestamp(0, UTC)).days
    age = (day_index - period_index("created_at", DAY)).alias("age")
    eligible_pages = pages.dropna(subset="domain").filter(
        F.col("created_at") < period_start(F.lit(day_index + 1), DAY)
    )
    counts = materialize(
        eligible_pages.groupBy(
            "domain", age, hour_of_day("created_at").alias("hour")
        ).count()
    )

    history = counts.filter(F.col("age") > 0)
    recency_weight = 1 / (1 + (F.col("age") / HALF_LIFE_DAYS) ** 2)
    day_weights = compute_completeness_weights(
        history.groupBy("age").agg(F.sum("count").alias("pages"))
    )
    day_weights = day_weights.select(
        "age", (F.col("recorded") * recency_weight).alias("weight")
    )
    total_weight = day_weights.agg(F.sum("weight")).first()[0] or 1.0

    grid = (
        history.select("domain")
        .distinct()
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )
    weighted_counts = grid.join(
        counts.join(day_weights, "age", "left"), DOMAIN_HOUR_KEY, "left"
    )
    hourly_stats = (
        weighted_counts.withColumn("clipped", _clip_outliers(total_weight))
        .groupBy(DOMAIN_HOUR_KEY)
        .agg(
            _count_at_age(0).alias("actual_pages"),
            _count_at_age(1).alias("naive_pages"),
            (
                F.zeroifnull(F.sum(F.col("weight") * F.col("clipped"))) / total_weight
            ).alias("usual"),
        )
    )

    global_profile = hourly_stats.groupBy("hour").agg(F.sum("usual").alias("common"))
    domain_window = Window.partitionBy("domain")
    prior = F.zeroifnull(
        F.sum("usual").over(domain_window)
        * F.try_divide("common", F.sum("common").over(domain_window))
    )
    estimates = hourly_stats.join(global_profile, "hour").withColumn("by_rhythm", prior)
    expected_pages = F.col("by_rhythm") * total_weight
    own_weight = expected_pages / (expected_pages + SHRINKAGE_PRIOR_PAGES)
    return estimates.select(
        "domain",
        period_start(F.col("hour") + day_index * 24, HOUR).alias("hour_start"),
        "actual_pages",
        "naive_pages",
        (own_weight * F.col("usual") + (1 - own_weight) * F.col("by_rhythm")).alias(
            "forecast_pages"
        ),
    )


def _count_at_age(age: int) -> Column:
    return F.zeroifnull(F.sum(F.when(F.col("age") == age, F.col("count"))))


def _clip_outliers(total_weight: float) -> Column:
    """Cap a day's count at a margin above the weighted median for its domain and hour. Missing days count as zero."""
    desc_window = Window.partitionBy(DOMAIN_HOUR_KEY).orderBy(F.desc("count"))
    exceeds_half_weight = F.sum("weight").over(desc_window) > total_weight / 2
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median = F.zeroifnull(
        F.max(F.when(exceeds_half_weight, F.col("count"))).over(full_window)
    )
    return F.least("count", median + OUTLIER_DEVIATIONS * F.sqrt(median + 1))


def domain_volume_forecast(
    spark: SparkSession, data_dir: str, day: datetime | str = "2024-12-01"
) -> DataFrame:
    """Forecast each domain's hourly page creations on ``day`` from the preceding days.

    Each row includes the actual count and the previous day's count, so forecast error can be measured.
    """
    return forecast_day(read_table(spark, data_dir, "pages_by_time"), day)

"""Daily anomaly scores per account, for detecting runaway bots.

Each user-day has five count signals covering creation rate, domains and titles. Each is log-transformed
and converted to z-scores against the account's own history and against its peers (accounts with the same
date and bot flag). Only positive z-scores count. The score is the geometric mean of the two L2 norms, so
a consistently busy bot and a human with one active day both score low: a high score requires both deviations.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from pagepulse.functions.times import MINUTE, period_index, utc_date
from pagepulse.functions.titles import looks_generated
from pagepulse.operators.joins import prepare_skew_join
from pagepulse.plans.models.history import compute_completeness_weights
from pagepulse.sources.datasets import read_table
from pagepulse.sources.workspace import materialize

SIGNALS = ("pages", "peak_pages", "domains", "new_domain_pages", "generated_titles")
PEAK_INTERVAL = 10 * MINUTE
# Weight of the peer-group prior, in days of account history. New accounts rely on the prior alone.
PRIOR_DAYS = 0.5
# Lower bound on the standard deviation, on the log scale.
MIN_STDDEV = 0.5
ALERT_THRESHOLD = 4.0

USER_DAY_KEY = ["user_id", "activity_date"]
PEER_GROUP_KEY = ["activity_date", "is_flagged"]


def compute_daily_signals(pages: DataFrame) -> DataFrame:
    """Compute the ``SIGNALS`` per user and UTC day, and whether any page had a bot flag.

    ``peak_pages`` is the highest count in a ten-minute tumbling window. ``new_domain_pages`` counts pages on
    domains new to the account, with prior use weighted by the earlier days' completeness (``recorded``).
    """
    dated = pages.withColumn("activity_date", utc_date("created_at"))
    interval_counts = dated.groupBy(
        *USER_DAY_KEY, period_index("created_at", PEAK_INTERVAL)
    ).agg(
        F.count_if("is_bot").alias("flagged"),
        F.count("*").alias("made"),
        F.count_if(looks_generated("page_title")).alias("generated"),
    )
    volume_signals = interval_counts.groupBy(USER_DAY_KEY).agg(
        (F.sum("flagged") > 0).alias("is_flagged"),
        F.sum("made").alias("pages"),
        F.max("made").alias("peak_pages"),
        F.sum("generated").alias("generated_titles"),
    )

    day_weights = compute_completeness_weights(
        dated.groupBy("activity_date").agg(F.count("*").alias("pages"))
    )
    domain_counts = (
        dated.groupBy(*USER_DAY_KEY, "domain")
        .count()
        .join(day_weights, "activity_date")
    )
    novelty = 1 - F.zeroifnull(
        F.max("recorded").over(_prior_days_window("user_id", "domain"))
    )
    domain_counts = domain_counts.withColumn(
        "novel",
        F.when(F.col("domain").isNotNull(), novelty * F.col("count")).otherwise(0),
    )
    domain_signals = domain_counts.groupBy(USER_DAY_KEY).agg(
        F.max("recorded").alias("recorded"),
        F.count("domain").alias("domains"),
        F.round(F.sum("novel")).cast("long").alias("new_domain_pages"),
    )
    return volume_signals.join(domain_signals, USER_DAY_KEY).select(
        *USER_DAY_KEY, "recorded", "is_flagged", *SIGNALS
    )


def _prior_days_window(*partition_cols: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy("activity_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def score_daily_anomalies(
    pages: DataFrame, alert_score: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return each user-day with its own and peer z-score norms, anomaly score and main signal.

    ``is_unusual`` is only set after the first complete day of data, since until then every account looks new.
    """
    daily_signals = materialize(compute_daily_signals(pages))
    peer_stats = daily_signals.groupBy(PEER_GROUP_KEY).agg(
        *[F.avg(F.log1p(name)).alias(f"{name}_mean") for name in SIGNALS],
        *[F.var_pop(F.log1p(name)).alias(f"{name}_variance") for name in SIGNALS],
    )
    history_window = _prior_days_window("user_id")
    history_days = F.zeroifnull(F.sum("recorded").over(history_window))
    # For accounts with less than one full day of history, fill the remainder with the peer mean.
    peer_weight = F.greatest(1 - history_days, F.lit(0.0))

    def weighted_sum(value: Column) -> Column:
        return F.zeroifnull(F.sum(F.col("recorded") * value).over(history_window))

    deviation_cols = {"history_days": F.round(history_days).cast("long")}
    for name in SIGNALS:
        log_value = F.log1p(name)
        peer_mean = F.col(f"{name}_mean")
        peer_variance = F.col(f"{name}_variance")
        total = weighted_sum(log_value)
        sum_sq_deviations = F.greatest(
            weighted_sum(log_value**2) - F.try_divide(total**2, history_days),
            F.lit(0.0),
        )
        own_mean = (total + peer_weight * peer_mean) / (history_days + peer_weight)
        own_variance = (sum_sq_deviations + PRIOR_DAYS * peer_variance) / (
            history_days + PRIOR_DAYS
        )
        deviation_cols[f"{name}_own"] = _positive_z_score(
            log_value, own_mean, own_variance
        )
        deviation_cols[f"{name}_peer"] = _positive_z_score(
            log_value, peer_mean, peer_variance
        )
    z_scores = daily_signals.join(
        prepare_skew_join(peer_stats), PEER_GROUP_KEY
    ).withColumns(deviation_cols)

    own_norm, peer_norm = (
        _l2_norm(F.col(f"{name}_{baseline}") for name in SIGNALS)
        for baseline in ("own", "peer")
    )
    signal_scores = [
        F.struct(
            F.col(f"{name}_own") * F.col(f"{name}_peer"), F.lit(name).alias("name")
        )
        for name in SIGNALS
    ]
    scored = z_scores.withColumns(
        {
            "own_departure": own_norm,
            "peer_departure": peer_norm,
            "score": F.sqrt(own_norm * peer_norm),
        }
    )
    first_complete_day = (
        daily_signals.filter("recorded >= 0.5").agg(F.min("activity_date")).scalar()
    )
    return scored.select(
        *USER_DAY_KEY,
        "is_flagged",
        *SIGNALS,
        "history_days",
        "own_departure",
        "peer_departure",
        "score",
        F.when(F.col("score") > 0, F.greatest(*signal_scores)["name"]).alias(
            "main_signal"
        ),
        (
            (F.col("score") >= alert_score)
            & (F.col("activity_date") > first_complete_day)
        ).alias("is_unusual"),
    )


def _positive_z_score(value: Column, mean: Column, variance: Column) -> Column:
    return F.greatest(value - mean, F.lit(0.0)) / F.greatest(
        F.sqrt(variance), F.lit(MIN_STDDEV)
    )


def _l2_norm(components: Iterable[Column]) -> Column:
    return F.sqrt(sum(component**2 for component in components))


def unusual_creators(
    spark: SparkSession, data_dir: str, alert_score: float = ALERT_THRESHOLD
) -> DataFrame:
    """Score each account's daily activity by how far it deviates from its own history and from its peers.

    Rows marked ``is_unusual`` are likely runaway bots, and ``main_signal`` names the top contributing signal.
    """
    return score_daily_anomalies(
        read_table(spark, data_dir, "pages_by_time"), alert_score
    )

"""Evaluate models on held-out data and on synthetic data with known structure."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagepulse.plans.models.anomalies import score_daily_anomalies, unusual_creators
from pagepulse.plans.models.bots import bot_classifier, score_accounts
from pagepulse.plans.models.forecast import domain_volume_forecast, forecast_day
from pagepulse.plans.models.segments import (
    FEATURE_COLUMNS,
    creator_segments,
    segment_creators,
)
from pagepulse.plans.models.templates import discover_templates, title_templates
from pagepulse.sources.datasets import read_table
from tests.support.odd_tables import odd_tables
from tests.support.rows import utc_time, collect_dicts, make_df, page, collect_tuples


def test_bot_classifier_meets_auc_threshold_on_test_split(spark, large_sample_dir):
    held_out = collect_tuples(
        bot_classifier(spark, large_sample_dir).filter("data_split = 'test'"),
        "label",
        "bot_score",
    )
    bot_scores, human_scores = (
        np.array([score for label, score in held_out if label == is_bot])
        for is_bot in (True, False)
    )
    assert min(len(bot_scores), len(human_scores)) >= 30
    roc_auc = (np.sign(bot_scores[:, None] - human_scores).mean() + 1) / 2
    assert roc_auc >= 0.85


def test_activity_pattern_alone_identifies_held_out_and_unlabelled_bots(spark):
    rng, pages = Random(1), []
    for user in range(90):
        is_bot = user % 3 == 0
        # Both classes have the same names, titles and volume. Only bots are active at all hours.
        for _ in range(rng.randint(8, 16)):
            created_at = utc_time("00:00") + timedelta(
                minutes=rng.randrange(1440 if is_bot else 150)
            )
            pages.append(
                page(
                    len(pages),
                    created_at,
                    user,
                    user_name="Name",
                    is_bot=is_bot if user < 80 else None,
                )
            )
    unseen_rows = collect_dicts(
        score_accounts(make_df(spark, pages, "pages_by_time")).filter(
            "data_split != 'train'"
        )
    )
    assert {row["data_split"] for row in unseen_rows} == {"test", "unlabelled"}
    assert all(
        (row["bot_score"] > 0.5) == (int(row["user_id"]) % 3 == 0)
        for row in unseen_rows
    )


def test_held_out_labels_do_not_leak_into_scores(spark, odd_dir):
    pages_df = read_table(spark, odd_dir, "pages_by_time")
    is_held_out = F.col("user_id").rlike("[05]$")
    labelled_as_bots, labelled_as_humans = (
        collect_dicts(
            score_accounts(
                pages_df.withColumn(
                    "is_bot", F.when(is_held_out, label).otherwise(F.col("is_bot"))
                )
            )
        )
        for label in (True, False)
    )
    scores = {row["user_id"]: row["bot_score"] for row in labelled_as_bots}
    assert scores.keys() == {row["user_id"] for row in odd_tables()["pages_by_time"]}
    assert len(set(scores.values())) > 1 and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert {
        row["user_id"]: row["bot_score"] for row in labelled_as_humans
    } == pytest.approx(scores, abs=1e-9)


def test_users_are_scored_when_training_set_has_one_class(spark):
    user_labels = [("1", False), ("1", None), ("15", True), ("15", False), ("20", None)]
    pages = [
        page(page_id, user_id=user, is_bot=label)
        for page_id, (user, label) in enumerate(user_labels)
    ]
    assert collect_tuples(score_accounts(make_df(spark, pages, "pages_by_time"))) == [
        ("1", "train", False, 1 / 3),
        ("15", "test", True, 1 / 3),
        ("20", "unlabelled", None, 1 / 3),
    ]


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_sample_dir):
    rows = collect_tuples(
        domain_volume_forecast(spark, large_sample_dir),
        "actual_pages",
        "naive_pages",
        "forecast_pages",
    )
    actual, naive, forecast = np.array(rows).T
    assert ((forecast - actual) ** 2).sum() <= 0.9 * ((naive - actual) ** 2).sum()


def test_forecast_captures_daily_seasonality_and_ignores_spike(spark):
    hourly_counts = {hour: 2 + 6 * (8 <= hour < 18) for hour in range(24)}
    hour_offsets = [
        24 * day + hour
        for day in range(-5, 1)
        for hour, count in hourly_counts.items()
        for _ in range(count)
    ]
    hour_offsets += 300 * [-21]
    pages = [
        page(page_id, utc_time("00:00") + timedelta(hours=hour))
        for page_id, hour in enumerate(hour_offsets)
    ]
    for row in collect_dicts(
        forecast_day(make_df(spark, pages, "pages_by_time"), "2024-12-01")
    ):
        assert row["actual_pages"] == hourly_counts[row["hour_start"].hour]
        assert row["forecast_pages"] == pytest.approx(row["actual_pages"], abs=1.5)


def make_constant_rate_pages(days: range, per_hour: int = 5) -> list[dict]:
    hour_offsets = [
        24 * day + hour for day in days for hour in range(24) for _ in range(per_hour)
    ]
    return [
        page(f"{hour}-{index}", utc_time("00:00") + timedelta(hours=hour))
        for index, hour in enumerate(hour_offsets)
    ]


@pytest.mark.parametrize(
    "pages",
    [
        make_constant_rate_pages(range(-6, 0))
        + [page(page_id, "2024-11-28 03:00") for page_id in range(2400)],
        make_constant_rate_pages(range(-6, 0))
        + make_constant_rate_pages(range(-3, -2), per_hour=100),
        make_constant_rate_pages(range(-31, -28)),
        make_constant_rate_pages(range(-6, 0))
        + [page(day, utc_time("00:00") - timedelta(days=day)) for day in range(7, 20)],
    ],
    ids=[
        "a burst hour",
        "a 20-fold day",
        "only old history",
        "many days of stray rows",
    ],
)
def test_forecast_stays_near_typical_volume(spark, pages):
    forecasts = collect_tuples(
        forecast_day(make_df(spark, pages, "pages_by_time"), "2024-12-01"),
        "forecast_pages",
    )
    assert forecasts == 24 * [(pytest.approx(5, abs=1.5),)]


def test_forecast_has_exact_counts_and_no_target_leakage(spark, odd_dir):
    pages_df = read_table(spark, odd_dir, "pages_by_time")
    start_of_hour = {"minute": 0, "second": 0, "microsecond": 0}
    counts = Counter(
        (row["domain"], row["created_at"].replace(**start_of_hour))
        for row in odd_tables()["pages_by_time"]
    )
    rows = collect_tuples(forecast_day(pages_df, "2024-12-01"))
    history_only_rows = collect_tuples(
        forecast_day(
            pages_df.filter(F.col("created_at") < utc_time("00:00")), "2024-12-01"
        )
    )

    assert len(rows) == 24 * len(
        {
            domain
            for domain, hour in counts
            if domain is not None and hour < utc_time("00:00")
        }
    )
    for (domain, hour, actual, naive, forecast), (*_, history_only_forecast) in zip(
        rows, history_only_rows, strict=True
    ):
        assert (actual, naive) == (
            counts[domain, hour],
            counts[domain, hour - timedelta(days=1)],
        )
        assert 0 <= forecast < math.inf and forecast == pytest.approx(
            history_only_forecast
        )


def test_segments_are_compact_and_stable(spark, large_sample_dir):
    rows = np.array(
        collect_tuples(
            creator_segments(spark, large_sample_dir), "segment", *FEATURE_COLUMNS
        )
    )
    segments, features = rows[:, 0], np.log1p(rows[:, 1:])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.3 * (features**2).sum()
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


def test_segmentation_recovers_five_synthetic_creator_profiles(spark):
    # Each profile is (page count, domain count, active hours).
    profiles = [(1, 1, 1), (10, 10, 1), (20, 1, 20), (60, 1, 1), (120, 12, 40)]
    pages = []
    for profile_id, (num_pages, num_domains, active_hours) in enumerate(profiles):
        for user in range(6):
            for index in range(num_pages + num_pages * user // 20):
                created_at = utc_time("00:00") + timedelta(hours=index % active_hours)
                pages.append(
                    page(
                        len(pages),
                        created_at,
                        f"{profile_id}-{user}",
                        domain=f"site{index % num_domains}",
                    )
                )
    segments = collect_tuples(
        segment_creators(make_df(spark, pages, "pages_by_time")), "user_id", "segment"
    )
    assert segments == [
        (f"{profile_id}-{user}", profile_id)
        for profile_id in range(5)
        for user in range(6)
    ]


def test_segment_features_match_brute_force(spark, odd_dir):
    activity_by_user = defaultdict(list)
    for row in odd_tables()["pages_by_time"]:
        activity_by_user[row["user_id"]].append(
            (row["domain"], f"{row['created_at']:%Y-%m-%d-%H}")
        )
    assert collect_tuples(
        creator_segments(spark, odd_dir), "user_id", *FEATURE_COLUMNS
    ) == sorted(
        (
            user,
            len(rows),
            len({domain for domain, _ in rows} - {None}),
            len({hour for _, hour in rows}),
        )
        for user, rows in activity_by_user.items()
    )


@pytest.mark.parametrize("users, segments", [("abc", [0, 0, 0]), ("abcc", [0, 0, 1])])
def test_segmentation_handles_fewer_points_than_segments(spark, users, segments):
    pages_df = make_df(
        spark,
        [page(page_id, user_id=user) for page_id, user in enumerate(users)],
        "pages_by_time",
    )
    assert collect_tuples(segment_creators(pages_df), "user_id", "segment") == list(
        zip("abc", segments)
    )


def test_discovers_known_templates_in_synthetic_titles(spark):
    rng = Random(1)

    def render_title(pattern: str) -> str:
        return pattern.format(
            word="".join(rng.choices(ascii_lowercase, k=6)), number=rng.randrange(10**6)
        )

    templates = [
        "File:{word}_scan_{number}.png",
        "Item_{number}",
        "{word}_(river)",
        "{word}_(village)",
    ]
    user_patterns = [
        (f"bot {index}", template)
        for index, template in enumerate(templates)
        for _ in range(40)
    ]
    user_patterns += [(f"person {index}", "{word}_{word}") for index in range(60)]
    pages = [
        page(page_id, user_id=user, page_title=render_title(pattern))
        for page_id, (user, pattern) in enumerate(user_patterns)
    ]
    result_df = discover_templates(make_df(spark, pages, "pages_by_time"))
    assert collect_tuples(result_df, "user_id", "pattern", "is_template") == sorted(
        (user, pattern, pattern in templates) for user, pattern in user_patterns
    )


def test_every_page_gets_pattern_with_correct_page_count(spark, odd_dir):
    rows = collect_dicts(title_templates(spark, odd_dir))
    pattern_counts = Counter(row["pattern"] for row in rows)
    assert len(rows) == len(odd_tables()["pages_by_time"])
    for row in rows:
        if row["page_title"] is None:
            assert (row["pattern"], row["is_template"]) == (None, False)
        else:
            assert row["pattern_pages"] == pattern_counts[row["pattern"]]
    assert {
        row["pattern"] for row in rows if (row["page_title"] or "").startswith("Item_")
    } == {"Item_{number}"}


def test_flags_activity_spike_but_not_steady_bot_or_active_human(spark):
    pages = []

    def add_pages(
        user: str,
        day: int,
        count: int,
        interval_seconds: int,
        title: str,
        domains: int = 1,
        **overrides,
    ) -> None:
        for index in range(count):
            created_at = utc_time("2024-11-20 00:00") + timedelta(
                days=day, seconds=index * interval_seconds
            )
            pages.append(
                page(
                    len(pages),
                    created_at,
                    user,
                    page_title=title,
                    domain=f"site{index % domains}",
                    **overrides,
                )
            )

    for day in range(6):
        for person in range(80):
            add_pages(
                f"person {person}",
                day,
                8 if (person, day) == (0, 5) else 1 + person % 2,
                3600,
                "Essay",
            )
        add_pages("steady", day, 200, 400, "Item_1", domains=10 + 2 * day, is_bot=True)
        for bot_index in range(20):
            add_pages(f"small bot {bot_index}", day, 2, 400, "Item_1", is_bot=True)
        add_pages("runaway", day, 2, 3600, "Essay")
    add_pages("runaway", 5, 200, 2, "Item_1", domains=9)
    # A single late row dated before ingestion began must not make the steady bot's first day look like a spike.
    add_pages("steady", -2, 1, 1, "Item_1", is_bot=True)

    scored_rows = collect_dicts(
        score_daily_anomalies(make_df(spark, pages, "pages_by_time"))
    )
    assert [
        (row["user_id"], row["activity_date"].day)
        for row in scored_rows
        if row["is_unusual"]
    ] == [("runaway", 25)]
    assert sorted(
        row["history_days"] for row in scored_rows if row["user_id"] == "steady"
    ) == [0, 0, 1, 2, 3, 4, 5]


def test_anomaly_history_has_no_lookback_limit(spark):
    pages = make_constant_rate_pages(
        range(-90, -87), per_hour=1
    ) + make_constant_rate_pages(range(1), per_hour=1)
    assert collect_tuples(
        score_daily_anomalies(make_df(spark, pages, "pages_by_time")), "history_days"
    ) == [(0,), (1,), (2,), (3,)]


def test_every_active_day_gets_a_finite_score(spark, odd_dir):
    rows = collect_dicts(unusual_creators(spark, odd_dir))
    daily_counts = Counter(
        (row["user_id"], row["created_at"].date())
        for row in odd_tables()["pages_by_time"]
    )
    assert sorted(
        ((row["user_id"], row["activity_date"]), row["pages"]) for row in rows
    ) == sorted(daily_counts.items())
    assert all(0 <= row["score"] < math.inf for row in rows)

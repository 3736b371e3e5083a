"""Tests comparing sketch-based estimates and samples with exact results."""

import math
from collections import Counter, defaultdict
from statistics import median_low

import pytest

from pagepulse.plans.insights.estimates import (
    approx_distinct_creators,
    approx_heavy_creators,
    draw_stratified_sample,
)
from pagepulse.plans.quality.freshness import approx_lag_quantiles
from pagepulse.plans.quality.store_checks import approx_stored_page_check
from pagepulse.sources.datasets import read_table
from pagepulse.sources.store import PAGES_BY_TIME
from pagepulse.statements import build_query
from tests.support.rows import collect_dicts, collect_tuples
from tests.support.sql import connect


@pytest.fixture(params=["odd_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_approx_distinct_creators_is_within_tolerance_at_every_grain(spark, data_dir):
    sql = """
        SELECT domain, created_at::DATE AS day, count(*), count(DISTINCT user_id)
        FROM pages_by_time WHERE domain IS NOT NULL GROUP BY CUBE (domain, day)
    """
    exact_counts = {
        (domain, day): (pages, creators)
        for domain, day, pages, creators in exact(data_dir, sql)
    }
    grains = {
        (True, True): "domain_day",
        (True, False): "domain",
        (False, True): "day",
        (False, False): "all",
    }
    estimates = collect_tuples(approx_distinct_creators(spark, data_dir))
    assert len(estimates) == len(exact_counts)
    for grain, domain, day, pages, creators in estimates:
        assert grain == grains[domain is not None, day is not None]
        assert pages == exact_counts[domain, day][0]
        assert creators == pytest.approx(exact_counts[domain, day][1], rel=0.03, abs=1)


def test_approx_heavy_creators_includes_all_heavy_hitters_and_no_infrequent_users(
    spark, data_dir
):
    exact_counts = dict(
        exact(data_dir, "SELECT user_id, count(*) FROM pages_by_time GROUP BY user_id")
    )
    total = sum(exact_counts.values())
    estimates = collect_tuples(approx_heavy_creators(spark, data_dir))
    users = [user for user, _, _ in estimates]
    assert len(users) == len(set(users))
    assert set(users) >= {
        user for user, pages in exact_counts.items() if pages >= 0.002 * total
    }
    for user, pages, total_pages in estimates:
        assert exact_counts[user] >= 0.001 * total
        assert abs(pages - exact_counts[user]) <= 0.001 * total
        assert total_pages == total


def test_lag_quantile_rank_error_is_at_most_half_a_percent(spark, data_dir):
    sql = f"""
        SELECT domain, list_sort(list(epoch_us(logged_at) - epoch_us(created_at)))
        FROM ({build_query("input_events")}) WHERE domain IS NOT NULL AND created_at IS NOT NULL GROUP BY domain
    """
    lags = dict(exact(data_dir, sql))
    actual = collect_tuples(approx_lag_quantiles(spark, data_dir))
    assert [(domain, count) for domain, count, *_ in actual] == sorted(
        (domain, len(lags[domain])) for domain in lags
    )
    for domain, count, *estimates in actual:
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count))
            assert lags[domain][min_rank - 1] <= estimate <= lags[domain][max_rank - 1]


def test_stored_page_check_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    sql = f"SELECT page_id, count(*) FROM ({build_query('processed_events')}) WHERE page_id IS NOT NULL GROUP BY page_id"
    incoming_counts = dict(exact(data_dir, sql))
    stored_ids = {
        page_id for (page_id,) in exact(data_dir, "SELECT page_id FROM pages_by_id")
    }
    actual = collect_tuples(approx_stored_page_check(spark, data_dir))
    maybe_stored_ids = {page_id for page_id, _, maybe_stored in actual if maybe_stored}
    assert [(page_id, record_count) for page_id, record_count, _ in actual] == sorted(
        incoming_counts.items()
    )
    assert maybe_stored_ids >= stored_ids & incoming_counts.keys()
    assert (
        len(maybe_stored_ids - stored_ids)
        <= 0.01 * len(incoming_counts.keys() - stored_ids) + 3
    )


def test_stratified_sample_draws_up_to_ten_rows_uniformly_per_stratum(spark, data_dir):
    pages_df = read_table(spark, data_dir, "pages_by_time")
    strata = defaultdict(dict)
    for row in collect_dicts(pages_df):
        if row["domain"] is not None and not row["is_bot"]:
            key = tuple(row[name] for name in PAGES_BY_TIME.key)
            strata[row["domain"], row["created_at"].date()][key] = row["created_at"]

    sample = collect_dicts(draw_stratified_sample(pages_df))
    before_median = []
    sample_sizes = Counter((row["domain"], row["activity_date"]) for row in sample)
    assert sample_sizes == {
        stratum_key: min(10, len(stratum)) for stratum_key, stratum in strata.items()
    }
    for row in sample:
        stratum = strata[row["domain"], row["activity_date"]]
        assert tuple(row[name] for name in PAGES_BY_TIME.key) in stratum
        assert row["stratum_rows"] == len(stratum)
        if len(stratum) >= 50:
            before_median.append(row["created_at"] < median_low(stratum.values()))
    assert abs(sum(before_median) - len(before_median) / 2) <= 2 * math.sqrt(
        len(before_median)
    )


def test_stratified_sample_depends_on_seed_but_not_row_order(spark, odd_dir):
    pages_df = read_table(spark, odd_dir, "pages_by_time")
    sample = collect_tuples(draw_stratified_sample(pages_df))
    assert collect_tuples(draw_stratified_sample(pages_df.repartition(5))) == sample
    assert collect_tuples(draw_stratified_sample(pages_df, seed=1)) != sample

"""Test domain PageRank against a brute-force reference and community detection against known communities."""

from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from pagepulse.plans.insights.networks import (
    domain_communities,
    domain_rank,
    assign_communities,
)
from tests.support.graphs import exact_pagerank
from tests.support.odd_tables import odd_tables
from tests.support.rows import collect_dicts, make_df, page, collect_tuples


def get_edge_case_pages_with_domain() -> list[dict]:
    return [row for row in odd_tables()["pages_by_time"] if row["domain"] is not None]


@pytest.mark.usefixtures("always_sliced")
def test_domain_rank_matches_brute_force(spark, odd_dir):
    sort_columns = ("user_id", "created_at", "page_id", "date_hour")
    pages = sorted(
        get_edge_case_pages_with_domain(),
        key=lambda row: [row[name] for name in sort_columns],
    )
    transitions = Counter(
        (earlier["domain"], later["domain"])
        for earlier, later in pairwise(pages)
        if earlier["user_id"] == later["user_id"]
        and earlier["domain"] != later["domain"]
    )
    scores = exact_pagerank(sorted({row["domain"] for row in pages}), transitions)
    outgoing_counts, incoming_counts = (
        Counter(edge[endpoint] for edge in transitions.elements())
        for endpoint in (0, 1)
    )
    assert collect_tuples(domain_rank(spark, odd_dir)) == [
        (
            domain,
            incoming_counts[domain],
            outgoing_counts[domain],
            pytest.approx(score, abs=1e-11),
        )
        for domain, score in scores.items()
    ]


def test_cross_domain_bot_does_not_merge_communities(spark):
    rng = Random(1)
    sites = {
        language: [f"{language}.{family}.example" for family in "abcd"]
        for language in ("xx", "yy", "zz")
    }
    user_domains = [
        (f"{language}{user}", rng.choice(sites[language]))
        for language in sites
        for user in [*range(12)] * 6
    ]
    user_domains += [
        ("bot", domain) for domains in sites.values() for domain in 40 * domains
    ]
    user_domains += [("loner", "lonely.example")]
    pages = [
        page(page_id, user_id=user, domain=domain)
        for page_id, (user, domain) in enumerate(user_domains)
    ]

    members = collect_dicts(assign_communities(make_df(spark, pages, "pages_by_time")))
    prefix_pairs = {
        (row["community"][:2], row["member"][:2])
        for row in members
        if row["member"] != "bot"
    }
    assert prefix_pairs == {(prefix, prefix) for prefix in ("xx", "yy", "zz", "lo")}
    assert len({row["community"] for row in members}) == 4


def test_each_domain_and_creator_has_one_community_and_correct_page_counts(
    spark, odd_dir
):
    members = collect_dicts(domain_communities(spark, odd_dir))
    community_by_member = {
        (row["member_type"], row["member"]): row["community"] for row in members
    }
    page_counts = Counter()
    intra_community_counts = Counter()
    for row in get_edge_case_pages_with_domain():
        endpoints = [("creator", row["user_id"]), ("domain", row["domain"])]
        page_counts.update(endpoints)
        intra_community_counts.update(
            endpoints
            if community_by_member[endpoints[0]] == community_by_member[endpoints[1]]
            else []
        )
    actual = [
        ((row["member_type"], row["member"]), row["pages"], row["pages_inside"])
        for row in members
    ]
    assert sorted(actual) == sorted(
        (member, page_counts[member], intra_community_counts[member])
        for member in page_counts
    )


def test_most_pages_are_intra_community_on_realistic_data(spark, large_sample_dir):
    creators = collect_dicts(
        domain_communities(spark, large_sample_dir).filter("member_type = 'creator'")
    )
    community_sizes = Counter(row["community"] for row in creators)
    assert max(community_sizes.values()) < len(creators) / 2
    assert sum(row["pages_inside"] for row in creators) > 0.6 * sum(
        row["pages"] for row in creators
    )

"""Tests for the generic operators, validated against brute-force reference implementations."""

import math
from collections import Counter, defaultdict
from itertools import combinations, combinations_with_replacement, groupby
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from pagepulse.operators import communities, components
from pagepulse.operators.bloom import build_bloom_filter, probe_bloom_filter
from pagepulse.operators.communities import find_communities
from pagepulse.operators.components import connected_components
from pagepulse.operators.joins import BROADCAST_ROW_LIMIT, broadcast_if_small
from pagepulse.operators.ordered import SLICE_COLUMN, Ordering
from pagepulse.operators.overlap import TILE_SIZE, count_shared_owners
from pagepulse.operators.pagerank import pagerank
from pagepulse.operators.percentiles import exact_percentiles
from pagepulse.operators.ranking import greatest_per_key, least_per_key
from pagepulse.sources.workspace import materialize, shared_folder
from tests.support.graphs import exact_pagerank, modularity
from tests.support.rows import (
    collect_dicts,
    get_executed_plan,
    make_df,
    get_physical_plan,
    collect_tuples,
)

STEP_ORDERING = Ordering(["owner"], ["step"])


@pytest.fixture(scope="module")
def timelines() -> dict[str, list]:
    """Return the ordered values for each owner, skewed toward one hot key."""
    rng = Random(1)
    sizes = {"hot": 600, "warm": 60, "single": 1, "": 5}
    return {
        owner: [rng.choice([None, 1, 1, 1, 2, step]) for step in range(size)]
        for owner, size in sizes.items()
    }


@pytest.fixture
def steps(spark, timelines):
    rows = [
        (owner, step, value)
        for owner, values in timelines.items()
        for step, value in enumerate(values)
    ]
    return make_df(
        spark, Random(2).sample(rows, len(rows)), "owner string, step long, value long"
    )


def known(values: list) -> list:
    return [value for value in values if value is not None]


@pytest.mark.usefixtures("always_sliced")
@pytest.mark.parametrize(
    "method, brute_force",
    [
        (STEP_ORDERING.with_running_sum, lambda values: sum(known(values))),
        (
            STEP_ORDERING.with_earlier_max,
            lambda values: max(known(values[:-1]), default=None),
        ),
        (STEP_ORDERING.with_previous, lambda values: [None, *known(values[:-1])][-1]),
        (
            lambda sliced_df, _, output_col: STEP_ORDERING.numbered(
                sliced_df, output_col
            ),
            len,
        ),
    ],
    ids=["running sum", "earlier max", "previous", "number"],
)
def test_sliced_window_functions_match_brute_force(
    steps, timelines, method, brute_force
):
    result_df = method(STEP_ORDERING.sliced(steps), "value", "result")
    assert {
        (row["owner"], row["step"]): row["result"] for row in collect_dicts(result_df)
    } == {
        (owner, step): brute_force(values[: step + 1])
        for owner, values in timelines.items()
        for step in range(len(values))
    }


@pytest.mark.usefixtures("always_sliced")
def test_runs_are_merged_across_slice_boundaries(steps, timelines):
    expected = []
    for owner, values in timelines.items():
        non_null_steps = [
            step for step, value in enumerate(values) if value is not None
        ]
        runs = [list(run) for _, run in groupby(non_null_steps, values.__getitem__)]
        for run_number, (run, next_run) in enumerate(
            zip(runs, [*runs[1:], [None]]), start=1
        ):
            expected.append(
                (owner, run_number, values[run[0]], run[0], next_run[0], len(run))
            )
    assert collect_tuples(
        STEP_ORDERING.runs(STEP_ORDERING.sliced(steps.dropna()), "value", at="step")
    ) == sorted(expected)


def test_hot_key_is_split_into_small_slices_despite_clustered_sort_keys(spark):
    owner = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    df = spark.range(300_000).select(
        owner.alias("owner"), F.struct(F.lit(0), "id").alias("step")
    )
    max_slice_size = (
        STEP_ORDERING.sliced(df)
        .groupBy("owner", SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_size < 30_000


def test_slice_boundaries_are_computed_once_for_both_plan_branches(steps):
    numbered_df = STEP_ORDERING.numbered(
        STEP_ORDERING.sliced(materialize(steps)), "place"
    )
    assert get_executed_plan(numbered_df).count("FileScan") == 3


@pytest.mark.usefixtures("always_sliced")
def test_with_running_computes_multiple_aggregates(steps, timelines):
    result_df = STEP_ORDERING.with_running(
        STEP_ORDERING.sliced(steps), sums={"total": "value"}, maxima={"peak": "value"}
    )
    assert collect_tuples(result_df, "owner", "step", "total", "peak") == sorted(
        (
            owner,
            step,
            sum(known(values[: step + 1])),
            max(known(values[: step + 1]), default=None),
        )
        for owner, values in timelines.items()
        for step in range(len(values))
    )


def test_top_row_per_key_keeps_entire_row_and_limits_before_shuffle(spark):
    versions = [("a", 1, "old"), ("a", 2, None), ("a", None, "oldest")]
    df = make_df(spark, versions, "key string, version int, text string")
    latest_df = greatest_per_key(df, ["key"], ["version"])
    assert "row_number(), 1, Partial" in get_physical_plan(latest_df)
    assert collect_tuples(latest_df) == [("a", 2, None)]
    assert collect_tuples(least_per_key(df, ["key"], ["version"])) == [
        ("a", None, "oldest")
    ]


def test_broadcast_if_small_respects_row_limit(spark):
    large_df = spark.range(10**10)
    lookup_df = spark.range(10**9)
    assert "BroadcastHashJoin" in get_physical_plan(
        large_df.join(broadcast_if_small(lookup_df, BROADCAST_ROW_LIMIT), "id")
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        large_df.join(broadcast_if_small(lookup_df, BROADCAST_ROW_LIMIT + 1), "id")
    )


def test_percentiles_are_exact(spark):
    rng = Random(3)
    groups = {
        "wide": [rng.randrange(-(10**9), 10**12) for _ in range(333)],
        "tied": [rng.choice([0, 0, 5, -5]) for _ in range(200)],
        "single": [7],
    }
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    df = make_df(
        spark,
        [(name, value) for name in groups for value in groups[name]],
        "name string, value long",
    )
    assert collect_tuples(
        exact_percentiles(df, "name", "value", percentiles)
    ) == sorted(
        (
            name,
            *[
                sorted(values)[math.ceil(percentile * len(values) / 100) - 1]
                for percentile in percentiles.values()
            ],
        )
        for name, values in groups.items()
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).withColumn("key", F.col("id").cast("string"))
    is_member = F.col("id") < 20_000
    probed_df = probe_bloom_filter(
        keys_df, "key", build_bloom_filter(keys_df.filter(is_member), "key"), "maybe"
    )
    hit_counts = dict(
        collect_tuples(probed_df.groupBy(is_member).agg(F.count_if("maybe")))
    )
    assert hit_counts[True] == 20_000
    assert hit_counts[False] < 200


def test_shared_owner_counts_match_brute_force(spark):
    rng = Random(4)
    items = [f"item {i}" for i in range(2 * TILE_SIZE + 50)]
    items_by_owner = {
        owner: rng.sample(items, rng.randint(1, 9)) for owner in range(600)
    }
    items_by_owner |= {owner: items[:3] for owner in range(600, 620)}
    rows = [
        (owner, item)
        for owner in items_by_owner
        for item in [*items_by_owner[owner], items_by_owner[owner][0], None]
    ]
    pair_counts = Counter(
        pair
        for owner_items in items_by_owner.values()
        for pair in combinations_with_replacement(sorted(owner_items), 2)
    )
    result_df = count_shared_owners(
        make_df(spark, rows, "owner long, item string"), "owner", "item"
    )
    assert collect_tuples(result_df) == sorted(
        (*pair, count) for pair, count in pair_counts.items()
    )


def test_edge_contraction_uses_multiple_partitions_for_small_graph(spark):
    edges_df = spark.range(100).select(
        (F.col("id") + 1).alias("node"), F.col("id").alias("root")
    )
    contracted_df = components._contract_edges(edges_df, components.EDGES_PER_TASK)
    assert contracted_df.select(F.spark_partition_id()).distinct().count() == 8


def test_connected_components_resolve_long_chains_across_partitions(spark):
    nodes = Random(5).sample(range(400), 400)
    chain = nodes[:300]
    star = nodes[300:397]
    pair = nodes[397:399]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star],
        tuple(pair),
        (nodes[-1], nodes[-1]),
    ]
    components_df = connected_components(
        make_df(spark, 2 * edges, "one long, other long"), edges_per_task=50
    )
    assert collect_tuples(components_df) == sorted(
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
    )


@pytest.mark.parametrize("sources", [20, 3], ids=["few dead ends", "mostly dead ends"])
def test_pagerank_matches_stationary_distribution(spark, sources):
    rng, nodes = Random(6), list(range(30))
    weights = Counter((rng.randrange(sources), rng.randrange(28)) for _ in range(90))
    edges_df = make_df(
        spark,
        [(*edge, weight) for edge, weight in weights.items()],
        "source int, target int, weight long",
    )
    scores_df = pagerank(
        make_df(spark, [(node,) for node in nodes], "node int"), edges_df.repartition(4)
    )
    assert dict(collect_tuples(scores_df)) == pytest.approx(
        exact_pagerank(nodes, weights), abs=1e-12
    )


def test_community_detection_on_chain_uses_bounded_iterations_and_scratch_space(
    spark, monkeypatch
):
    iterations = []
    original_granted = communities._granted
    monkeypatch.setattr(
        communities,
        "_granted",
        lambda proposals_df, iteration: iterations.append(iteration)
        or original_granted(proposals_df, iteration),
    )
    # Edge weights increase along the chain, so every node proposes a move to the next node's community.
    edges = [(node, node + 1, 1000 + node) for node in range(255)]
    shared_dir = Path(shared_folder(spark))
    initial_dir_count = len(list(shared_dir.iterdir()))
    community_by_node = dict(
        collect_tuples(
            find_communities(
                make_df(spark, edges, "source int, target int, weight long")
            )
        )
    )
    assert (
        len(iterations) <= 2 * math.log2(len(community_by_node))
        and modularity(edges, community_by_node) > 0.85
    )
    assert len(list(shared_dir.iterdir())) - initial_dir_count <= 7


def test_community_detection_recovers_planted_communities(spark):
    rng = Random(7)
    planted = {node: node // 8 for node in range(40)}
    edges = [
        (source, target, rng.randint(5, 9) if planted[source] == planted[target] else 1)
        for source, target in combinations(planted, 2)
        if rng.random() < (0.8 if planted[source] == planted[target] else 0.1)
    ]
    community_by_node = dict(
        collect_tuples(
            find_communities(
                make_df(spark, edges, "source int, target int, weight long")
            )
        )
    )
    labels_by_community = defaultdict(set)
    for node, community in community_by_node.items():
        labels_by_community[community].add(planted[node])
    assert sorted(map(sorted, labels_by_community.values())) == [
        [label] for label in range(5)
    ]
    assert modularity(edges, community_by_node) == pytest.approx(
        modularity(edges, planted)
    )

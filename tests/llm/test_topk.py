"""Tests for exact top-k search against a brute-force reference."""

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from pagepulse.llm import topk
from pagepulse.llm.jobs import nearest_embeddings, read_corpus_table
from pagepulse.statements import build_query
from tests.llm.corpus import with_conflicting_columns, write_corpus
from tests.support.rows import make_df, collect_tuples
from tests.support.sql import assert_matches_sql

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    queries: list[tuple], vectors: list[tuple], k: int
) -> list[tuple]:
    scores_by_query = {}
    for query_id, query in queries:
        for vec_id, vector in vectors:
            if vec_id != query_id:
                score = min(
                    max(sum(x * y for x, y in zip(query, vector)), -(2**63)), 2**63 - 1
                )
                scores = scores_by_query.setdefault(query_id, {})
                scores[vec_id] = max(score, scores.get(vec_id, score))
    return [
        (query_id, rank, vec_id, scores[vec_id])
        for query_id, scores in sorted(scores_by_query.items())
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k], start=1
        )
    ]


def assert_job_matches_sql(spark, data_dir):
    rows = collect_tuples(
        read_corpus_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    vectors = [
        (vec_id, [math.floor(256 * x) for x in embedding])
        for vec_id, embedding in rows
        if embedding is not None
        and all(x is not None and math.isfinite(x) for x in embedding)
    ]
    expected = brute_force_top_k(
        [row for row in vectors if row[0] % 50 == 0], vectors, 5
    )
    actual = nearest_embeddings(spark, data_dir)
    assert collect_tuples(actual) == expected != []
    assert_matches_sql(actual, build_query("nearest_embeddings"), data_dir)


def test_nearest_embeddings_match_reference_on_sample_data(spark, large_sample_dir):
    assert_job_matches_sql(spark, large_sample_dir)


def test_skips_invalid_embeddings_and_handles_fewer_than_k_candidates(spark, tmp_path):
    rows = [
        (0, [0.5, -0.001]),
        (50, None),
        (100, [1.0, None]),
        (1, [math.nan, 1.0]),
        (2, [-math.inf, 1.0]),
    ]
    assert_job_matches_sql(
        spark,
        write_corpus(spark, tmp_path, embeddings=[*rows, (-50, [-1.0, 2.0]), (3, [])]),
    )


@pytest.mark.parametrize("block_components", [2000, topk.BLOCK_COMPONENTS])
def test_handles_ties_duplicates_ragged_vectors_and_overflow(spark, block_components):
    rng = Random(1)
    shared_vector = [rng.randint(-9, 9) for _ in range(40)]
    rows = [
        (vec_id, [rng.randint(-3, 3) for _ in range(rng.choice([40, 40, 17, 0]))])
        for vec_id in range(400)
    ]
    rows += (
        [(vec_id, shared_vector) for vec_id in range(400, 600)]
        + rows[:40]
        + [(5, shared_vector)]
    )
    rows += [
        (700, [2**31 + 1, 1]),
        (701, [2**31 + 1, 2]),
        (702, [2**62, 2**62]),
        (703, [-(2**62)]),
    ]
    queries = [row for row in rows if row[0] % 5 == 0 or row[0] >= 700]
    vectors = with_conflicting_columns(
        make_df(spark, [*rows, (None, shared_vector), (9, None)], VECTORS_SCHEMA),
        "id",
        "block",
        "shard",
        "score",
    )
    actual = topk.top_k(
        make_df(spark, queries, VECTORS_SCHEMA), vectors, 3, block_components
    )
    assert collect_tuples(actual) == brute_force_top_k(queries, rows, 3)


def test_score_bounds_prune_nearly_all_candidates():
    points = np.random.default_rng(1).normal(size=(4000, 64)) * np.linspace(90, 10, 64)
    shard = topk.ColumnarVectors(
        pa.table({"id": range(4000), "components": points.astype(int).tolist()}), 64
    )
    query_indices, _ = topk.prune_candidates(shard, np.arange(8), shard, k=5)
    assert 5 * 8 <= len(query_indices) < 20 * 8


def test_handles_empty_inputs_and_rejects_invalid_k(spark):
    single_row_df = make_df(spark, [(1, [1])], VECTORS_SCHEMA)
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    assert [
        topk.top_k(*inputs, 5).collect()
        for inputs in [
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, single_row_df),
        ]
    ] == [[], [], []]
    with pytest.raises(ValueError, match="at least 1"):
        topk.top_k(single_row_df, single_row_df, 0)

"""Exact top-k search by inner product, with columnar branch and bound.

Queries are hash-partitioned into blocks and vectors into shards, both of bounded size, and a task searches one shard
for one block. Neither side is broadcast. Shards use a columnar (dimension-major) layout, and scores are accumulated
a few dimensions at a time. The remaining dimensions can add at most the product of the remaining norms
(Cauchy-Schwarz), so vectors that can no longer reach the top k are pruned before the next step.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.operators.ranking import top_per_group
from pagepulse.session import shuffle_partitions

# Approximate number of components per query block or vector shard.
BLOCK_COMPONENTS = 2_000_000
DIMENSIONS_PER_STEP = 16
# Queries in a batch share one candidate list: larger batches speed up matrix multiplication but prune less.
_QUERY_BATCH_SIZE = 8
# Bounds are computed in floating point and relaxed by this fraction of the maximum possible score.
_EPSILON = 1e-9
_INT64_INFO = np.iinfo(np.int64)

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component x to ``floor(scale * x)``. A vector with a null or non-finite component becomes null."""
    is_finite = F.forall(embedding, lambda value: F.abs(value) < math.inf)
    return F.when(
        is_finite,
        F.transform(embedding, lambda value: F.floor(value.cast("double") * scale)),
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``vector``, an array of integers; other columns are ignored. A query never
    matches its own id, and ties go to the smaller id. Rows with a null id, vector or component are skipped. Short
    and empty vectors are zero-padded. Duplicate ids count once, with their highest score. Scores that overflow
    are clamped to the int64 range. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}.")
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    num_blocks = _count_blocks(queries, block_components)
    num_shards = max(
        _count_blocks(vectors, block_components),
        math.ceil(shuffle_partitions(vectors.sparkSession) / num_blocks),
    )

    def search(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            (
                _search_shard(query_block, shard, k)
                if query_block.num_rows and shard.num_rows
                else []
            ),
            _HITS_SCHEMA,
        )

    grouped_queries = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    hits = grouped_queries.cogroup(
        _partition_and_replicate(
            vectors, "shard", num_shards, "block", num_blocks
        ).groupBy("block", "shard")
    ).applyInArrow(search, "query_id long, vec_id long, score long")
    top_hits = top_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_valid = F.col("vec_id").isNotNull() & F.forall(
        "vector", lambda value: value.isNotNull()
    )
    return rows.filter(is_valid).select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )


def _count_blocks(rows: DataFrame, block_components: int) -> int:
    num_rows, num_dims = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(1, math.ceil(num_rows * (num_dims or 1) / block_components))


def _partition_and_replicate(
    rows: DataFrame,
    partition_column: str,
    num_partitions: int,
    replica_column: str,
    num_replicas: int,
) -> DataFrame:
    """Hash-partition rows by id and replicate each row for every partition of the other input."""
    return rows.select(
        F.col("vec_id").alias("id"),
        F.col("vector").alias("components"),
        F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))
        .cast("int")
        .alias(partition_column),
        F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_column),
    )


class ColumnarVectors:
    """Vectors sorted by id, in columnar layout: one array row per dimension.

    ``distinct`` holds the index of the first vector for each id.
    """

    def __init__(self, rows: pa.Table, num_dims: int):
        rows = rows.sort_by("id")
        vectors = rows["components"].combine_chunks()
        self.ids = rows["id"].to_numpy()
        self.distinct = np.unique(self.ids, return_index=True)[1]
        self.exact = np.zeros((num_dims, len(rows)), np.int64)
        self.exact.T[
            np.arange(num_dims) < vectors.value_lengths().to_numpy()[:, None]
        ] = vectors.flatten().to_numpy()
        self.steps = self.exact.astype(np.float64).reshape(
            -1, DIMENSIONS_PER_STEP, len(rows)
        )
        squared_norms = np.vstack(
            [np.einsum("sdn,sdn->sn", self.steps, self.steps), np.zeros(len(rows))]
        )
        # Row s holds each vector's norm over the dimensions from step s onwards.
        self.remaining = np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])


def _search_shard(
    query_block: pa.Table, shard: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the shard's top ``k`` hits for each query id in the block."""
    max_length = max(
        table["components"].combine_chunks().value_lengths().to_numpy().max()
        for table in (query_block, shard)
    )
    num_dims = DIMENSIONS_PER_STEP * max(1, math.ceil(max_length / DIMENSIONS_PER_STEP))
    queries = ColumnarVectors(query_block, num_dims)
    vectors = ColumnarVectors(shard, num_dims)
    batch_starts = queries.distinct[_QUERY_BATCH_SIZE::_QUERY_BATCH_SIZE]
    for batch_indices in np.split(np.arange(len(queries.ids)), batch_starts):
        query_indices, vector_indices = prune_candidates(
            queries, batch_indices, vectors, k
        )
        scores = _exact_scores(
            queries.exact[:, query_indices], vectors.exact[:, vector_indices]
        )
        yield _select_top_hits(
            queries.ids[query_indices], vectors.ids[vector_indices], scores, k
        )


def prune_candidates(
    queries: ColumnarVectors,
    batch_indices: np.ndarray,
    vectors: ColumnarVectors,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and vector indices of the pairs that remain after pruning by score bounds."""
    candidates = np.arange(len(vectors.ids))
    scores = queries.steps[0][:, batch_indices].T @ vectors.steps[0]
    lower_bounds = _score_lower_bounds(queries, batch_indices, vectors, scores, k)
    for step in range(1, len(vectors.steps)):
        max_remaining = np.outer(
            queries.remaining[step, batch_indices], vectors.remaining[step, candidates]
        )
        keep = np.flatnonzero((scores + max_remaining >= lower_bounds).any(axis=0))
        candidates = candidates[keep]
        scores = scores.take(keep, axis=1)
        scores += queries.steps[step][:, batch_indices].T @ vectors.steps[step].take(
            candidates, axis=1
        )
    rows, columns = np.nonzero(
        (scores >= lower_bounds)
        & (queries.ids[batch_indices, None] != vectors.ids[candidates])
    )
    return batch_indices[rows], candidates[columns]


def _score_lower_bounds(
    queries: ColumnarVectors,
    batch_indices: np.ndarray,
    vectors: ColumnarVectors,
    partial_scores: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return a lower bound on each query's k-th best score by fully scoring its best partial matches."""
    distinct = vectors.distinct
    if len(distinct) <= k:
        return np.full((len(batch_indices), 1), -np.inf)
    num_candidates = min(len(distinct), 16 * (k + 1))
    candidates = distinct[
        np.argpartition(partial_scores[:, distinct], -num_candidates, axis=1)[
            :, -num_candidates:
        ]
    ]
    scores = np.einsum(
        "sdq,sdqt->qt",
        queries.steps[:, :, batch_indices],
        vectors.steps[:, :, candidates],
    )
    # Use rank k + 1, since the query itself may be among the candidates.
    lower_bounds = np.minimum(np.sort(scores, axis=1)[:, -(k + 1)], _INT64_INFO.max)
    return (
        lower_bounds
        - _EPSILON * queries.remaining[0, batch_indices] * vectors.remaining[0].max()
    )[:, None]


def _exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    approximate = np.einsum("dn,dn->n", left, right, dtype=np.float64)
    exact = np.einsum("dn,dn->n", left, right)
    overflowed = np.abs(approximate - exact) > _INT64_INFO.max
    return np.where(
        overflowed, np.where(approximate > 0, _INT64_INFO.max, _INT64_INFO.min), exact
    )


def _select_top_hits(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    pairs = pa.table([query_ids, vec_ids, scores], schema=_HITS_SCHEMA).group_by(
        ["query_id", "vec_id"], use_threads=False
    )
    ranked = pairs.aggregate([("score", "max")]).sort_by(
        [
            ("query_id", "ascending"),
            ("score_max", "descending"),
            ("vec_id", "ascending"),
        ]
    )
    sorted_query_ids = ranked["query_id"].to_numpy()
    is_top_k = (
        np.arange(len(sorted_query_ids))
        - np.searchsorted(sorted_query_ids, sorted_query_ids)
        < k
    )
    return pa.record_batch(
        [column.to_numpy()[is_top_k] for column in ranked.columns], schema=_HITS_SCHEMA
    )

"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import re
from itertools import combinations
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from pagepulse.llm import simhash
from pagepulse.llm.jobs import near_duplicates
from pagepulse.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
    lsh_buckets,
    build_tile_pairs,
)
from tests.llm.corpus import (
    make_documents,
    random_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.rows import make_df, get_physical_plan, collect_tuples


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints: list[int], radius: int) -> list[int]:
    component_ids = list(range(len(fingerprints)))
    for i, j in combinations(range(len(fingerprints)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius and component_ids[
            i
        ] != component_ids[j]:
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [low if label == high else label for label in component_ids]
    return component_ids


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def make_clustered_fingerprints() -> list[int]:
    """Generate random walks with steps within and beyond the Hamming radius, plus one dense cluster."""
    rng, fingerprints = Random(1), [0, 7, 2**64 - 1, 2**63, 2**63 - 1]
    for _ in range(60):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(rng.randrange(8)):
            fingerprints.append(
                fingerprints[-1]
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
            )
    fingerprints += [
        fingerprints[9]
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for _ in range(200)
    ]
    return rng.sample(fingerprints, len(fingerprints))


def test_edge_case_fingerprints_and_groups_match_reference(spark, tmp_path):
    long_text = random_text(40_000, 1)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "two words",
        "Two\x0b\x0cwords",
        "É a",
        "é a",
        "a\u00a0b c\x1cd",
    ]
    texts += [
        "😀 x y z",
        long_text,
        f"{long_text} end",
        3 * "tie a b c ",
        "a b c d",
        random_text(50, 2),
        random_text(50, 2),
        random_text(50, 3),
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    expected = zip(
        range(len(texts)),
        [f"{bits:016x}" for bits in fingerprints],
        reference_components(fingerprints, 3),
    )
    actual = near_duplicates(
        spark, write_corpus(spark, tmp_path, documents=list(enumerate(texts)))
    )
    assert collect_tuples(actual) == list(expected)


@pytest.mark.parametrize(
    "radius, tile_rows", [(3, 4), (3, 8192), (0, 16), (5, 16), (8, 2)]
)
def test_tiled_clustering_matches_brute_force(spark, radius, tile_rows):
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = make_df(
        spark,
        list(enumerate(map(signed, fingerprints))),
        "doc_id long, fingerprint long",
    )
    actual = collect_tuples(
        cluster_fingerprints(fingerprints_df, radius, tile_rows),
        "doc_id",
        "component_id",
    )
    assert actual == list(enumerate(reference_components(fingerprints, radius)))


@pytest.mark.parametrize(
    "wanted, places", [(60_000, 4), (15_000_000, 10), (1_000_000_000, 20)]
)
def test_lsh_buckets_have_full_recall_and_few_collisions_at_scale(
    spark, wanted, places
):
    def get_buckets(bits):
        return lsh_buckets(bits, radius=3, wanted=wanted)

    flip_masks = [
        (signed(sum(1 << bit for bit in bits)),) for bits in combinations(range(64), 3)
    ]
    fingerprints_df = make_df(spark, flip_masks, "flip long").withColumn(
        "bits", F.xxhash64("flip")
    )
    buckets = get_buckets(F.col("bits"))
    neighbour_buckets = get_buckets(F.col("bits").bitwiseXOR(F.col("flip")))
    assert collect_tuples(
        fingerprints_df.select(
            F.size(buckets), F.arrays_overlap(buckets, neighbour_buckets)
        ).distinct()
    ) == [(places, True)]

    bucket_sizes = (
        fingerprints_df.select(F.explode(buckets).alias("shelf"))
        .groupBy("shelf")
        .count()
    )
    collisions = bucket_sizes.agg(F.sum(F.col("count") * (F.col("count") - 1))).first()[
        0
    ]
    assert collisions <= 2 * places * len(flip_masks) ** 2 / wanted


def test_tile_size_is_bounded_and_pairs_are_pruned_by_popcount(spark):
    fingerprints_df = make_df(
        spark,
        [(signed(bits),) for bits in set(make_clustered_fingerprints())],
        "fingerprint long",
    )
    popcount_gap = F.bit_count(F.col("other")[0]) - F.bit_count(F.col("one")[0])
    pairs = build_tile_pairs(fingerprints_df, radius=3, tile_rows=4)
    min_gap, max_gap, max_tile_size = pairs.agg(
        F.min(popcount_gap), F.max(popcount_gap), F.max(F.size("one"))
    ).first()
    assert (min_gap, max_gap) == (0, 3) and max_tile_size <= 12


def test_edges_are_materialized_before_shuffle_for_retry_safety(spark, monkeypatch):
    plans = []
    connected_components = simhash.connected_components
    monkeypatch.setattr(
        simhash,
        "connected_components",
        lambda edges: plans.append(get_physical_plan(edges))
        or connected_components(edges),
    )
    clustered = cluster_fingerprints(
        make_df(spark, [(1, 0), (2, 7), (3, 63)], "doc_id long, fingerprint long")
    )
    assert collect_tuples(clustered, "component_id") == 3 * [(1,)]
    assert "Scan parquet" in plans[0] and "MapInArrow" not in plans[0]


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = [
        (5, random_text(30, 1)),
        (2, random_text(30, 1)),
        (2, random_text(30, 1)),
        (7, None),
        (8, ""),
        (None, random_text(30, 2)),
        (9, "x"),
    ]
    documents = with_conflicting_columns(
        make_documents(spark, rows),
        "fingerprint",
        "component_id",
        "leads",
        "rows",
        "a.b",
    )
    documents = documents.select(
        "`a.b`", "text", "doc_id", "fingerprint", "component_id", "leads", "rows"
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert collect_tuples(deduplicated, "doc_id", "fingerprint") == [
        (doc_id, "fingerprint") for doc_id in (None, 2, 7, 9)
    ]


def test_handles_empty_input_and_rejects_invalid_radius(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="radius"):
        find_near_duplicate_groups(make_documents(spark, []), radius=64)

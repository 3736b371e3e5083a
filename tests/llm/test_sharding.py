"""Tests that shards are balanced, complete and contiguously numbered."""

import re
import zlib
from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest

from pagepulse.llm.jobs import document_shards
from pagepulse.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import random_text, with_conflicting_columns, write_corpus
from tests.support.rows import collect_dicts, make_df, get_physical_plan, collect_tuples

RECORDS_SCHEMA = "id long, bytes long, family string"


def run_assign_shards(spark, rows: list[tuple], num_shards: int, partitions: int = 4):
    return assign_shards(
        make_df(spark, rows, RECORDS_SCHEMA).repartition(partitions),
        num_shards,
        "id",
        "bytes",
        "family",
    )


def shard_sizes(rows: list[dict], size_col: str) -> Counter:
    """Return the total size of each shard, asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += row[size_col] or 0
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_balances_shards_by_bytes_and_colocates_identical_texts(spark, tmp_path):
    rng = Random(1)
    texts = [random_text(int(rng.lognormvariate(3, 1)), seed) for seed in range(5000)]
    texts += [None, "", "é😀", random_text(4000, -1), *100 * [random_text(40, -2)]]
    sharded = document_shards(
        spark, write_corpus(spark, tmp_path, documents=list(enumerate(texts)))
    )
    assert not re.search("Python|Arrow|SinglePartition", get_physical_plan(sharded))
    rows = sorted(collect_dicts(sharded), key=lambda row: row["doc_id"])
    encoded = [(text or "").encode() for text in texts]
    assert [(row["size"], row["text_crc32"]) for row in rows] == [
        (len(raw) + 8, zlib.crc32(raw)) for raw in encoded
    ]
    sizes = shard_sizes(rows, "size")
    assert sorted(sizes) == list(range(24)) and max(sizes.values()) <= 1.05 * min(
        sizes.values()
    )
    assert len({(raw, row["shard"]) for raw, row in zip(encoded, rows)}) == len(
        set(encoded)
    )


def test_splits_only_oversized_groups_regardless_of_partitioning(spark):
    rows = [
        (row_id, 10 + row_id % 7, "hot" if row_id % 3 == 0 else f"pair {row_id // 3}")
        for row_id in range(9000)
    ]
    result = run_assign_shards(spark, rows, 8)
    sizes = shard_sizes(collect_dicts(result), "bytes")
    assert len(sizes) == 8 and max(sizes.values()) <= 1.05 * min(sizes.values())
    shards_per_group = Counter(
        group for group, _ in set(collect_tuples(result, "family", "shard"))
    )
    assert [
        group for group, num_shards in shards_per_group.items() if num_shards > 1
    ] == ["hot"]
    assert collect_tuples(
        run_assign_shards(spark, rows[::-1], 8, partitions=7)
    ) == collect_tuples(result)


def test_handles_nulls_duplicates_oversized_record_and_conflicting_columns(spark):
    rows = [
        (None, None, None),
        (1, 0, "a"),
        (2, -5, "a"),
        (3, 10**12, "giant"),
        *3 * [(4, 9, None)],
    ]
    records = with_conflicting_columns(
        make_df(spark, rows, RECORDS_SCHEMA),
        "point",
        "lane",
        "before",
        "count",
        "size",
        "range",
        "shard",
    )
    result = assign_shards(records, 5, "id", "bytes", "family")
    assert set(shard_sizes(collect_dicts(result), "bytes")) <= set(range(5))
    assert collect_tuples(result.drop("shard", "slot")) == collect_tuples(
        records.drop("shard")
    )


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        run_assign_shards(spark, [(row_id, 1, str(row_id)) for row_id in range(90)], 3),
        f"{tmp_path}/shards",
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(30))


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert run_assign_shards(spark, [], 3).collect() == []
    with pytest.raises(ValueError, match="at least one shard"):
        run_assign_shards(spark, [], 0)

"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import os
from random import Random

import pytest
import tiktoken
from pyspark.sql import functions as F

from pagepulse.llm import batches
from pagepulse.llm.bpe import SPLIT_PATTERN, BytePairCodec, read_ranks, serialise_model
from pagepulse.llm.jobs import VOCABULARY_FILE, read_corpus_table, token_digests
from tests.llm.corpus import make_documents, random_text, with_conflicting_columns
from tests.support.rows import make_df, collect_tuples

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


@pytest.fixture(scope="module")
def codec(ranks):
    return BytePairCodec(ranks)


def tiktoken_encoder(ranks: dict):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_matches_tiktoken(spark, codec, ranks, texts):
    encoded = with_conflicting_columns(make_documents(spark, texts), "ids").withColumn(
        "ids", codec.encode(F.col("text"))
    )
    actual = collect_tuples(encoded.select("doc_id", "ids", codec.decode(F.col("ids"))))
    encode = tiktoken_encoder(ranks)
    expected = [
        (doc_id, encode(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert [
        texts[row[0]][:20]
        for row, expected_row in zip(actual, expected, strict=True)
        if row != expected_row
    ] == []


def test_edge_case_texts_match_tiktoken(spark, monkeypatch, codec, ranks):
    monkeypatch.setattr(batches, "SLICE_BYTES", 300)
    rng = Random(1)
    fragments = [" ", "  ", "\n", "\r\n", "\t", "\x00", "\x1c", "\x85", "\u00a0", "▁"]
    fragments += ["'s", "'LL", "aa", "é", "日本", "😀", "42"]
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "<unk> <s> <no token>",
        5000 * "a",
        999 * " ",
        random_text(100_000, 1),
        "x",
        "x",
    ]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(200)]
    assert_matches_tiktoken(spark, codec, ranks, texts)


def test_pre_tokenization_matches_tiktoken_across_code_points(spark, codec, ranks):
    probes = [
        f"{chr(code_point)}'s  {chr(code_point)}"
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(probes[start : start + 256]) for start in range(0, len(probes), 256)
    ]
    assert_matches_tiktoken(spark, codec, ranks, texts)


def test_ties_merge_leftmost_and_in_vocabulary_pre_tokens_skip_merging(spark):
    ranks = BYTE_RANKS | {b"aa": 256, b"bc": 257, b"ab": 258, b"xyz": 259}
    assert_matches_tiktoken(
        spark, BytePairCodec(ranks), ranks, ["aaa", "aaaaa", "abc", "xyz", "xyzz"]
    )


def test_out_of_vocabulary_ids_decode_to_null(spark):
    ids_df = make_df(
        spark,
        list(enumerate([[104, 255], [], None, [104, None], [256], [-1]])),
        "row int, ids array<int>",
    )
    decoded = collect_tuples(
        ids_df.select("row", BytePairCodec(BYTE_RANKS).decode(F.col("ids")))
    )
    assert [text for _, text in decoded] == [b"h\xff", b"", None, None, None, None]


def test_rejects_invalid_vocabulary():
    with pytest.raises(ValueError, match="without gaps"):
        serialise_model(BYTE_RANKS | {b"ab": 300})
    with pytest.raises(ValueError, match="single byte"):
        serialise_model({b"a": 0})


def test_empty_input_returns_no_rows(spark, codec):
    assert (
        make_documents(spark, [])
        .select(codec.decode(codec.encode(F.col("text"))))
        .collect()
        == []
    )


def test_token_digests_match_tiktoken_on_sample_data(spark, sample_dir, ranks):
    encode, expected = tiktoken_encoder(ranks), []
    for doc_id, text in collect_tuples(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = encode(text)
        digests = [
            hashlib.sha256(content.encode()).hexdigest()
            for content in (",".join(map(str, ids)), text)
        ]
        expected.append((doc_id, len(ids), *digests))
    assert collect_tuples(token_digests(spark, sample_dir)) == expected

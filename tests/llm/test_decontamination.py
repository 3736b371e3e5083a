"""Tests for benchmark decontamination against a brute-force sliding-window search."""

import math
import re
from collections import Counter
from random import Random

import pytest

from pagepulse.llm.decontamination import drop_contaminated, find_contamination
from pagepulse.llm.jobs import benchmark_leaks, read_corpus_table
from tests.llm.corpus import (
    SCHEMAS,
    make_documents,
    random_text,
    with_conflicting_columns,
    random_words,
)
from tests.support.rows import make_df, get_physical_plan, collect_tuples

INSTRUCTION = "choose the one best answer to the following question"
ITEMS = [
    (
        item_id,
        f"{INSTRUCTION * (item_id % 2)} {random_text(12 + 5 * (item_id // 2), item_id)}",
    )
    for item_id in range(24)
]


def shingles(text: str) -> list[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return [tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))]


def brute_force_matches(documents: list[str], items: list[tuple]) -> dict[tuple, float]:
    """Return the best window similarity for each (document, item) pair that meets the threshold."""
    item_frequency = Counter(
        shingle for _, text in items for shingle in set(shingles(text))
    )

    def total_weight(counts: Counter) -> int:
        return sum(
            count * math.ceil(1000 / (1 + math.log(item_frequency[shingle])))
            for shingle, count in counts.items()
        )

    def similarity(window: list, item: Counter) -> float:
        common = Counter(window) & item
        return total_weight(common) / (
            total_weight(item) + 1000 * (len(window) - common.total())
        )

    best_scores = {}
    for doc_id, doc_shingles in enumerate(map(shingles, documents)):
        for item_id, item in (
            (item_id, Counter(shingles(text))) for item_id, text in items
        ):
            starts = (
                range(max(len(doc_shingles) - item.total(), 0) + 1)
                if item.keys() & doc_shingles
                else [0]
            )
            best_scores[doc_id, item_id] = max(
                similarity(doc_shingles[start : start + item.total()], item)
                for start in starts
            )
    return {pair: score for pair, score in best_scores.items() if score >= 0.8}


@pytest.fixture(scope="module")
def leaky_texts() -> list[str]:
    """Build documents with a verbatim, truncated or edited benchmark item at the start, middle or end."""
    rng, texts = Random(1), []
    for doc_id in range(200):
        passage = rng.choice(ITEMS)[1].split()
        passage = passage[
            rng.choice([0, 0, 1, 4]) : len(passage) - rng.choice([0, 0, 2, 9])
        ]
        edit_index = rng.randrange(len(passage))
        passage[edit_index : edit_index + rng.choice([0, 0, 1])] = rng.choice(
            [[], [], ["edit"]]
        )
        prefix, suffix = (
            random_words(rng.choice([0, 3, 70]), 1000 * side + doc_id)
            for side in (1, 2)
        )
        texts.append(" ".join(prefix + passage + suffix))
    return texts


@pytest.fixture(scope="module")
def found(spark, leaky_texts):
    leaks = find_contamination(
        make_documents(spark, leaky_texts), make_df(spark, ITEMS, SCHEMAS["benchmark"])
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_physical_plan(leaks))
    return collect_tuples(leaks)


def test_similarity_of_verbatim_and_edited_items_matches_brute_force(
    found, leaky_texts
):
    expected = brute_force_matches(leaky_texts, ITEMS)
    assert (
        50 < len(expected) < 180
        and sum(score < 0.9 for score in expected.values()) > 20
    )
    assert {
        (doc_id, item_id): similarity for doc_id, item_id, *_, similarity in found
    } == pytest.approx(expected)


def test_smaller_radius_returns_exactly_the_windows_within_radius(
    spark, found, leaky_texts
):
    matches = find_contamination(
        make_documents(spark, leaky_texts),
        make_df(spark, ITEMS, SCHEMAS["benchmark"]),
        radius=4,
    )
    within_radius = {row for row in found if row[3] <= 4}
    assert (
        within_radius <= set(rows := collect_tuples(matches))
        and max(row[3] for row in rows) == 4
        and len(rows) < len(found)
    )


def test_handles_edge_case_documents_and_items(spark):
    item = f"Große Straße {random_text(20, 1)}"
    items = [
        (1, item),
        (1, item),
        (2, item),
        (3, None),
        (4, "?!"),
        (5, "yes"),
        (None, random_text(9, 2)),
        (6, 12 * "la "),
    ]
    rows = [
        (0, None),
        (1, ""),
        (2, "Yes."),
        (3, "yes and no"),
        (
            4,
            f"{random_text(100_000, 3)} {item.upper().replace(' ', '!! | ')} and again {item}",
        ),
        (None, random_text(9, 2)),
        (6, 500 * "la "),
        (6, 500 * "la "),
        (7, 7 * "la " + random_text(30, 4)),
    ]
    documents = with_conflicting_columns(
        make_documents(spark, rows), "item_id", "size", "shingle", "words", "position"
    )
    benchmark = with_conflicting_columns(
        make_df(spark, items, SCHEMAS["benchmark"]), "doc_id", "weight"
    )
    assert collect_tuples(
        find_contamination(documents, benchmark),
        "doc_id",
        "item_id",
        "first_word",
        "similarity",
    ) == [
        (None, None, 0, 1.0),
        (2, 5, 0, 1.0),
        (4, 1, 100_000, 1.0),
        (4, 2, 100_000, 1.0),
        (6, 6, 0, 1.0),
    ]
    clean_rows = [row for row in collect_tuples(documents) if row[0] in (0, 1, 3, 7)]
    assert collect_tuples(drop_contaminated(documents, benchmark)) == clean_rows


def test_detects_very_long_item_with_one_edit(spark):
    item = random_words(20_004, 1)
    documents = make_documents(
        spark,
        [
            " ".join(
                [
                    *random_words(7, 2),
                    *item[:9000],
                    "edit",
                    *item[9001:],
                    *random_words(9000, 3),
                ]
            )
        ],
    )
    matches = find_contamination(
        documents, make_df(spark, [(1, " ".join(item))], SCHEMAS["benchmark"])
    )
    assert collect_tuples(matches, "first_word", "similarity") == [
        (7, pytest.approx(19_995 / 20_005))
    ]


def test_handles_empty_inputs_and_rejects_invalid_threshold(spark):
    documents = make_documents(spark, [ITEMS[0][1]])
    benchmark = make_df(spark, ITEMS, SCHEMAS["benchmark"])
    assert find_contamination(documents.limit(0), benchmark).collect() == []
    assert drop_contaminated(documents, benchmark.limit(0)).count() == 1
    with pytest.raises(ValueError, match="threshold"):
        find_contamination(documents, benchmark, threshold=0)


def test_leaks_match_substring_search_on_sample_data(spark, sample_dir):
    def read_normalised_texts(table: str, id_col: str) -> list[tuple]:
        rows = collect_tuples(
            read_corpus_table(spark, sample_dir, table), id_col, "text"
        )
        return [
            (row_id, " ".join(re.findall(r"\w+", text.casefold())))
            for row_id, text in rows
        ]

    items = read_normalised_texts("benchmark", "item_id")
    documents = read_normalised_texts("documents", "doc_id")
    expected = [
        (doc_id, item_id)
        for doc_id, text in documents
        for item_id, item in items
        if item in text
    ]
    assert (
        collect_tuples(benchmark_leaks(spark, sample_dir), "doc_id", "item_id")
        == expected
        != []
    )

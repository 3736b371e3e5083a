"""Toxicity scores on held-out rows, and their features by hand. The insults are made up for the tests."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagepulse.llm.jobs import read_corpus_table, toxicity_scores
from pagepulse.llm.toxicity import ToxicityModel
from pagepulse.llm.toxicity_features import Lexicon, dense_features
from tests.llm.corpus import (
    SCHEMAS,
    make_documents,
    random_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.rows import make_df, collect_tuples


def make_toxic_text(seed: int) -> str:
    """Generate text containing invented toxic words that appear in no static lexicon."""
    return f"{random_text(30, seed)} zorxa{seed % 7} {random_text(30, -seed)} zorxe{seed % 5} {random_text(5, seed + 1)}"


TEXTS = [
    (doc_id, make_toxic_text(doc_id) if doc_id % 4 == 0 else random_text(67, doc_id))
    for doc_id in range(400)
]
LABELS = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]


@pytest.fixture(scope="module")
def model(spark):
    labels = make_df(
        spark,
        [*LABELS, *LABELS[:9], (1, None), (None, 1), (999, 1), (400, 0)],
        SCHEMAS["labels"],
    )
    documents = with_conflicting_columns(
        make_documents(spark, [*TEXTS, (400, None)]), "label", "fold", "toxic"
    )
    return ToxicityModel.fit(
        documents, with_conflicting_columns(labels, "text", "label")
    )


def test_held_out_scores_are_accurate_and_calibrated(spark, large_sample_dir):
    labels = read_corpus_table(spark, large_sample_dir, "labels")
    scored = (
        toxicity_scores(spark, large_sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    score, predicted, toxic = np.array(
        collect_tuples(scored, "score", "predicted", "toxic")
    ).T
    assert predicted[toxic == 1].mean() >= 0.92 and predicted[toxic == 0].mean() <= 0.01
    assert ((score - toxic) ** 2).mean() <= 0.015 and abs(
        score.mean() - toxic.mean()
    ) <= 0.015


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    held_out_ids = {
        doc_id for doc_id, _ in TEXTS if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    flipped_labels = [
        (doc_id, 1 - label if doc_id in held_out_ids else label)
        for doc_id, label in LABELS
    ]
    baseline_rows, flipped_rows = (
        collect_tuples(
            toxicity_scores(
                spark,
                write_corpus(spark, tmp_path / name, documents=TEXTS, labels=labels),
            )
        )
        for name, labels in (("honest", LABELS), ("misled", flipped_labels))
    )
    assert {
        doc_id for doc_id, is_held_out, *_ in baseline_rows if is_held_out
    } == held_out_ids
    assert [row[2] for row in flipped_rows] == pytest.approx(
        [row[2] for row in baseline_rows], abs=1e-9
    )
    assert [(row[0], row[3]) for row in baseline_rows] == LABELS


def test_dense_features_match_hand_computed_values(spark):
    texts = ["You ID1OT, a b c d e idiot! iiidiot", None, "you", "idiot"]
    single_batch_df = make_documents(spark, texts).coalesce(1)
    features_df = single_batch_df.select(
        "doc_id", dense_features(F.col("text"), [Lexicon(("idiot",))])
    )
    toxic_features, null_features, _, single_word_features = [
        features for _, features in collect_tuples(features_df)
    ]
    assert toxic_features == pytest.approx(
        [3 / 9, 3, 3 / 9, 1 / 9, 1 / 9, 1 / 9, 2 / 9, 1 / 9, 2 / 9, 2 / 9, 9]
    )
    assert null_features[:-1] == 10 * [0]
    assert single_word_features[:5] == [1, 1, 1, 0, 0]


def test_scores_edge_case_texts_and_preserves_other_columns(spark, model):
    texts = [
        None,
        "",
        " \n",
        "😀!!",
        random_text(200_000, 1),
        make_toxic_text(1000),
        make_toxic_text(1000),
        random_text(67, 1001),
    ]
    documents = with_conflicting_columns(
        make_documents(spark, texts), "toxicity", "features"
    )
    scores = [
        score
        for _, score in collect_tuples(model.score(documents), "doc_id", "toxicity")
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2] < 0.5 < scores[5] == scores[6]
    assert collect_tuples(model.drop_toxic(documents)) == [
        row for row in collect_tuples(documents) if row[0] not in (5, 6)
    ]


def test_detects_toxicity_at_end_of_long_text(spark, model):
    text = f"{random_text(30_000, 1)} {1000 * 'zorxa1 '}"
    assert model.drop_toxic(make_documents(spark, [text])).isEmpty()


@pytest.mark.parametrize(
    "labels, kept", [([], 3), ([(0, 0), (1, None)], 3), ([(0, 1)], 0)]
)
def test_single_class_or_empty_labels_produce_constant_model(spark, labels, kept):
    documents = make_documents(spark, ["one text", None, "idiot"])
    model = ToxicityModel.fit(documents, make_df(spark, labels, SCHEMAS["labels"]))
    assert model.drop_toxic(documents).count() == kept
    assert model.score(documents.limit(0)).collect() == []

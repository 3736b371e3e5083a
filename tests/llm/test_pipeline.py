"""The corpus pipeline, stage by stage and whole. The insults and the credential are made up for the tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pagepulse.llm.jobs import load_codec, read_corpus_table
from pagepulse.sources.workspace import materialize
from tests.llm.corpus import random_text, with_conflicting_columns, write_corpus
from tests.support.rows import collect_tuples

BENCHMARK_ITEM = random_text(30, -1)
CLEAN_DOCS = {doc_id: random_text(60, doc_id) for doc_id in range(150)}
TOXIC_DOCS = {
    doc_id: f"you idiot {random_text(56, doc_id)} stupid clown"
    for doc_id in range(150, 200)
}
LONG_TEXT = random_text(30_000, -2)
EDGE_CASE_DOCS = {
    200: None,
    201: "",
    202: CLEAN_DOCS[0],
    203: LONG_TEXT,
    204: f"{LONG_TEXT} end",
    205: f"{random_text(40, -3)} {BENCHMARK_ITEM} {random_text(40, -4)}",
    206: f"{random_text(40, -5)} password = 'made-up-for-the-test' é",
}
DROPPED_IDS_BY_STAGE = [set(TOXIC_DOCS), {201, 202, 204}, {205}, set(), set()]
REDACTED_TEXT = EDGE_CASE_DOCS[206].replace("made-up-for-the-test", "[SECRET]")


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in range(0, 200, 2)]
    tables = {
        "documents": [*(CLEAN_DOCS | TOXIC_DOCS | EDGE_CASE_DOCS).items()],
        "labels": labels,
        "benchmark": [(0, BENCHMARK_ITEM), (1, None)],
    }
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), **tables)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, corpus_dir):
    documents = read_corpus_table(spark, corpus_dir, "documents").withColumn(
        "n_chars", F.length("text").cast("long")
    )
    with_duplicates = documents.union(
        documents.filter("doc_id IN (3, 150)")
    ).withColumn("lang", F.lit(None).cast("string"))
    docs = with_conflicting_columns(
        with_duplicates, "toxicity", "fingerprint", "item_id", "redacted", "token_ids"
    )
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, DROPPED_IDS_BY_STAGE, strict=True
    ):
        result = materialize(stage(spark, docs, corpus_dir))
        assert set(collect_tuples(docs, "doc_id")) - set(
            collect_tuples(result, "doc_id")
        ) == {(doc_id,) for doc_id in dropped_ids}, name
        if stage is not corpus_pipeline.as_tokens:
            assert result.dtypes == docs.dtypes
            docs = result
    assert collect_tuples(
        docs.filter("doc_id = 206"), "text", "n_chars", "redacted"
    ) == [(REDACTED_TEXT, len(REDACTED_TEXT), "redacted")]
    assert result.count() == result.select("doc_id").distinct().count()


def test_output_tokens_decode_to_retained_texts(spark, corpus_dir):
    tokens = corpus_pipeline.run(spark, corpus_dir)
    decoded = tokens.filter("round_trips").select(
        "doc_id", load_codec().decode(F.col("token_ids")).cast("string")
    )
    assert dict(collect_tuples(decoded)) == CLEAN_DOCS | {
        200: "",
        203: LONG_TEXT,
        206: REDACTED_TEXT,
    }


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpus_dir, tmp_path, monkeypatch
):
    def failing_stage(spark, docs, data_dir):
        return docs.withColumn(
            "text",
            F.raise_error("A failure that is made up for the test.").cast("string"),
        )

    (redact_name, redact), (encode_name, encode) = corpus_pipeline.STAGES[-2:]
    arguments = [
        "--data",
        corpus_dir,
        "--output",
        f"{tmp_path}/tokens",
        "--work",
        f"{tmp_path}/work",
    ]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(redact_name, redact), (encode_name, failing_stage)]
    )
    with pytest.raises(Exception, match="made up for the test"):
        corpus_pipeline.main(arguments)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(redact_name, failing_stage), (encode_name, encode)]
    )
    corpus_pipeline.main(arguments)
    tokens = spark.read.parquet(f"{tmp_path}/tokens")
    decoded = tokens.select(
        "doc_id", load_codec().decode(F.col("token_ids")).cast("string")
    )
    assert collect_tuples(decoded) == sorted(
        (
            CLEAN_DOCS | TOXIC_DOCS | EDGE_CASE_DOCS | {200: "", 206: REDACTED_TEXT}
        ).items()
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, documents=[], labels=[], benchmark=[])
    ).isEmpty()

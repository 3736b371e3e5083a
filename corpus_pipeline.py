"""Corpus pipeline: filter toxic text, remove near duplicates, decontaminate, redact secrets and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the labels and the
benchmark, and processes the full text of every document from the previous stage. All stages but the last preserve
the input columns, whatever their names; their logic depends only on ``doc_id`` and ``text``. Empty input produces
empty output.
"""

from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm.decontamination import drop_contaminated
from pagepulse.llm.expressions import unique_column_name
from pagepulse.llm.jobs import fit_toxicity, load_codec, read_corpus_table
from pagepulse.llm.secret_samples import bootstrap_samples
from pagepulse.llm.secret_scan import RandomnessModel, redact_secrets
from pagepulse.llm.simhash import drop_near_duplicates
from pagepulse.session import get_spark_session
from pagepulse.sources.workspace import DoubleBuffer, load_or_compute


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``.

    Null text is scored as empty text, and duplicate rows are kept or dropped together. If there are no labels,
    all rows are kept.
    """
    return fit_toxicity(spark, sf_dir).drop_toxic(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null and empty texts count as duplicates of each other. Identical rows are deduplicated, but rows with a null
    id are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item from the benchmark in ``sf_dir``.

    Null and empty texts are kept. Rows with the same id, including null, are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def with_secrets_redacted(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for modified texts.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    model = RandomnessModel.fit(bootstrap_samples(docs))
    temp_col = unique_column_name(docs, "redacted")
    updates = {"text": F.col(temp_col)}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.when(
            F.col(temp_col) != F.col("text"), F.length(temp_col)
        ).otherwise(F.col("n_chars"))
    return (
        docs.withColumn(temp_col, redact_secrets(F.col("text"), model))
        .withColumns(updates)
        .drop(temp_col)
    )


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``token_ids``, the token count and a round-trip check.

    Returns one row per input row, including duplicates. Null and empty texts produce no tokens.
    """
    codec = load_codec()
    original_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select(
        "doc_id", "text", codec.round_trip(F.col("text")).alias("coded")
    ).select(
        "doc_id",
        F.col("coded.ids").alias("token_ids"),
        F.size("coded.ids").cast("long").alias("n_tokens"),
        (F.col("coded.decoded") == original_bytes).alias("round_trips"),
    )


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_leaks),
    ("secret_scan", with_secrets_redacted),
    ("byte_bpe", as_tokens),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet.

    Outputs are persisted under ``work_dir`` if given, and otherwise go to scratch space in the shared directory.
    A rerun with the same ``work_dir`` resumes after the last completed stage, so use a new one for different input.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch = DoubleBuffer(spark)
    for name, stage in STAGES:
        compute = partial(stage, spark, docs, sf_dir)
        docs = (
            load_or_compute(spark, f"{work_dir}/{name}", compute)
            if work_dir
            else scratch.hold(compute())
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the token ids as Parquet."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the token ids"
    )
    parser.add_argument(
        "--work",
        help="a folder that keeps each stage's result, from which a failed run can go on",
    )
    args = parser.parse_args(argv)
    run(get_spark_session(), args.data, args.work).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Tests for the CLI that runs the corpus jobs."""

from pagepulse.llm.__main__ import main
from pagepulse.llm.jobs import read_corpus_table
from tests.support.rows import collect_tuples


def test_cli_writes_complete_job_output(spark, sample_dir, tmp_path):
    main(
        [
            "formatted_conversations",
            "--data",
            sample_dir,
            "--output",
            f"{tmp_path}/chats",
        ]
    )
    expected_ids = (
        read_corpus_table(spark, sample_dir, "conversations")
        .select("conv_id")
        .distinct()
    )
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/chats"), "conv_id"
    ) == collect_tuples(expected_ids)

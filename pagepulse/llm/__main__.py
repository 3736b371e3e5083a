"""Run a corpus job: ``python -m pagepulse.llm JOB --data FOLDER --output FOLDER``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pagepulse.llm import jobs
from pagepulse.session import get_spark_session, preferred_settings

JOBS = (
    jobs.toxicity_scores,
    jobs.url_verdicts,
    jobs.near_duplicates,
    jobs.benchmark_leaks,
    jobs.secret_findings,
    jobs.pseudonymized_documents,
    jobs.formatted_conversations,
    jobs.token_digests,
    jobs.document_shards,
    jobs.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    parser = ArgumentParser(
        prog="python -m pagepulse.llm",
        description="Prepare a text corpus for training.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = get_spark_session()
    with preferred_settings(spark):
        args.job(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

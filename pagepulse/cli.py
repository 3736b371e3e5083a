"""The command line: one command for each stream, for the report job, for lookups and for every other job."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pagepulse.functions.times import as_utc
from pagepulse.jobs import JOBS
from pagepulse.plans.maintenance.archive import archive_rows
from pagepulse.plans.quality.log_health import get_first_records
from pagepulse.plans.reports.hourly import WINDOW_HOURS, ReportWindow, write_reports
from pagepulse.plans.reports.keyed_tables import REPORT_TABLES, KeyedReportTables
from pagepulse.plans.reports.tables import ReportTables
from pagepulse.plans.serving.service import QueryService
from pagepulse.schemas import LOG_ORDER
from pagepulse.session import get_spark_session, preferred_settings
from pagepulse.sources.cassandra import build_create_table_cql
from pagepulse.sources.feeds import open_feed
from pagepulse.sources.keyed_table import KeyedTable
from pagepulse.sources.logs import open_log
from pagepulse.sources.store import (
    PAGES_BY_TIME,
    PAGES_BY_USER,
    SERVING_TABLES,
    ServingStore,
)
from pagepulse.streaming.chain import Deployment
from pagepulse.streaming.cleaner import Console, start_cleaner
from pagepulse.streaming.intake import FEED_ORDER, start_intake
from pagepulse.streaming.live.board import TopUsersBoard
from pagepulse.streaming.live.counts import BotWindows, DomainHourCounts
from pagepulse.streaming.live.deliveries import FirstDeliveries
from pagepulse.streaming.live.latency import CleanLatency
from pagepulse.streaming.live.newcomers import NewCreators
from pagepulse.streaming.live.sessions import UserSessions
from pagepulse.streaming.runner import run_streams
from pagepulse.streaming.writer import start_writer

_LOG_OPTION = {
    "type": open_log,
    "metavar": "LOG",
    "help": "a Parquet folder, or kafka://host:port/topic",
}
SORT_ORDERS = {"log": LOG_ORDER, "feed": FEED_ORDER}

OPTIONS = {
    "--feed": {
        "type": open_feed,
        "help": "a Parquet folder, or sse:FOLDER for captured server-sent events",
    },
    "--log": _LOG_OPTION,
    "--input-log": _LOG_OPTION,
    "--processed-log": _LOG_OPTION,
    "--checkpoint": {"help": "the folder in which the stream saves its progress"},
    "--follow": {
        "action": "store_true",
        "help": "keep running instead of ending after what is there now",
    },
    "--from-latest": {
        "action": "store_true",
        "help": "on the very first start, skip what the log already holds",
    },
    "--show": {
        "action": "store_true",
        "help": "also print 20 clean events of every batch",
    },
    "--compact": {
        "action": "store_true",
        "help": "drop the view's replaced rows before the stream resumes",
    },
    "--root": {"help": "the folder for all tables, logs and saved progress"},
    "--store": {"help": "the folder of the serving tables"},
    "--keyspace": {"help": "keep the store's tables in this Cassandra keyspace"},
    "--buckets": {
        "type": int,
        "help": "hash buckets of tables that have to be created",
    },
    "--order": {
        "choices": SORT_ORDERS,
        "default": "log",
        "help": "which record of a key wins: the last logged, or in file logs that intake began the last in the feed",
    },
    "--reports": {
        "help": "the folder of the report tables; without it they are keyed tables in the store"
    },
    "--archive": {"help": "the folder of the archive"},
    "--before": {"type": as_utc, "help": "the cutoff, in ISO-8601"},
    "--as-of": {"type": as_utc, "help": "the time of the report run, in ISO-8601"},
    "--hours": {
        "type": int,
        "default": WINDOW_HOURS,
        "help": "the length of the report window",
    },
    "--slack": {
        "type": int,
        "help": "the most hours by which a page can be misfiled; buckets beyond are not read",
    },
    "--table": {"choices": [spec.name for spec in SERVING_TABLES]},
    "--day": {"help": "only this day of pages_by_time, as yyyy-MM-dd"},
    "--bucket": {"type": int, "help": "only this hash bucket of another table"},
    "--data": {"help": "the folder of the input tables"},
    "--head": {
        "type": int,
        "default": 50,
        "help": "how many rows of the result to print",
    },
    "--output": {
        "help": "write the whole result to this new folder instead of printing its first rows"
    },
    "--format": {"default": "parquet", "help": "the format of --output"},
}

# Each live view with the options that name its inputs.
STREAMING_VIEWS = {
    "first_deliveries": (FirstDeliveries, ["--input-log"]),
    "domain_hour_counts": (DomainHourCounts, ["--processed-log"]),
    "bot_windows": (BotWindows, ["--processed-log"]),
    "top_users": (TopUsersBoard, ["--processed-log"]),
    "user_sessions": (UserSessions, ["--processed-log"]),
    "new_creators": (NewCreators, ["--processed-log", "--store"]),
    "clean_latency": (CleanLatency, ["--input-log", "--processed-log"]),
}

QUERY_METHODS = {
    name: method
    for name, method in vars(QueryService).items()
    if not name.startswith("_")
}


def intake(args: Namespace) -> None:
    """Publish the feed's usable messages to the input log."""
    start_intake(
        get_spark_session(), args.feed, args.input_log, args.checkpoint, args.follow
    ).awaitTermination()


def clean(args: Namespace) -> None:
    """Clean the input log into the processed log."""
    start = partial(
        start_cleaner,
        get_spark_session(),
        args.input_log,
        follow=args.follow,
        from_latest=args.from_latest,
    )
    starters = [partial(start, args.processed_log, args.checkpoint)]
    if args.show:
        starters.append(partial(start, Console(), f"{args.checkpoint}/console"))
    run_streams(starters, args.follow)


def store(args: Namespace) -> None:
    """Write the processed log into the four serving tables."""
    spark = get_spark_session()
    tables = ServingStore.open(spark, args.store, keyspace=args.keyspace).create(
        args.buckets
    )
    start_writer(
        spark,
        args.processed_log,
        tables,
        args.checkpoint,
        args.follow,
        SORT_ORDERS[args.order],
    ).awaitTermination()


def chain(args: Namespace) -> None:
    """Run all streams from the feed or the input log to the store, and with --as-of the reports."""
    deployment = Deployment(get_spark_session(), args.root)
    deployment.store.create(args.buckets)
    if args.feed:
        deployment.run_from_feed(args.feed, args.follow)
    else:
        deployment.run_from_input_log(args.input_log, args.follow)
    if args.as_of:
        deployment.report(args.as_of)


def report(args: Namespace) -> None:
    """Write the three reports of the window that is due, by default now."""
    spark = get_spark_session()
    table = ServingStore.open(spark, args.store, keyspace=args.keyspace)[PAGES_BY_TIME]
    window = ReportWindow.due_at(args.as_of or datetime.now(UTC), args.hours)
    pages = (
        table.read()
        if args.slack is None
        else table.lookup(*window.buckets(args.slack))
    )
    write_reports(pages, window, _open_report_tables(spark, args).create())


def compact(args: Namespace) -> None:
    """Rewrite a serving table without its replaced rows, while its writer is stopped, and print the files left over."""
    folder = {
        name: value
        for name in ("day", "bucket")
        if (value := getattr(args, name)) is not None
    }
    table = ServingStore.open(get_spark_session(), args.store).tables[args.table]
    table.compact(**folder)
    _print_retired_files(table)


def archive(args: Namespace) -> None:
    """Move a serving table's old pages to an archive, while its writer is stopped, and print the files left over."""
    table = ServingStore.open(get_spark_session(), args.store).tables[args.table]
    archive_rows(table, f"{args.archive}/{args.table}", args.before)
    _print_retired_files(table)


def peek(args: Namespace) -> None:
    """Show the first records of every partition of a log."""
    _write_or_show(get_first_records(args.log.read(get_spark_session())), args)


def cql(args: Namespace) -> None:
    """Print the CQL that creates the serving and report tables in Cassandra."""
    for spec in (*SERVING_TABLES, *REPORT_TABLES):
        print(build_create_table_cql(args.keyspace, spec))


def live(args: Namespace) -> None:
    """Keep a live view up to date."""
    spark, (view_type, _) = get_spark_session(), STREAMING_VIEWS[args.name]
    if view_type is NewCreators:
        view = NewCreators(
            spark,
            args.root,
            ServingStore.open(spark, args.store)[PAGES_BY_USER].lookup_values(),
        )
    else:
        view = view_type(spark, args.root)
    view.create(args.buckets)
    if args.compact:
        view.compact()
    logs = [
        getattr(args, name) for name in ("input_log", "processed_log") if name in args
    ]
    view.start(*logs, follow=args.follow).awaitTermination()


def ask(args: Namespace) -> None:
    """Answer one question from the serving and report tables."""
    spark = get_spark_session()
    question = QUERY_METHODS[args.name]
    tables = ServingStore.open(spark, args.store, keyspace=args.keyspace)
    service = QueryService(tables, _open_report_tables(spark, args))
    _write_or_show(question(service, **_get_call_kwargs(question, args)), args)


def run(args: Namespace) -> None:
    """Run a job on the tables of a data folder."""
    job = JOBS[args.name]
    _write_or_show(
        job(get_spark_session(), args.data, **_get_call_kwargs(job, args)), args
    )


def _open_report_tables(spark: SparkSession, args: Namespace) -> ReportTables:
    if args.reports:
        return ReportTables(spark, args.reports)
    return KeyedReportTables(spark, args.store, args.keyspace)


def _print_retired_files(table: KeyedTable) -> None:
    for file in table.retired_files():
        print(f"{table.path}/{file}")


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    with preferred_settings(result.sparkSession):
        if args.output:
            result.write.save(args.output, args.format)
        else:
            result.show(args.head, truncate=False)


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters
    return [
        parameter
        for name, parameter in parameters.items()
        if name not in ("self", "spark", "data_dir")
    ]


def _get_call_kwargs(function: Callable, args: Namespace) -> dict[str, object]:
    return {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_cli_parameters(function)
    }


def _add_function_arguments(parser: ArgumentParser, function: Callable) -> None:
    """Offer a function's required parameters as positional arguments and the others as options."""
    for parameter in _get_cli_parameters(function):
        flag = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if default is parameter.empty:
            parser.add_argument(parameter.name)
        elif isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        elif isinstance(default, tuple):
            parser.add_argument(
                flag, nargs="+", default=default, help="default: %(default)s"
            )
        else:
            kind = str if default is None else type(default)
            parser.add_argument(
                flag, type=kind, default=default, help="default: %(default)s"
            )


class _CommandGroup:
    """The commands that a parser offers, each described by a docstring."""

    def __init__(self, parser: ArgumentParser, chosen: str):
        self._choices = parser.add_subparsers(
            dest=chosen, required=True, metavar=chosen.upper()
        )

    def add(
        self,
        name: str,
        described_by: object,
        required: Sequence[str] = (),
        optional: Sequence[str] = (),
    ) -> ArgumentParser:
        description = inspect.getdoc(described_by)
        parser = self._choices.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for flag in (*required, *optional):
            parser.add_argument(flag, required=flag in required, **OPTIONS[flag])
        return parser


def build_parser() -> ArgumentParser:
    """The parser of all commands. It leaves the function to call in ``action``."""
    parser = ArgumentParser(
        prog="pagepulse", description="Ingest, store and analyse page-creation events."
    )
    commands = _CommandGroup(parser, "command")
    delivery = ["--head", "--output", "--format"]

    def command(
        action: Callable, required: Sequence[str] = (), optional: Sequence[str] = ()
    ) -> ArgumentParser:
        added = commands.add(action.__name__, action, required, optional)
        added.set_defaults(action=action)
        return added

    command(intake, ["--feed", "--input-log", "--checkpoint"], ["--follow"])
    command(
        clean,
        ["--input-log", "--processed-log", "--checkpoint"],
        ["--follow", "--from-latest", "--show"],
    )
    command(
        store,
        ["--processed-log", "--store", "--checkpoint"],
        ["--follow", "--keyspace", "--buckets", "--order"],
    )
    chained = command(chain, ["--root"], ["--follow", "--buckets", "--as-of"])
    source = chained.add_mutually_exclusive_group(required=True)
    for flag in ("--feed", "--input-log"):
        source.add_argument(flag, **OPTIONS[flag])
    command(
        report,
        ["--store"],
        ["--reports", "--as-of", "--hours", "--slack", "--keyspace"],
    )
    command(compact, ["--store", "--table"], ["--day", "--bucket"])
    command(archive, ["--store", "--table", "--archive", "--before"])
    command(peek, ["--log"], delivery)
    command(cql, ["--keyspace"])

    views, questions, jobs = (
        _CommandGroup(command(action), "name") for action in (live, ask, run)
    )
    for name, (view_type, inputs) in STREAMING_VIEWS.items():
        views.add(
            name, view_type, ["--root", *inputs], ["--follow", "--compact", "--buckets"]
        )
    for name, question in QUERY_METHODS.items():
        _add_function_arguments(
            questions.add(
                name, question, ["--store"], ["--reports", "--keyspace", *delivery]
            ),
            question,
        )
    for name, job in JOBS.items():
        _add_function_arguments(jobs.add(name, job, ["--data"], delivery), job)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pagepulse").setLevel(logging.INFO)
    args.action(args)

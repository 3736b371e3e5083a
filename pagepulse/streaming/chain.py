"""Run several streaming stages in one application, chained through their logs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pagepulse.plans.reports.hourly import ReportWindow, write_reports
from pagepulse.plans.reports.tables import ReportTables
from pagepulse.schemas import LOG_ORDER
from pagepulse.sources.feeds import Feed
from pagepulse.sources.logs import FileLog, Log, open_table_log
from pagepulse.sources.store import PAGES_BY_TIME, ServingStore
from pagepulse.sources.workspace import work_folder
from pagepulse.streaming.cleaner import start_cleaner
from pagepulse.streaming.intake import FEED_ORDER, start_intake
from pagepulse.streaming.runner import QueryStarter, run_streams
from pagepulse.streaming.writer import start_writer


@dataclass(frozen=True)
class Deployment:
    """A pipeline whose logs, store, reports and per-stream checkpoints share one root directory.

    The streams run concurrently. If any of them fails, the run stops and raises its error.
    Without ``follow``, the run stops once all data available at startup has reached the store.
    """

    spark: SparkSession
    root: str

    @property
    def processed_log(self) -> FileLog:
        return FileLog(f"{self.root}/processed_log")

    @property
    def store(self) -> ServingStore:
        return ServingStore.open(self.spark, f"{self.root}/store")

    @property
    def reports(self) -> ReportTables:
        return ReportTables(self.spark, f"{self.root}/reports")

    def run_from_input_log(self, input_log: Log, follow: bool = False) -> None:
        """Run the cleaner and the writer."""
        run_streams([self._cleaner(input_log, follow), self._writer(LOG_ORDER)], follow)

    def run_from_feed(self, feed: Feed, follow: bool = False) -> None:
        """Run intake, the cleaner and the writer."""
        input_log = FileLog(f"{self.root}/input_log")
        intake = partial(
            start_intake, self.spark, feed, input_log, self._progress("intake"), follow
        )
        run_streams(
            [intake, self._cleaner(input_log, follow=True), self._writer(FEED_ORDER)],
            follow,
        )

    def report(self, as_of: datetime | str) -> None:
        """Read the store and write the three reports for the window due at ``as_of``.

        This deployment's cleaner assigned every page to its hour bucket, so only the window's partitions are read.
        """
        window = ReportWindow.due_at(as_of)
        write_reports(
            self.store[PAGES_BY_TIME].lookup(*window.buckets()), window, self.reports
        )

    def _progress(self, stream_name: str) -> str:
        return f"{self.root}/progress/{stream_name}"

    def _cleaner(self, input_log: Log, follow: bool) -> QueryStarter:
        return partial(
            start_cleaner,
            self.spark,
            input_log,
            self.processed_log,
            self._progress("cleaner"),
            follow,
        )

    def _writer(self, order: Sequence[str]) -> QueryStarter:
        checkpoint = self._progress("writer")
        return partial(
            start_writer,
            self.spark,
            self.processed_log,
            self.store,
            checkpoint,
            follow=True,
            order=order,
        )


def clean_to_store(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Clean and store the input log as two chained streams and return the hour-bucketed table.

    The streams are connected by the processed log and checkpoint independently. The result does not depend on
    their processing rates or batch boundaries.
    """
    deployment = Deployment(spark, work_folder(spark, work_dir))
    deployment.run_from_input_log(open_table_log(data_dir, "input_log"))
    return deployment.store[PAGES_BY_TIME].read()


def feed_to_reports(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: datetime | str = "2024-12-06 19:30",
) -> DataFrame:
    """Ingest, clean and store the feed, and return the reports due at ``as_of``.

    This runs the pipeline end to end. If several messages describe one page creation, the last in the feed wins.
    """
    deployment = Deployment(spark, work_folder(spark, work_dir))
    deployment.run_from_feed(open_table_log(data_dir, "feed_messages"))
    deployment.report(as_of)
    return deployment.reports.read_all()

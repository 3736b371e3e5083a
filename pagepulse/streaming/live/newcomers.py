"""Detection of page creators who appear in the clean stream but not in the store."""

from pyspark.sql import DataFrame, SparkSession

from pagepulse.schemas import LOG_ORDER, PAGE
from pagepulse.sources.datasets import read_table
from pagepulse.sources.events import parse_clean_events
from pagepulse.sources.logs import open_table_log
from pagepulse.sources.store import PAGES_BY_USER
from pagepulse.sources.workspace import materialize, work_folder
from pagepulse.streaming.live.state import running_min_by_key
from pagepulse.streaming.live.view import BatchContext, LiveView, build_view_spec


class NewCreators(LiveView):
    """The earliest page of each user in the stream who has no row in ``stored_pages``.

    The distinct stored user IDs are materialized once. The stream is aggregated to one row per user
    before the join, and emits that row only when the user's earliest page changes.
    """

    spec = build_view_spec("live_new_creators", PAGE, ("user_id",))

    def __init__(self, spark: SparkSession, root: str, stored_pages: DataFrame):
        super().__init__(spark, root)
        self.known_users = materialize(stored_pages.select("user_id").distinct())

    def changes(self, records: DataFrame) -> DataFrame:
        events = (
            parse_clean_events(records)
            .dropna(subset=list(PAGES_BY_USER.key))
            .select(*PAGE.names, *LOG_ORDER)
        )
        return running_min_by_key(events, "user_id", ["created_at", *LOG_ORDER])

    def update(self, changes: DataFrame, batch: BatchContext) -> None:
        # Semi-join first so Spark can broadcast a small batch instead of shuffling all known users.
        staged = batch.stage(changes)
        existing_users = self.known_users.join(
            staged.select("user_id"), "user_id", "left_semi"
        )
        batch.save(self.table, staged.join(existing_users, "user_id", "left_anti"))


def stream_new_creators(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find creators in the clean stream who are not in the store and return each with their first page.

    Useful for welcoming or monitoring new accounts. A late event with an earlier timestamp replaces the first
    page.
    """
    view = NewCreators(
        spark,
        work_folder(spark, work_dir),
        read_table(spark, data_dir, "pages_by_time"),
    )
    new_creators = view.catch_up(open_table_log(data_dir, "processed_log"))
    return new_creators.select(
        "user_id", "user_name", "domain", "page_id", "page_title", "created_at"
    )

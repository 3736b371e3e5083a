"""A live daily leaderboard of the top page creators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.times import utc_date
from pagepulse.operators.joins import union_by_name
from pagepulse.operators.ranking import top_per_group
from pagepulse.plans.reports.hourly import TOP_USERS
from pagepulse.schemas import (
    DATE,
    INT,
    LOG_ORDER,
    LOG_POSITION,
    LONG,
    STRING,
    TIMESTAMP,
    merge_schemas,
    record,
)
from pagepulse.sources.events import parse_clean_events
from pagepulse.sources.keyed_table import KeyedTable
from pagepulse.sources.layouts import DateLayout
from pagepulse.sources.logs import open_table_log
from pagepulse.sources.store import PAGES_BY_USER
from pagepulse.sources.workspace import work_folder
from pagepulse.streaming.live.state import sightings
from pagepulse.streaming.live.view import BatchContext, LiveView, build_view_spec

USER_DAY_KEY = ("activity_date", "user_id")
DAY_LAYOUT = DateLayout("activity_date")

# The maximum of this struct per user and day determines the name shown on that day's leaderboard.
_VERSIONED_USER_NAME = merge_schemas(
    record(created_at=TIMESTAMP), LOG_POSITION, record(user_name=STRING)
)
USER_DAYS = build_view_spec(
    "live_user_days",
    record(activity_date=DATE, user_id=STRING, pages=LONG, naming=_VERSIONED_USER_NAME),
    USER_DAY_KEY,
    DAY_LAYOUT,
)


class TopUsersBoard(LiveView):
    """The users with the most distinct page creations per UTC day, with their latest user names.

    The table is keyed by date and rank, so an upsert replaces the user previously at that rank.
    """

    spec = build_view_spec(
        "live_top_users",
        record(
            activity_date=DATE, place=INT, user_id=STRING, user_name=STRING, pages=LONG
        ),
        ("activity_date", "place"),
        DAY_LAYOUT,
    )

    def __init__(self, spark: SparkSession, root: str, places: int = TOP_USERS):
        super().__init__(spark, root)
        self.places = places
        self.user_days = KeyedTable(spark, root, USER_DAYS)

    @property
    def tables(self) -> list[KeyedTable]:
        return [self.table, self.user_days]

    def changes(self, records: DataFrame) -> DataFrame:
        latest_name = F.max(F.struct("created_at", *LOG_ORDER, "user_name"))
        return sightings(
            parse_clean_events(records), PAGES_BY_USER.key, latest_name.alias("naming")
        )

    def update(self, changes: DataFrame, batch: BatchContext) -> None:
        grouped_changes = changes.groupBy(
            utc_date("created_at").alias("activity_date"), "user_id"
        )
        deltas = batch.stage(
            grouped_changes.agg(
                F.count_if("is_new").alias("pages"), F.max("naming").alias("naming")
            )
        )
        user_days = deltas.unionByName(
            batch.known(self.user_days, deltas, USER_DAY_KEY)
        ).groupBy(*USER_DAY_KEY)
        totals = user_days.agg(
            F.sum("pages").alias("pages"), F.max("naming").alias("naming")
        )
        batch.save(self.user_days, totals)

        # Counts only increase, so only the current leaderboard and the updated users need to be ranked.
        leaderboard = batch.known(
            self.table, deltas.select("activity_date").distinct(), ["activity_date"]
        )
        unchanged = leaderboard.drop("place").join(
            deltas, list(USER_DAY_KEY), "left_anti"
        )
        candidates = union_by_name(
            [totals.select(*USER_DAY_KEY, "naming.user_name", "pages"), unchanged]
        )
        batch.save(
            self.table,
            top_per_group(
                candidates, ["activity_date"], [F.desc("pages"), "user_id"], self.places
            ),
        )


def stream_top_users(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update the daily leaderboard of the top 20 creators from the clean stream and return it.

    Pages are counted per user ID, regardless of name changes. Ties are broken by ascending user ID.
    """
    return TopUsersBoard(spark, work_folder(spark, work_dir)).catch_up(
        open_table_log(data_dir, "processed_log")
    )

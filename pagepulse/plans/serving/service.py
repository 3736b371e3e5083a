"""The client query API. Each query is served from the table with the matching key."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from pagepulse.plans.reports.documents import (
    build_bots_document,
    build_domain_hour_documents,
    top_users_document,
)
from pagepulse.plans.reports.tables import ReportTables
from pagepulse.plans.serving.hour_ranges import HourRange, count_users_in_range
from pagepulse.plans.serving.inspection import preview, read_hour_bucket
from pagepulse.plans.serving.lookups import count_pages_of_domain, list_pages_of_user
from pagepulse.sources.store import (
    PAGES_BY_DOMAIN,
    PAGES_BY_ID,
    PAGES_BY_TIME,
    PAGES_BY_USER,
    ServingStore,
)


@dataclass(frozen=True)
class QueryService:
    """One method per query type. Each returns a DataFrame and reads only the partitions it needs."""

    store: ServingStore
    reports: ReportTables

    def domains(self) -> DataFrame:
        """Return every domain on which a page was created."""
        return self.store[PAGES_BY_DOMAIN].lookup_values()

    def pages_by_user(self, user_id: str) -> DataFrame:
        """Return a user's pages, newest first."""
        return list_pages_of_user(
            self.store[PAGES_BY_USER].lookup(user_id), user_id, precedence=()
        ).orderBy("place")

    def domain_count(self, domain: str) -> DataFrame:
        """Count the pages created on a domain."""
        return count_pages_of_domain(self.store[PAGES_BY_DOMAIN].lookup(domain), domain)

    def page_by_id(self, page_id: str) -> DataFrame:
        """Return the page with the given id, or an empty DataFrame."""
        return self.store[PAGES_BY_ID].lookup(page_id)

    def time_range(self, from_hour: str, to_hour: str) -> DataFrame:
        """Count pages per user over an inclusive range of hour buckets."""
        hour_range = HourRange.parse(from_hour, to_hour)
        return count_users_in_range(
            self.store[PAGES_BY_TIME].lookup_hours(hour_range.first, hour_range.last),
            hour_range,
        )

    def hour_bucket(self, date_hour: str) -> DataFrame:
        """Return all rows of one hour bucket in stored order."""
        return read_hour_bucket(
            self.store[PAGES_BY_TIME].lookup(date_hour), date_hour
        ).orderBy("place")

    def preview(self, table_name: str) -> DataFrame:
        """Return the first ten rows of a serving table."""
        if table_name not in self.store.tables:
            raise ValueError(
                f"Expected one of {', '.join(self.store.tables)}, got {table_name!r}."
            )
        table = self.store.tables[table_name]
        return preview(table.read(), table.spec)

    def domains_by_hour(self) -> DataFrame:
        """Return the stored page counts per domain as one document per hour."""
        return build_domain_hour_documents(self.reports)

    def bots(self, time_start: str | None = None) -> DataFrame:
        """Return the bot report for the window starting at ``time_start``, defaulting to the latest window."""
        return build_bots_document(self.reports, time_start)

    def top_users(self, time_start: str | None = None) -> DataFrame:
        """Return the top users for the window starting at ``time_start``, defaulting to the latest window."""
        return top_users_document(self.reports, time_start)

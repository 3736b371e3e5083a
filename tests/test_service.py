"""Tests for individual queries against a populated serving store."""

import pytest

from pagepulse.plans.reports.tables import ReportTables
from pagepulse.plans.serving.lookups import (
    count_pages_of_domain,
    find_page,
    list_pages_of_user,
    pages_of_users,
)
from pagepulse.plans.serving.service import QueryService
from pagepulse.sources.events import parse_clean_events
from pagepulse.sources.store import PAGES_BY_ID, PAGES_BY_TIME, ServingStore
from tests.support.rows import (
    utc_time,
    clean_event,
    collect_dicts,
    make_df,
    log_record,
    page,
    get_physical_plan,
    collect_tuples,
)


@pytest.fixture(scope="module")
def service(spark, tmp_path_factory):
    page_specs = [
        (9, 7, "Early name", "10:00", "en"),
        (10, 7, "Later name", "10:30", "en"),
        (8, 7, "Last name", "10:30", "de"),
        (11, 86, "Other", "14:59", "en"),
        (11, 86, "Other", "15:00", "EN"),
    ]
    events = [
        clean_event(
            page_id,
            user_id=user_id,
            user_name=user_name,
            domain=domain,
            created_at=utc_time(created_time).isoformat(),
            date_hour=f"2024-12-01-{created_time[:2]}",
        )
        for page_id, user_id, user_name, created_time, domain in page_specs
    ]
    root = tmp_path_factory.mktemp("service")
    store = ServingStore.open(spark, f"{root}/store").create(buckets=4)
    records_df = make_df(
        spark, [log_record(*entry) for entry in enumerate(2 * events)], "processed_log"
    )
    store.write(parse_clean_events(records_df), "load")
    return QueryService(store, ReportTables(spark, f"{root}/reports"))


def collect_page_ids(df) -> list[str]:
    return [row["page_id"] for row in collect_dicts(df)]


def test_domains(service):
    assert collect_tuples(service.domains()) == [("EN",), ("de",), ("en",)]


def test_pages_by_user_sorts_newest_first_then_lexicographically_by_id(service):
    assert collect_page_ids(service.pages_by_user("7")) == ["10", "8", "9"]
    assert collect_page_ids(service.pages_by_user("07")) == []


def test_domain_count_is_zero_for_unknown_domain(service):
    assert collect_tuples(service.domain_count("en")) == [("en", 3)]
    assert collect_tuples(service.domain_count("fr")) == [("fr", 0)]


def test_page_by_id_returns_latest_version(service):
    assert collect_tuples(service.page_by_id("11"), "domain") == [("EN",)]
    assert service.page_by_id("12").isEmpty()


@pytest.mark.parametrize(
    "from_hour, to_hour, expected",
    [
        ("2024-12-1-10", "2024-12-01-14", [("7", "Later name", 3), ("86", "Other", 1)]),
        ("2024-12-01-11", "2031-01-01-00", [("86", "Other", 2)]),
        ("2024-12-01-14", "2024-12-01-10", []),
    ],
)
def test_time_range_bounds_are_inclusive(service, from_hour, to_hour, expected):
    assert (
        collect_tuples(
            service.time_range(from_hour, to_hour), "user_id", "user_name", "page_count"
        )
        == expected
    )


def test_long_time_range_prunes_day_and_hour_partitions(spark, tmp_path):
    store = ServingStore.open(spark, str(tmp_path)).create()
    pages = [page(day, f"2024-12-{day} 10:00") for day in (10, 11, 25, 26)]
    store[PAGES_BY_TIME].upsert(make_df(spark, pages, PAGES_BY_TIME.stored_schema))
    counts_df = QueryService(store, ReportTables(spark, str(tmp_path))).time_range(
        "1999-01-01-00", "2024-12-25-09"
    )
    assert len(
        counts_df.inputFiles()
    ) == 3 and "PartitionFilters: [(concat_ws" in get_physical_plan(counts_df)
    assert collect_tuples(counts_df, "page_count") == [(2,)]


def test_pages_of_users_does_not_rescan_source_table(spark, sample_dir):
    assert not any(
        "pages_by_time" in file
        for file in pages_of_users(spark, sample_dir).inputFiles()
    )


def test_batch_lookup_reads_only_matching_buckets(spark, service):
    result_df = service.store[PAGES_BY_ID].lookup_all(
        make_df(spark, [("9",), ("9",)], "page_id string")
    )
    assert collect_page_ids(result_df) == ["9"] and len(
        result_df.inputFiles()
    ) == 1 < len(service.store[PAGES_BY_ID].files())


@pytest.mark.parametrize(
    "hour", [None, "", "2024-12-01", "2024-12-01-24", "2024-11-31-00", "2024-12-01-10 "]
)
def test_time_range_rejects_malformed_hour(service, hour):
    with pytest.raises(ValueError):
        service.time_range(hour, "2024-12-01-14")


def test_hour_bucket_reads_single_partition_in_table_sort_order(service):
    result_df = service.hour_bucket("2024-12-01-10")
    assert ["/day=2024-12-01/hour=10/" in file for file in result_df.inputFiles()] == [
        True
    ]
    assert collect_page_ids(result_df) == ["10", "8", "9"]


def test_preview_is_sorted_by_key(service):
    assert collect_page_ids(service.preview("pages_by_id")) == ["10", "11", "8", "9"]
    with pytest.raises(ValueError, match="pages_by_time"):
        service.preview("pages")


def test_lookups_deduplicate_pages_across_hour_buckets(spark):
    versions = [
        page(1),
        page(
            1,
            date_hour="2024-12-01-13",
            page_title="Refiled",
            written_at=utc_time("13:00"),
        ),
    ]
    pages_df = make_df(spark, versions, "pages_by_time")
    assert collect_tuples(list_pages_of_user(pages_df, "1"), "place", "page_title") == [
        (1, "Refiled")
    ]
    assert collect_tuples(
        count_pages_of_domain(pages_df, "en.site.example"), "page_count"
    ) == [(1,)]


def test_page_ids_match_as_exact_strings(spark):
    pages_df = make_df(spark, [page("7"), page("07"), page("7 ")], "pages_by_id")
    assert collect_page_ids(find_page(pages_df, "07")) == ["07"]

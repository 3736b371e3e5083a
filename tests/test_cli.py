"""End-to-end CLI tests, from feed ingestion to query results."""

import json
from pathlib import Path

import pytest

from pagepulse.cli import QUERY_METHODS, build_parser, main
from pagepulse.jobs import JOBS
from pagepulse.plans.reports.tables import ReportTables
from pagepulse.schemas import FEED_MESSAGE
from pagepulse.sources.keyed_table import KeyedTable
from pagepulse.sources.logs import FileLog
from pagepulse.sources.store import PAGES_BY_TIME
from pagepulse.streaming.live.counts import DomainHourCounts
from tests.support.rows import (
    append,
    utc_time,
    clean_event,
    feed_message,
    make_df,
    log_record,
    page,
    raw_event,
    collect_tuples,
)


def command(command_line: str) -> None:
    main(command_line.split())


def read_json_output(output_dir: Path) -> list[dict]:
    return [
        json.loads(line)
        for file in output_dir.glob("*.json")
        for line in file.read_text().splitlines()
    ]


def test_pipeline_stages_run_as_separate_commands(spark, tmp_path, capsys):
    events = [raw_event(1), raw_event(2), raw_event(2, title="Renamed"), "no event"]
    append(
        FileLog(f"{tmp_path}/feed", FEED_MESSAGE),
        [feed_message(*entry) for entry in enumerate(events)],
    )
    input_log_option = f"--input-log {tmp_path}/input"
    processed_log_option = f"--processed-log {tmp_path}/processed"
    store_option = f"--store {tmp_path}/store"
    reports_option = f"--reports {tmp_path}/reports"

    command(
        f"intake --feed {tmp_path}/feed {input_log_option} --checkpoint {tmp_path}/progress/intake"
    )
    command(
        f"clean {input_log_option} {processed_log_option} --checkpoint {tmp_path}/progress/clean --show"
    )
    command(
        f"store {processed_log_option} {store_option} --checkpoint {tmp_path}/progress/store --buckets 2"
    )
    command(f"compact {store_option} --table pages_by_id")
    command(f"report {store_option} {reports_option} --as-of 2024-12-01T16:20")
    command(
        f"live domain_hour_counts {processed_log_option} --root {tmp_path}/live --compact"
    )

    command(f"peek --log {tmp_path}/processed")
    assert capsys.readouterr().out.count('"date_hour":"2024-12-01-12"') == 3
    command(f"ask page_by_id 2 {store_option} {reports_option}")
    assert "Renamed" in capsys.readouterr().out
    command(
        f"ask top_users {store_option} {reports_option} --output {tmp_path}/answer --format json"
    )
    [document] = read_json_output(tmp_path / "answer")
    assert document == {
        "time_start": "2024-12-01 09:00:00",
        "time_end": "2024-12-01 15:00:00",
        "top_users": [
            {
                "user_id": "7",
                "user_name": "Name",
                "page_titles": ["Renamed", "Title"],
                "total": 2,
            }
        ],
    }
    assert collect_tuples(DomainHourCounts(spark, f"{tmp_path}/live").read()) == [
        (utc_time("12:00"), "en.site.example", 2)
    ]


@pytest.mark.usefixtures("spark")
def test_chain_command_runs_pipeline_and_reports(tmp_path, capsys):
    append(FileLog(f"{tmp_path}/input"), [log_record(0, raw_event())])
    command(
        f"chain --input-log {tmp_path}/input --root {tmp_path} --as-of 2024-12-01T16:20"
    )
    command(
        f"ask domains_by_hour --store {tmp_path}/store --reports {tmp_path}/reports"
    )
    assert "en.site.example -> 1" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "order, winner", [("log", "Clock_ahead"), ("feed", "Last_sent")]
)
def test_store_order_option_determines_latest_record(tmp_path, capsys, order, winner):
    versions = [("Clock_ahead", "13:00"), ("Last_sent", "12:00")]
    records = [
        log_record(offset, clean_event(page_title=title), ts)
        for offset, (title, ts) in enumerate(versions)
    ]
    log = append(FileLog(f"{tmp_path}/log"), records)
    store_option = f"--store {tmp_path}/store"
    command(
        f"store --processed-log {log.path} {store_option} --checkpoint {tmp_path}/progress --order {order}"
    )
    command(f"ask page_by_id 1 {store_option}")
    assert winner in capsys.readouterr().out


def test_reports_in_store_remain_queryable_after_pages_are_archived(
    spark, tmp_path, capsys
):
    table = KeyedTable(spark, str(tmp_path), PAGES_BY_TIME).create()
    table.upsert(make_df(spark, [page(1)], PAGES_BY_TIME.stored_schema))
    command(f"report --store {tmp_path} --as-of 2024-12-01T16:20")
    command(
        f"archive --store {tmp_path} --table pages_by_time --archive {tmp_path}/archive --before 2024-12-02"
    )
    assert Path(capsys.readouterr().out.strip()).is_file() and table.read().isEmpty()
    command(f"ask top_users --store {tmp_path}")
    assert "Title_1" in capsys.readouterr().out


def test_cql_command_includes_serving_and_report_tables(capsys):
    command("cql --keyspace site")
    statements = capsys.readouterr().out.splitlines()
    assert (
        len(statements) == 7
        and "PRIMARY KEY (time_start, time_end, page_count, user_id)" in statements[-1]
    )


@pytest.mark.parametrize("option, pages", [("", 3), ("--slack 2", 2), ("--slack 0", 1)])
def test_report_includes_pages_in_wrong_partition_within_slack(
    spark, tmp_path, option, pages
):
    rows = [
        page(hour, "14:30", date_hour=f"2024-12-01-{hour}") for hour in (14, 16, 17)
    ]
    table = KeyedTable(spark, str(tmp_path), PAGES_BY_TIME).create()
    table.upsert(make_df(spark, rows, PAGES_BY_TIME.stored_schema))
    command(
        f"report --store {tmp_path} --reports {tmp_path} --as-of 2024-12-01T16:20 {option}"
    )
    assert collect_tuples(
        ReportTables(spark, str(tmp_path)).domain_hours.read(), "count_pages"
    ) == [(pages,)]


@pytest.mark.usefixtures("spark")
def test_run_command_accepts_job_parameters_as_options(sample_dir, tmp_path):
    command(
        f"run table_preview --data {sample_dir} --limit 2 --output {tmp_path}/result --format json"
    )
    assert sorted(row["place"] for row in read_json_output(tmp_path / "result")) == [
        1,
        1,
        2,
        2,
    ]


@pytest.mark.parametrize("group, names", [("run", JOBS), ("ask", QUERY_METHODS)])
def test_help_lists_all_jobs_and_queries(capsys, group, names):
    with pytest.raises(SystemExit):
        build_parser().parse_args([group, "--help"])
    assert set(capsys.readouterr().out.split()) >= set(names)

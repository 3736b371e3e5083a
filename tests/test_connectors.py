"""Tests for feeds, Kafka and Cassandra. Both connectors are replaced by file-backed fakes."""

import json
import pickle
import sys
import uuid
from functools import partial
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamWriter,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from pagepulse.plans.reports.documents import top_users_document
from pagepulse.plans.reports.hourly import ReportWindow, write_reports
from pagepulse.plans.reports.keyed_tables import REPORT_TABLES, KeyedReportTables
from pagepulse.plans.reports.tables import ReportTables
from pagepulse.sources.cassandra import (
    CONNECTOR_FORMAT,
    CassandraTable,
    build_create_table_cql,
)
from pagepulse.sources.feeds import CapturedFeed, open_feed
from pagepulse.sources.logs import FileLog, KafkaLog, open_log
from pagepulse.sources.store import PAGES_BY_ID, PAGES_BY_TIME, SERVING_TABLES
from pagepulse.streaming.cleaner import parse_published_events, start_cleaner
from pagepulse.streaming.intake import start_intake
from pagepulse.streaming.runner import run_streams
from tests.support.rows import (
    utc_time,
    make_df,
    log_record,
    page,
    raw_event,
    collect_tuples,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KAFKA_SCHEMA = (
    "key string, value string, partition int, offset long, timestamp timestamp"
)
EVENT = raw_event()


class FakeBatchWriter(DataSourceReader, DataSourceWriter):
    def __init__(self, folder: str, columns: dict):
        self.folder, self.columns = Path(folder), columns

    def read(self, partition):
        for file in self.folder.iterdir():
            yield from (
                tuple((self.columns | row).values())
                for row in pickle.loads(file.read_bytes())
            )

    def write(self, iterator):
        self.folder.mkdir(exist_ok=True)
        (self.folder / uuid.uuid4().hex).write_bytes(
            pickle.dumps([row.asDict() for row in iterator])
        )
        return WriterCommitMessage()


class FakeStreamWriter(DataSourceStreamWriter):
    def __init__(self, rows: FakeBatchWriter):
        self.rows = rows

    def write(self, iterator):
        return self.rows.write(iterator)


class SingleRecordStreamReader(SimpleDataSourceStreamReader):
    def __init__(self, record: tuple):
        self.record = record

    def initialOffset(self):
        return {"sent": 0}

    def read(self, start):
        return self.readBetweenOffsets(start, {"sent": 1}), {"sent": 1}

    def readBetweenOffsets(self, start, end):
        return iter([self.record][start["sent"] : end["sent"]])


class FakeKafkaSource(DataSource):
    """Fake Kafka topic that emits one event whose title contains the subscription options."""

    def schema(self):
        return KAFKA_SCHEMA

    def simpleStreamReader(self, schema):
        event = EVENT | {
            "page_title": f"{self.options['subscribe']} from {self.options['startingOffsets']}"
        }
        return SingleRecordStreamReader(("7", json.dumps(event), 3, 40, None))


def make_fake_data_source(
    format_name: str, get_ddl, defaults: dict, get_path
) -> type[DataSource]:
    class FakeDataSource(DataSource):
        @classmethod
        def name(cls):
            return format_name

        def schema(self):
            return get_ddl(self.options)

        def reader(self, schema):
            return FakeBatchWriter(
                get_path(self.options), dict.fromkeys(schema.names) | defaults
            )

        def writer(self, schema, overwrite):
            return self.reader(schema)

        def streamWriter(self, schema, overwrite):
            return FakeStreamWriter(self.reader(schema))

    return FakeDataSource


def test_uri_scheme_determines_source_type():
    assert open_log("kafka://one:9092,two:9092/input") == KafkaLog(
        "one:9092,two:9092", "input"
    )
    assert open_log("hdfs:///logs/input") == FileLog("hdfs:///logs/input")
    assert open_feed("sse:hdfs:///capture") == CapturedFeed("hdfs:///capture")
    with pytest.raises(ValueError, match="host:port/topic"):
        open_log("kafka://one:9092")


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_parses_captured_sse_events_into_feed_messages(spark, tmp_path, newline):
    # Synthetic SSE capture with a keep-alive comment, a cursor as the ID, multiline data and an error event.
    events = [
        ":ok",
        'event: message\nid: [{"partition":0,"offset":812}]\ndata: {"note": "data: x"}',
        "id: 813\ndata: {\ndata:  }",
        "event:error\nid: 814\ndata:gone",
    ]
    (tmp_path / "capture").write_bytes(
        "".join(f"{event}\n\n" for event in events).replace("\n", newline).encode()
    )
    assert collect_tuples(
        CapturedFeed(str(tmp_path), newline).read(spark),
        "message_id",
        "event_type",
        "payload",
    ) == [
        (812, "message", '{"note": "data: x"}'),
        (813, "message", "{\n }"),
        (814, "error", "gone"),
    ]


def test_intake_publishes_captured_events_to_kafka_topic(spark, tmp_path, monkeypatch):
    def get_topic_path(options):
        return f"{options['kafka.bootstrap.servers']}/{options.get('topic') or options['subscribe']}"

    metadata = {"partition": 3, "offset": 40, "timestamp": utc_time("12:00")}
    monkeypatch.setattr("pagepulse.sources.logs.KAFKA_FORMAT", "kafka_stand_in")
    spark.dataSource.register(
        make_fake_data_source(
            "kafka_stand_in", lambda _: KAFKA_SCHEMA, metadata, get_topic_path
        )
    )
    payload = json.dumps(raw_event(user_id=7))
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "capture").write_text(
        f"id: 1\ndata: {payload}\n\nid: 2\ndata: broken\n\n"
    )

    topic = KafkaLog(str(tmp_path), "input")
    start_intake(
        spark, open_feed(f"sse:{tmp_path}/feed"), topic, f"{tmp_path}/progress"
    ).awaitTermination()
    assert collect_tuples(topic.read(spark)) == [
        (utc_time("12:00"), 3, 40, "7", payload)
    ]
    topic.append(make_df(spark, [log_record(0, "recovered", key="8")], "input_log"))
    assert collect_tuples(topic.read(spark), "msg_key", "msg_value") == [
        ("7", payload),
        ("8", "recovered"),
    ]


@pytest.mark.parametrize(
    "from_latest, title", [(False, "input from earliest"), (True, "input from latest")]
)
def test_cleaner_sets_kafka_starting_offsets(
    spark, tmp_path, monkeypatch, from_latest, title
):
    monkeypatch.setattr("pagepulse.sources.logs.KAFKA_FORMAT", FakeKafkaSource.name())
    spark.dataSource.register(FakeKafkaSource)
    topic = KafkaLog("broker:9092", "input")
    processed_log = FileLog(f"{tmp_path}/processed")
    start_query = partial(
        start_cleaner,
        spark,
        topic,
        processed_log,
        f"{tmp_path}/progress",
        True,
        from_latest,
    )
    run_streams([start_query], follow=False)
    published_df = parse_published_events(processed_log.read(spark))
    assert collect_tuples(
        published_df, "log_partition", "log_offset", "page_title"
    ) == [(3, 40, title)]


@pytest.fixture
def keyspace(spark, tmp_path):
    ddl_by_table = {
        spec.name: spec.columns.toDDL() for spec in (*SERVING_TABLES, *REPORT_TABLES)
    }

    def get_table_path(options):
        return f"{options['keyspace']}/{options['table']}"

    spark.dataSource.register(
        make_fake_data_source(
            CONNECTOR_FORMAT,
            lambda options: ddl_by_table[options["table"]],
            {},
            get_table_path,
        )
    )
    return str(tmp_path)


def test_cassandra_upsert_deduplicates_batch_by_primary_key(spark, keyspace):
    table = CassandraTable(spark, keyspace, PAGES_BY_ID)
    rows = [
        page(1, page_title="New", log_offset=2),
        page(1, page_title="Old", log_offset=1),
        page(2, log_offset=3),
    ]
    table.upsert(make_df(spark, rows, PAGES_BY_ID.stored_schema))
    assert collect_tuples(table.lookup("1"), "page_id", "page_title") == [("1", "New")]


def test_reports_round_trip_through_cassandra(spark, keyspace, tmp_path):
    pages_table = CassandraTable(spark, keyspace, PAGES_BY_TIME)
    pages_table.upsert(
        make_df(
            spark,
            [page(1, is_bot=True), page(2, "13:00"), page(3, "15:00")],
            PAGES_BY_TIME.stored_schema,
        )
    )
    window = ReportWindow.due_at(utc_time("16:20"))
    keyed_tables = KeyedReportTables(spark, f"{tmp_path}/store", keyspace).create()
    file_tables = ReportTables(spark, f"{tmp_path}/plain")
    for tables in (keyed_tables, file_tables):
        write_reports(
            pages_table.lookup_hours(window.start, window.end), window, tables
        )
    assert (tmp_path / "top_users_stats").is_dir() and len(
        collect_tuples(file_tables.read_all())
    ) == 4
    for read_report in (ReportTables.read_all, top_users_document):
        assert collect_tuples(read_report(keyed_tables)) == collect_tuples(
            read_report(file_tables)
        )


def test_cql_declares_primary_key_and_clustering_order():
    assert build_create_table_cql("site", PAGES_BY_ID).endswith(
        "created_at timestamp, PRIMARY KEY (page_id));"
    )
    assert build_create_table_cql("site", PAGES_BY_TIME).endswith(
        "PRIMARY KEY (date_hour, user_id, created_at, page_id))"
        " WITH CLUSTERING ORDER BY (user_id ASC, created_at DESC, page_id ASC);"
    )

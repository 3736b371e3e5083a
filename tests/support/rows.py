"""Small rows, DataFrames and data folders. All names, sites and titles are made up for the tests."""

import io
import json
import uuid
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagepulse.sources.datasets import TABLE_SCHEMAS
from pagepulse.sources.logs import FileLog


def utc_time(timestamp: str | datetime) -> datetime:
    """Parse a string as a UTC timestamp, defaulting the date to 2024-12-01. Datetimes are returned unchanged."""
    if isinstance(timestamp, datetime):
        return timestamp
    return datetime.fromisoformat(
        timestamp if "-" in timestamp else f"2024-12-01 {timestamp}"
    ).replace(tzinfo=UTC)


def page(page_id, created_at="12:00", user_id="1", **others) -> dict:
    """Build a ``pages_by_time`` row."""
    created_at = utc_time(created_at)
    defaults = {
        "date_hour": f"{created_at:%Y-%m-%d-%H}",
        "user_name": f"Name {user_id}",
        "domain": "en.site.example",
        "page_title": f"Title_{page_id}",
        "is_bot": False,
        "written_at": created_at,
    }
    return (
        defaults
        | {"page_id": str(page_id), "user_id": str(user_id), "created_at": created_at}
        | others
    )


def raw_event(
    page_id=1,
    user_id=7,
    title="Title",
    dt="2024-12-01T12:00:00Z",
    domain="en.site.example",
) -> dict:
    performer = {"user_text": "Name", "user_id": user_id, "user_is_bot": False}
    meta = {"id": f"event-{page_id}", "domain": domain, "dt": dt}
    return {
        "page_id": page_id,
        "page_title": title,
        "performer": performer,
        "meta": meta,
    }


def clean_event(page_id=1, **others) -> dict:
    defaults = {
        "page_title": "Title",
        "user_name": "Name",
        "user_id": 7,
        "is_bot": False,
        "domain": "en.site.example",
        "created_at": "2024-12-01T12:00:00Z",
        "date_hour": "2024-12-01-12",
    }
    return {
        name: value
        for name, value in ({"page_id": page_id} | defaults | others).items()
        if value is not None
    }


def _serialize_payload(value: dict | str | None) -> str | None:
    return json.dumps(value) if isinstance(value, dict) else value


def log_record(
    offset: int, value: dict | str | None, logged_at="12:00", partition=0, key="key"
) -> dict:
    metadata = {
        "logged_at": utc_time(logged_at),
        "log_partition": partition,
        "log_offset": offset,
    }
    return metadata | {"msg_key": key, "msg_value": _serialize_payload(value)}


def feed_message(
    message_id: int, payload: dict | str | None, event_type="message", sent_at="12:00"
) -> dict:
    return {
        "message_id": message_id,
        "sent_at": utc_time(sent_at),
        "event_type": event_type,
        "payload": _serialize_payload(payload),
    }


def _to_arrow_table(rows: list, schema: StructType) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples. The schema is a StructType, a DDL string or an input table name."""
    if isinstance(schema, str):
        schema = TABLE_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_data_folder(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def append(log: FileLog, rows: list[dict]) -> FileLog:
    """Append rows to a log as a single new Parquet file."""
    Path(log.path).mkdir(exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, log.schema), f"{log.path}/{uuid.uuid4().hex}.parquet"
    )
    return log


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan, after AQE has selected join strategies and reused stages."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]

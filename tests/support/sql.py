"""Comparing results with what DuckDB computes from the same files."""

from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory connection with a view for each table of the folder, be it one file or several."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(table / "*.parquet" if table.is_dir() else table)
        ).create_view(table.stem)
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Check for the same columns and the same rows, repeats included, and return how many there are."""
    comparable = {"double": '"{}"::DECIMAL(38, 9)', "timestamp": '"{}"::TIMESTAMP'}
    columns = ", ".join(
        comparable.get(kind, '"{}"').format(name) for name, kind in result.dtypes
    )
    actual = result.toArrow()
    with connect(data_dir) as connection:
        connection.register("actual", actual)
        connection.execute(f"CREATE TABLE expected AS {sql}")

        def only_in(one: str, other: str) -> list[tuple]:
            return connection.sql(
                f"SELECT {columns} FROM {one} EXCEPT ALL SELECT {columns} FROM {other}"
            ).fetchall()

        assert result.columns == connection.table("expected").columns
        surplus = only_in("actual", "expected")
        missing = only_in("expected", "actual")
    assert (
        not surplus and not missing
    ), f"surplus: {surplus[:5]}, missing: {missing[:5]}"
    return actual.num_rows

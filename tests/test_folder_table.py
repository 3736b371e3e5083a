"""Tests that partition overwrites are atomic, delete no files and tolerate failed writes."""

import pytest

from pagepulse.schemas import INT, STRING, record
from pagepulse.sources.files import HadoopPath
from pagepulse.sources.folder_table import PartitionedTable
from pagepulse.sources.layouts import DateLayout
from tests.support.rows import make_df, collect_tuples

MONDAY = "2024-12-02"
TUESDAY = "2024-12-03"
WEDNESDAY = "2024-12-04"


@pytest.fixture
def table(spark, tmp_path):
    return PartitionedTable(
        spark,
        f"{tmp_path}/pages per day",
        record(date=STRING, pages=INT),
        DateLayout("date"),
    )


def write(table: PartitionedTable, *rows: tuple) -> None:
    table.replace(make_df(table.spark, list(rows), "date string, pages int"))


def simulate_failed_write(
    table: PartitionedTable, manifest_chars: int | None, *rows: tuple
) -> None:
    """Fail after writing the data files, leaving the manifest truncated at ``manifest_chars`` (or missing if None)."""
    create_text = HadoopPath.create_text

    def fail_manifest_write(path: HadoopPath, text: str) -> None:
        if manifest_chars is not None:
            create_text(path, text[:manifest_chars])
        raise OSError("A failure that is made up for the test.")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(HadoopPath, "create_text", fail_manifest_write)
        write(table, *rows)


def test_write_overwrites_only_affected_partitions_and_preserves_reader_snapshots(
    table, tmp_path
):
    write(table, (MONDAY, 1), (MONDAY, 2), (TUESDAY, 3))
    snapshot_df = table.read()
    original_files = set(tmp_path.rglob("*.parquet"))
    write(table, (MONDAY, 4), (WEDNESDAY, 5))
    assert collect_tuples(table.read()) == [(MONDAY, 4), (TUESDAY, 3), (WEDNESDAY, 5)]
    assert collect_tuples(table.find([MONDAY, "1999-01-01"])) == [(MONDAY, 4)]
    assert collect_tuples(snapshot_df) == [(MONDAY, 1), (MONDAY, 2), (TUESDAY, 3)]
    assert original_files < set(tmp_path.rglob("*.parquet"))


def test_stale_files_are_never_opened(table, tmp_path):
    write(table, (MONDAY, 1), (TUESDAY, 2))
    write(table, (MONDAY, 3))
    [stale_file] = table.stale_files()
    (tmp_path / "pages per day" / stale_file).write_text(
        "Damage that is made up for the test."
    )
    assert collect_tuples(table.read()) == [(MONDAY, 3), (TUESDAY, 2)]


@pytest.mark.parametrize(
    "listed_chars", [None, 0, -1], ids=["no list", "empty list", "cut list"]
)
def test_failed_write_leaves_table_unchanged_and_can_be_retried(table, listed_chars):
    write(table, (MONDAY, 1))
    simulate_failed_write(table, listed_chars, (MONDAY, 2), (TUESDAY, 2))
    assert collect_tuples(table.read()) == [(MONDAY, 1)]
    write(table, (MONDAY, 2), (TUESDAY, 2))
    assert (
        collect_tuples(table.read()) == [(MONDAY, 2), (TUESDAY, 2)]
        and len(table.stale_files()) == 3
    )


def test_is_written_only_after_committed_write_even_if_empty(table):
    assert not table.is_written()
    simulate_failed_write(table, -1, (MONDAY, 1))
    assert not table.is_written()
    write(table)
    assert table.is_written() and table.read().isEmpty()


def test_recent_partition_lookup_skips_older_manifests(table, monkeypatch):
    for day in (MONDAY, TUESDAY, WEDNESDAY):
        write(table, (day, 1))
    opened_paths, read_text = [], HadoopPath.read_text
    monkeypatch.setattr(
        HadoopPath,
        "read_text",
        lambda path: opened_paths.append(path) or read_text(path),
    )
    assert (
        collect_tuples(table.find([WEDNESDAY])) == [(WEDNESDAY, 1)]
        and len(opened_paths) == 1
    )

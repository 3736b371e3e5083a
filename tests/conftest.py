import os

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from pagepulse.operators import ordered
from tests.support.odd_tables import odd_tables
from tests.support.rows import get_physical_plan, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # A time zone with a 45-minute offset exposes code that uses the session time zone instead of UTC.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample data folder {name}.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    """A data directory with a few thousand realistic events."""
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """A data directory large enough to evaluate estimates and models."""
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """A data directory with a few hundred edge-case rows."""
    return write_data_folder(tmp_path_factory.mktemp("odd"), **odd_tables())


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of the latest Parquet write to each path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans[path] = get_physical_plan(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def always_sliced(monkeypatch):
    """Force ordered groups of any size to be split into slices, as large groups are."""
    monkeypatch.setattr(ordered, "LEAST_SLICE_ROWS", 1)

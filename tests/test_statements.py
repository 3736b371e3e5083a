"""Tests for the registered jobs. A job with a companion ``.sql`` file is expected to match that query's result."""

from pathlib import Path

import pytest

import pagepulse
from pagepulse.jobs import JOBS
from pagepulse.statements import build_query
from tests.support.rows import write_data_folder

SQL_STATEMENT_NAMES = {
    path.stem for path in Path(pagepulse.__file__).parent.rglob("*.sql")
}
SQL_JOBS = [name for name in JOBS if name in SQL_STATEMENT_NAMES]

# Physical plan operators that compare all pairs of rows or evaluate row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, name):
    assert JOBS[name](spark, write_data_folder(tmp_path)).collect() == []

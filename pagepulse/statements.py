"""Load the ``.sql`` files next to the jobs, which define each job's result in plain DuckDB SQL.

Statements read the input tables by name and return timezone-naive UTC timestamps. A statement can reference
another by its file name, as if it were a table.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> dict[str, list[str]]:
    """Map ``name`` and each statement it transitively depends on to their direct dependencies."""
    direct_deps = sorted(
        set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[name]))
        & _load_sql_files().keys()
    )
    return {name: direct_deps} | {
        node: deps
        for dep in direct_deps
        for node, deps in _resolve_dependencies(dep).items()
    }


def build_query(name: str) -> str:
    """Build a self-contained query for ``<name>.sql``, with its dependencies as CTEs."""
    ctes = [
        f"{node} AS (\n{_load_sql_files()[node]})"
        for node in TopologicalSorter(_resolve_dependencies(name)).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

"""Independent DuckDB SQL reference queries that the tests use to verify each job's output.

Each statement is stored in the ``sql`` directory next to its job and is named after its result. It can
reference the landed tables and the results of other statements by name.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def list_statement_names() -> list[str]:
    """Return the names of all SQL statements."""
    return list(_load_statements())


def build_cross_check_sql(name: str) -> str:
    """Build a single query over the landed tables, with the named statement and its dependencies as CTEs."""
    statements = _load_statements()
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        referenced_tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements[current])
        dependencies[current] = sorted(statements.keys() & referenced_tables)
        pending.extend(
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        )
    ctes = (
        f"{cte_name} AS (\n{statements[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

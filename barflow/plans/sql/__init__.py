"""Independent reference implementations of the exact queries, in plain DuckDB SQL over the input tables.

The SQL favours readability over scalability, and the tests compare the Spark queries against it. A file may
start with ``-- uses: a, b AS c`` to include other files as common table expressions (CTEs).
"""

from __future__ import annotations

from importlib.resources import files

_USES_PREFIX = "-- uses: "


def has_sql(name: str) -> bool:
    """Return whether the query `name` has a reference SQL file."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def build_expected_sql(name: str) -> str:
    """Build a self-contained SQL statement for `name`, recursively inlining its dependencies as CTEs."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    if not sql.startswith(_USES_PREFIX):
        return sql
    dependencies = [
        item.split(" AS ")
        for item in sql.splitlines()[0].removeprefix(_USES_PREFIX).split(", ")
    ]
    ctes = ",\n".join(
        f"{parts[-1]} AS (\n{build_expected_sql(parts[0])})" for parts in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"

"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

Each file contains one statement over the input tables. An optional first line `-- uses: a, b`
declares the files it depends on. Tests compare each query with the statement of the same name.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"-- uses: (.*)\n")


def statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    entries = files(__name__).iterdir()
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in entries
        if entry.name.endswith(".sql")
    )


def build_standalone_sql(name: str) -> str:
    """Build a runnable statement that includes all of its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    statements = {}
    if uses_match := _USES_PATTERN.match(sql):
        for dependency in uses_match[1].split(", "):
            statements |= _resolve_dependencies(dependency)
    return statements | {name: sql}

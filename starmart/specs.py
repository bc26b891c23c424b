"""Reference SQL specs, in DuckDB's dialect, that define the expected query results.

The specs favor clarity over scalability, and the tests validate the Spark queries against them. Each is stored
in the ``sql`` directory of its query's package and can reference input tables and other specs by name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_TABLE_REFERENCE = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def list_spec_names() -> list[str]:
    """List the names of all specs, covering both queries and their shared intermediate steps."""
    return sorted(_statements())


def build_spec_sql(name: str) -> str:
    """Build a standalone query over the input tables for the spec ``name``."""
    return prepend_spec_ctes(_statements()[name])


def prepend_spec_ctes(query: str) -> str:
    """Prepend the specs that ``query`` depends on as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS (\n{_statements()[name]})" for name in _resolve_dependencies(query)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_dependencies(query: str) -> list[str]:
    """Return the names of the specs that ``query`` transitively depends on, in topological order."""
    direct_deps = [
        name for name in _TABLE_REFERENCE.findall(query) if name in _statements()
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in [*_resolve_dependencies(_statements()[name]), name]
        )
    )


@cache
def _statements() -> dict[str, str]:
    sql_dirs = [
        package / "sql"
        for package in files("starmart").iterdir()
        if (package / "sql").is_dir()
    ]
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for sql_file in sql_dir.iterdir()
    }

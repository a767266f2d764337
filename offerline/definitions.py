"""Reference SQL definitions of the query results.

Each query with an exact result has a file in its package's ``sql`` folder. The files are written
for DuckDB over views named after the input tables. They share nothing with the Spark code, so they
serve both as a precise specification and as an independent check of it.

A file declares its dependencies in a comment. A dependency's input table can be overridden::

    -- uses: row_id, enriched_listings with decode_messages as listings
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_DEPENDENCY_PATTERN = re.compile(r"(\w+)(?: with (\w+) as (\w+))?")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def is_defined(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _find_sql_files()


def load_definition(name: str) -> str:
    """Load the named definition as a self-contained SQL statement."""
    return expand_dependencies(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_dependencies(statement: str) -> str:
    """Prepend a statement's dependencies as common table expressions (CTEs)."""
    ctes = []
    for name, source, alias in _DEPENDENCY_PATTERN.findall(
        ", ".join(_USES_DIRECTIVE_PATTERN.findall(statement))
    ):
        body = load_definition(name)
        if source:
            source_sql = (
                load_definition(source)
                if is_defined(source)
                else f"SELECT * FROM {source}\n"
            )
            body = f"WITH {alias} AS (\n{source_sql})\nSELECT * FROM (\n{body})\n"
        ctes.append(f"{name} AS (\n{body})")
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})\n"
        if ctes
        else statement
    )

"""Reference SQL for validating query results on a second engine.

Each statement lives in the ``sql`` folder of its query's package and is written for DuckDB, against
views named after the tables. ``${name}`` includes another statement as a subquery.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the named query has a reference SQL statement."""
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """Load the named SQL statement and expand its includes."""
    return expand_includes(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_includes(statement: str) -> str:
    """Replace every ``${name}`` with the named statement in parentheses."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_sql(match[1])})", statement)

"""Reference implementations of the jobs in plain DuckDB SQL.

The queries are stored in ``sql/`` directories next to the jobs and expect a view named after each table. They
share no code with the jobs, so tests can compare the two. A ``${name}`` placeholder includes another file
containing common table expressions shared by several queries.

DuckDB divides decimals as doubles, so the queries use integer division with one extra decimal place and rely
on the final cast to round half-up.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_sql(name: str) -> bool:
    return name in _find_sql_files()


def read_sql(name: str) -> str:
    """Return the named job's reference query as a single statement, with placeholders expanded."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8").strip())
    return template.substitute(
        {
            placeholder: read_sql(placeholder)
            for placeholder in template.get_identifiers()
        }
    )

"""Reference SQL statements, in DuckDB's dialect, for jobs with exact results.

A `.sql` file next to a job defines its expected output without regard to scalability, and the tests compare
the job against it. A `{{name}}` placeholder expands to the statement of that name as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_statement(name: str) -> str:
    """Load the named SQL statement, expanding its placeholders recursively."""
    sql = _sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )


def has_statement(name: str) -> bool:
    """Return whether the named SQL statement exists. Approximate jobs and models have none."""
    return name in _sql_files()

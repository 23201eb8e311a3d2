"""Expected job results, defined independently in DuckDB SQL with each input table as a view of the same name.

``sql/<job>.sql`` holds a job's query. A ``{{name}}`` placeholder expands to a subquery containing another job's
query or a shared fragment from ``sql/shared``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def load_sql_files(folder: Path = SQL_FOLDER) -> dict[str, str]:
    """Return the expanded query from each ``.sql`` file in a folder, keyed by file stem."""
    return {
        path.stem: expand_subqueries(path.read_text(encoding="utf-8"))
        for path in sorted(folder.glob("*.sql"))
    }


def expand_subqueries(sql: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with its subquery."""

    def load_subquery(match: re.Match[str]) -> str:
        (path,) = SQL_FOLDER.rglob(f"{match[1]}.sql")
        return f"(\n{expand_subqueries(path.read_text(encoding='utf-8'))})"

    return re.sub(r"\{\{(\w+)\}\}", load_subquery, sql)

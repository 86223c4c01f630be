"""Reference SQL for some jobs, as DuckDB queries over the tables registered as views by name.

Each ``plans/sql/<job>.sql`` states independently what the job of that name
returns; the test suite runs it and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def reference_sql() -> dict[str, str]:
    """Job name to SQL text."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}

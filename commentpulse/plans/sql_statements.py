"""Plain SQL statements of the jobs whose result SQL states exactly.

Each ``sql/<job>.sql`` file reads the landed tables as views named after
them (DuckDB dialect) and is used by the tests to check the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_statements() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

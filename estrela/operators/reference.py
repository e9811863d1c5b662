"""Reference SQL (DuckDB dialect) kept beside the operators it describes.

Each ``<query>.sql`` file in this folder states, over the raw feeds registered
as views under their own names, exactly what the query of that name returns.
The test suite runs both and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))

"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each statement lives in ``sql/<what it computes>.sql`` and runs over the tables registered as
views under their own names.  ``{orders_check_rows}`` stands for the aligned rows of the keyed
orders check, shared by several statements.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    if "{orders_check_rows}" in text:
        text = text.replace("{orders_check_rows}", (SQL_DIR / "orders_check_rows.sql").read_text())
    return text

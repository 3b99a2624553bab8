"""Whole queries and jobs: each function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder of Parquet tables named ``<table>.parquet``. Jobs that
also write side outputs (quarantines, rejects, late rows, sinks) take an
optional output folder; without one, side outputs go under the session's
shared checkpoint folder.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what a query returns, over views named like the tables."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))

"""The jobs: each takes input DataFrames and returns a result DataFrame."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def result_sql(name: str) -> str:
    """Plain SQL that states what the job ``name`` returns, for checking the job.

    The SQL is written for DuckDB over views named after the input tables.
    """
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def result_sql_names() -> list[str]:
    """Names of the jobs that have result SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))

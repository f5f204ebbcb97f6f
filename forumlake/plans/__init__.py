"""Jobs: each reads a folder of forum tables, runs the operators and, where the
job's purpose is to maintain a table, writes it into a lake under the shared
folder.  Every job takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Reference SQL that states what the job of that name returns (DuckDB dialect,
    tables as views under their own names)."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))

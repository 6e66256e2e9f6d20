"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named for the job it checks and reads the raw input tables as
views of the same names. Tests run the SQL with DuckDB and compare the result
with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name → SQL text, for every ``*.sql`` file in this folder."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}

"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file computes the result of the job of the same name over
the tables registered as views under their own names. The test suite runs them
in DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every reference query shipped."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}

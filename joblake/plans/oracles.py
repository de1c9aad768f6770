"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file beside this module computes the job's result from
the input tables registered as views under their own names.  The test suite
compares every job that has such a file with its SQL result.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}

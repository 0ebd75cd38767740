"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<query>.sql`` file in this folder computes the named job's result
straight from the tables, registered as views under their table names. Tests
compare the jobs with these statements.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}

"""Reference SQL (DuckDB dialect) stating what some jobs return, over the raw tables.

Each ``<job>.sql`` file beside the job modules computes the same rows as the job of that name, by
brute force where the job is clever (the plant rollup expands every
registry-name-filing combination), so the two can be compared in tests.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}

"""Plain SQL statements of what the jobs return, kept beside them as ``<job>.sql`` files.

Each file states in plain SQL what one job returns, over the raw fleet tables
registered as views under their table names.  The tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL, for every job that has a SQL statement of its result."""
    return {path.stem: path.read_text() for path in sorted(_HERE.glob("*.sql"))}

"""DuckDB statements that state what a query returns, for checking results.

Each ``<query>.sql`` file beside an operator module is one statement over
views named like the store's tables (``visit_actions``, ``page_paths``,
``log_files``). They are written for clarity, not speed.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def duckdb_statement(name: str) -> str | None:
    """The DuckDB statement of a query, or None when it has none."""
    for path in _ROOT.rglob(f"{name}.sql"):
        return path.read_text()
    return None


def all_duckdb_statements() -> dict[str, str]:
    """Every query name with a DuckDB statement."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}

"""Reference DuckDB queries that define each job's expected output.

The queries are written for clarity rather than scale. Each is stored in the ``sql`` directory next
to its job's code, and the tests compare the job's output against it.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_TERMS_PATH = _PACKAGE_DIR / "operators" / "sql" / "shared_terms.sql"


def with_shared_terms(query: str) -> str:
    """Combine the shared SQL and ``query`` into one statement.

    The statement expects views with the same names as the input tables.
    """
    return f"{_SHARED_TERMS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query})"


def sql_definitions() -> dict[str, str]:
    """Return the reference queries, keyed by job name."""
    files = sorted(
        path for path in _PACKAGE_DIR.rglob("*.sql") if path != _SHARED_TERMS_PATH
    )
    return {
        path.stem: with_shared_terms(path.read_text(encoding="utf-8")) for path in files
    }

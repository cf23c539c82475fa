"""Loader for the DuckDB statements in `sql/`, independent reference implementations of the queries.

The statements expect each input table as a view of the same name. A file may start with a directive
like `-- steps: raw_cells typed_cells` to include those files from `sql/steps/` as CTEs.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"
_CTE_DIRECTIVE = "-- steps:"


def load_statements(folder: Path = _SQL_DIR) -> dict[str, str]:
    """Load each SQL file in `folder` with its CTEs prepended, keyed by query name."""
    return {
        file.stem: _prepend_ctes(file.read_text("utf-8"))
        for file in sorted(folder.glob("*.sql"))
    }


def _prepend_ctes(sql: str) -> str:
    if not sql.startswith(_CTE_DIRECTIVE):
        return sql
    steps, body = sql.removeprefix(_CTE_DIRECTIVE).split("\n", 1)
    ctes = (
        (_SQL_DIR / "steps" / f"{step}.sql").read_text("utf-8")
        for step in steps.split()
    )
    return f"WITH RECURSIVE\n{', '.join(ctes)}SELECT * FROM (\n{body})"

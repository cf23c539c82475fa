"""DuckDB SQL equivalents of selected corpus queries, over the same tables."""

from pathlib import Path


def get_query_sql(query_name: str) -> str:
    """Return the SQL equivalent of the named function in `queries`."""
    return Path(__file__).with_name(f"{query_name}.sql").read_text(encoding="utf-8")

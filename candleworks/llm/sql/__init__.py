"""DuckDB SQL equivalents of the exact corpus queries, written against views named after the input tables."""

from importlib.resources import files


def get_equivalent_sql(query_name: str) -> str:
    """Return the SQL that produces the same result as the named query."""
    return (files(__name__) / f"{query_name}.sql").read_text(encoding="utf-8")

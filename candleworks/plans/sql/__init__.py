"""Independent reference implementations of the built-in queries in plain DuckDB SQL.

`<query>.sql` runs over views named after the input tables. `{{name}}` expands to the subquery `shared/<name>.sql`.
Queries with approximate or model-based results have no SQL equivalent.
"""

import re
from importlib.resources import files


def expand_subqueries(query: str) -> str:
    """Recursively replace each `{{name}}` placeholder with its shared subquery."""

    def load_subquery(match: re.Match) -> str:
        return f"({expand_subqueries((files(__name__) / 'shared' / f'{match[1]}.sql').read_text(encoding='utf-8'))})"

    return re.sub(r"\{\{(\w+)\}\}", load_subquery, query)


def get_equivalent_sql() -> dict[str, str]:
    """Return runnable SQL keyed by query name."""
    templates = {
        f.name: f.read_text(encoding="utf-8")
        for f in files(__name__).iterdir()
        if f.name.endswith(".sql")
    }
    return {
        name.removesuffix(".sql"): expand_subqueries(templates[name])
        for name in sorted(templates)
    }

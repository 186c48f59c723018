"""Reference implementations of the reports in plain DuckDB SQL, favouring readability over performance.

Tests compare each report with the SQL file of the same name. An ``{{other}}`` placeholder expands to the query in
``other.sql``.
"""

import re
from importlib.resources import files


def has_sql(name: str) -> bool:
    """Return whether a SQL file exists for ``name``."""
    return (files(__name__) / f"{name}.sql").is_file()


def get_sql(name: str) -> str:
    """Load the named SQL query and recursively expand its placeholders."""
    template = (files(__name__) / f"{name}.sql").read_text()
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{get_sql(match.group(1))})", template
    )

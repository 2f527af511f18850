"""Independent DuckDB SQL reference implementations used to verify query results in tests.

The statements in ``sql/`` reference the four tables in a data directory by name. A ``$name``
placeholder includes the statement in ``sql/name.sql`` as a subquery.
"""

import re
from importlib import resources


def expand_includes(statement: str) -> str:
    """Recursively replace each ``$name`` placeholder with its subquery."""
    return re.sub(
        r"\$(\w+)", lambda match: f"(\n{load_cross_check_sql(match[1])})", statement
    )


def load_cross_check_sql(name: str) -> str:
    """Load the SQL for the named query, with all includes expanded."""
    sql_file = resources.files(__package__) / "sql" / f"{name}.sql"
    return expand_includes(sql_file.read_text(encoding="utf-8"))

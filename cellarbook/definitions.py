"""Reference queries in DuckDB SQL that define each job's expected output.

Each query is stored in the ``sql`` directory next to its job. The queries favour readability over speed, and
the tests compare job output against them. A ``{{name}}`` placeholder expands to the named query as a subquery.
"""

import re
from pathlib import Path


def find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_sql(name: str) -> str:
    """Load a query and recursively expand its placeholders. It reads from views named after the input tables."""
    query = find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)}}", lambda match: f"(\n{load_sql(match[1])})", query)

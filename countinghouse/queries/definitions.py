"""Reference implementations of the queries, written as plain DuckDB SQL in `sql/`.

The statements are deliberately unoptimized, joining whole tables with no pre-aggregation. Tests
compare query results against them. A `$name` placeholder expands to that statement as a subquery.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def list_definition_names() -> list[str]:
    return sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())


def load_definition(name: str) -> str:
    """Load the named SQL statement with all references expanded."""
    return expand_references((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def expand_references(statement: str) -> str:
    """Replace each `$name` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{load_definition(match[1])})", statement
    )

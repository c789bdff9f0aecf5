"""Loader for the reference SQL files stored alongside the queries."""

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent


def load_sql(name: str) -> str:
    """Load the DuckDB statement in ``<name>.sql`` and expand its includes."""
    (path,) = _PLANS_DIR.glob(f"*/{name}.sql")
    return expand_includes(path.read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named statement as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", sql)

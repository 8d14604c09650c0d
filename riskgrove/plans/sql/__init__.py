"""DuckDB SQL reference implementations of the named queries, over the same tables.

The statements are not designed to scale and share no code with the Spark versions, so they provide
an independent check. ``$name`` in a statement expands to the subquery in ``views/name.sql``.
"""

from __future__ import annotations

import re
from importlib import resources


def statement_names() -> list[str]:
    entries = resources.files(__name__).iterdir()
    return sorted(
        e.name.removesuffix(".sql") for e in entries if e.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Load the SQL for a named query, with all view references inlined."""
    return with_views(resources.files(__name__).joinpath(f"{name}.sql").read_text())


def with_views(sql: str) -> str:
    return re.sub(
        r"\$(\w+)", lambda match: f"(\n{statement('views/' + match[1])})", sql
    )

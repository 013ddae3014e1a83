"""Reference SQL definitions of job results, in the DuckDB dialect.

A ``.sql`` file next to a job defines its expected output, written for clarity rather than
scale. The test suite compares each job with its definition. Within a file, ``$name``
references the definition in ``name.sql``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def definition_files() -> dict[str, Path]:
    """Return the path of each SQL definition, keyed by name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def expand_sql_references(sql: str) -> str:
    """Replace each ``$name`` in ``sql`` with the referenced definition as a subquery."""
    return re.sub(
        r"\$(\w+)", lambda match: f"(\n{load_sql_definition(match[1])}\n)", sql
    )


def load_sql_definition(name: str) -> str:
    """Load a definition as a self-contained SQL statement over the input tables."""
    return expand_sql_references(
        definition_files()[name].read_text(encoding="utf-8").strip()
    )

"""Reference implementations of the jobs in plain DuckDB SQL.

Each specification is a ``.sql`` file next to the job it describes, written for clarity rather than
scale. It reads the input tables as views of the same name, and ``${name}`` references the query in
another file. The tests compare every job's output against its specification.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_specification(name: str) -> str:
    """Load the query in ``name.sql`` with all references expanded."""
    return expand_references(_SQL_FILES[name].read_text(encoding="utf-8"))


def has_specification(name: str) -> bool:
    """Return whether a specification with the given name exists."""
    return name in _SQL_FILES


def expand_references(sql: str) -> str:
    """Inline each ``${name}`` reference in ``sql`` as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_specification(match[1])})", sql
    )

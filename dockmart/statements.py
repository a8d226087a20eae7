"""Reference SQL statements that define each job's expected output, stored next to the job's code.

They target DuckDB and favour clarity over performance. The tests compare every job against its statement.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)(?::([^}]*))?\}")


def has_statement(name: str) -> bool:
    """Return whether ``name.sql`` exists in the package."""
    return name in _SQL_FILES


def load_statement(name: str, argument: str = "") -> str:
    """Load ``name.sql`` and expand its includes.

    ``${other}`` expands to ``other.sql`` in parentheses; ``${other:text}`` also substitutes ``text`` for its ``$1``.
    """
    sql = _SQL_FILES[name].read_text(encoding="utf-8").replace("$1", argument)
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_statement(*match.groups(''))})", sql
    )

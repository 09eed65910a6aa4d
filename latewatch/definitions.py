"""Reference implementations of the exact queries, in plain DuckDB SQL.

The statements are in the ``sql`` directory next to each query's code. They follow the definitions literally and
are not optimised for scale. They serve as documentation and produce the expected results in tests; no job runs them.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}
_SQL_REFERENCE = re.compile(r"\$\{(\w+)\}")


def names() -> list[str]:
    return list(_SQL_FILES)


def sql(name: str) -> str:
    """Return the fully expanded SQL for ``name``, which references only the input tables."""
    return expand_sql_references(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql_references(statement: str) -> str:
    """Replace each ``${name}`` placeholder with the named statement as a subquery."""
    return _SQL_REFERENCE.sub(lambda match: f"(\n{sql(match[1])})", statement)

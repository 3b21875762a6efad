"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

The statements live in each package's `sql` folder, and the tests compare the Spark results against
them. A `{{name}}` placeholder includes the statement with that name.
"""

import re
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def load_sql(name: str) -> str:
    """Load the statement in `<name>.sql` and expand its includes."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return expand(path.read_text(encoding="utf-8"))


def expand(statement: str) -> str:
    """Replace each `{{name}}` placeholder with the named statement."""
    return _INCLUDE.sub(lambda match: f"\n{load_sql(match[1])}", statement)

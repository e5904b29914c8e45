"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each is stored in a ``.sql`` file next to the code it describes. They favour clarity over speed,
and the tests compare the Spark jobs' output against them. A ``{name}`` placeholder expands to the
statement with that name, as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_sql(name: str) -> str:
    """Load a statement and expand its placeholders. The SQL references input tables by name."""
    for path in _PACKAGE.glob(f"*/{name}.sql"):
        return re.sub(
            r"\{([a-z_]+)\}",
            lambda match: f"(\n{load_sql(match[1])})",
            path.read_text(),
        )
    raise KeyError(f"no statement is called {name!r}")

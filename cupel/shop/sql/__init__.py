"""Reference implementations of the shop jobs in DuckDB SQL over the input tables.

The queries favor clarity over speed, and the tests compare each job with its reference query.
In a SQL file, ``${name}`` includes the statement from ``name.sql`` as a subquery.
"""

import re
from importlib import resources


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` and expand its includes."""
    return expand_includes(
        (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_includes(sql: str) -> str:
    """Replace each ``${name}`` placeholder with the named statement as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)

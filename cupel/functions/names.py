"""Column name escaping, so that dots and backticks in source headers are treated literally."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Return the name as a backtick-quoted Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Return the names as a comma-separated list of quoted Spark SQL identifiers."""
    return ", ".join(quoted(name) for name in names)


def column(name: str) -> Column:
    """Return the top-level column with this exact name."""
    return F.col(quoted(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Return the top-level columns with these exact names."""
    return [column(name) for name in names]


def all_not_null(names: Iterable[str]) -> Column:
    """Return whether all of the named columns are non-null."""
    return reduce(and_, (col.isNotNull() for col in columns(names)))

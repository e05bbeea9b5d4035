"""A helper for building complex array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate an expression used inside a lambda for every array element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]

"""Prebuilt jobs for a shop that delivers its orders, products and users in weekly drops.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. ``data_dir`` contains the
Parquet tables described in ``cupel.shop.feeds``. Jobs that write tables use a new warehouse under
``spark.checkpoint.dir``, which keeps their files isolated from other jobs.
"""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from cupel.shop import (
    batch_loads,
    feed_health,
    gold,
    medallion,
    sales,
    samples,
    sender_files,
    silver,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    samples,
    batch_loads,
    medallion,
    sender_files,
    silver,
    gold,
    sales,
    feed_health,
)


def discover_jobs(modules: Iterable[ModuleType] = _MODULES) -> dict[str, Job]:
    """Return every public function defined in the given modules, keyed by job name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }

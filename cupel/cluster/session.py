"""Spark session helpers and recommended settings. Job results never depend on these settings."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Scheduled runs finish before anyone opens the UI, and the event log has the same metrics.
    "spark.ui.enabled": "false",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_lock = threading.Lock()
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    name: str = "cupel", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to ``spark-submit``."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def get_parallelism(spark: SparkSession) -> int:
    """Return the shuffle partition count if explicitly set, otherwise the default parallelism."""
    return int(
        spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    )


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a session config value, unless the user has already set it.

    Overlapping contexts are reference counted, and the key is unset when the last one exits.
    """
    with _lock:
        is_managed = (spark, key) in _conf_ref_counts or spark.conf.get(
            key, None
        ) is None
        if is_managed:
            _conf_ref_counts[spark, key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        if is_managed:
            _release_conf(spark, key)


def _release_conf(spark: SparkSession, key: str) -> None:
    with _lock:
        _conf_ref_counts[spark, key] -= 1
        if not _conf_ref_counts[spark, key]:
            del _conf_ref_counts[spark, key]
            spark.conf.unset(key)

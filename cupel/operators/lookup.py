"""Skew-resistant many-to-one joins."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.cluster.scratch import materialize
from cupel.functions.names import columns
from cupel.operators.skew import ROWS_PER_TASK, SALT_COLUMN, HotKeys

MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` of any size that has one row per key.

    The result matches a regular join. Hot keys are salted across several tasks by a hash of the
    ``spread_by`` columns, and their lookup rows are replicated for each salt value. Salting is
    skipped if the lookup is small enough for Spark to broadcast automatically.
    """
    if df.select(columns(on)).dtypes != lookup.select(columns(on)).dtypes:
        raise TypeError(
            f"the join columns {list(on)} must have the same types on both sides"
        )
    if _is_auto_broadcast(lookup):
        return df.join(lookup, list(on), how)
    hot_keys = HotKeys(df, on, rows_per_task)
    return (
        hot_keys.deal(df, spread_by)
        .join(hot_keys.copy(lookup), [*on, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def adaptive_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner-join ``df`` to a ``lookup`` that is usually small, such as one row per file.

    Spark cannot reliably estimate an aggregate's output size, so the lookup is materialized and
    measured first. If it fits, it is broadcast to avoid shuffling ``df``; otherwise this falls
    back to ``salted_lookup_join``.
    """
    if not _is_auto_broadcast(lookup):
        lookup = materialize(lookup)
        size_bytes = (
            lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
        )
        if size_bytes <= max_broadcast_bytes:
            return df.join(F.broadcast(lookup), list(on))
    return salted_lookup_join(df, lookup, on, spread_by)


def _is_auto_broadcast(lookup: DataFrame) -> bool:
    """Whether the optimizer's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = lookup.sparkSession._jsparkSession.sessionState().conf()
    return int(str(estimated_bytes)) <= sql_conf.autoBroadcastJoinThreshold()

"""Per-batch audit reports for a keyed merge, derived from the input feed alone.

Every report first aggregates the feed to one row per key and batch, so window partitions are
bounded by the number of batches, even for hot keys. Unpartitioned windows only run over one row
per batch or over a top-N result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cupel.functions.names import all_not_null, column, columns
from cupel.operators.latest import MergeRule, latest_row_agg
from cupel.operators.lookup import salted_lookup_join


def build_change_feed(
    feed: DataFrame, rule: MergeRule, batch_column: str, tracked: Sequence[str]
) -> DataFrame:
    """Return the inserts and updates produced by merging the batches in ascending order.

    Emits one row per batch and key whose latest version changes in that batch, with
    ``change_type`` and the ``old_`` and ``new_`` value of each ``tracked`` column.
    """
    old, new = F.col("old"), F.col("new")
    tracked_values = [
        F.col(version)[name].alias(f"{version}_{name}")
        for name in tracked
        for version in ("old", "new")
    ]
    change_type = F.when(old.isNull(), "insert").otherwise("update")
    return (
        feed.groupBy(columns([batch_column, *rule.keys]))
        .agg(latest_row_agg(feed.schema, rule).alias("new"))
        .withColumn("old", F.max(new).over(_prior_batches_window(rule, batch_column)))
        .where(old.isNull() | (new > old))
        .select(
            *columns([batch_column, *rule.keys]),
            change_type.alias("change_type"),
            *tracked_values,
        )
    )


def merge_outcomes(feed: DataFrame, rule: MergeRule, batch_column: str) -> DataFrame:
    """Count inserted, updated and ignored (stale) keys per batch, and the resulting gold rows.

    An existing key counts as updated if the batch's sequence value is at least its prior maximum.
    """
    prior_batches = _prior_batches_window(rule, batch_column)
    key_stats = (
        feed.groupBy(columns([batch_column, *rule.keys]))
        .agg(
            F.count("*").alias("rows_in"),
            F.max(column(rule.sequence_column)).alias("newest"),
        )
        .withColumns(
            {
                "known": F.count("*").over(prior_batches) > 0,
                "before": F.max("newest").over(prior_batches),
            }
        )
    )
    key_exists = F.col("known")
    is_current = F.col("newest").eqNullSafe(F.greatest("newest", "before"))
    return (
        key_stats.groupBy(column(batch_column))
        .agg(
            F.sum("rows_in").alias("rows_in"),
            F.count_if(~key_exists).alias("inserted_ids"),
            F.count_if(key_exists & is_current).alias("updated_ids"),
            F.count_if(key_exists & ~is_current).alias("ignored_ids"),
        )
        .withColumn(
            "gold_rows",
            F.sum("inserted_ids").over(Window.orderBy(column(batch_column))),
        )
    )


def find_late_rows(
    feed: DataFrame, rule: MergeRule, batch_column: str, row_id: Column
) -> DataFrame:
    """Find late-arriving rows, whose key already had a newer version in an earlier batch.

    Returns the key, batch and event time with ``newest_before`` and ``behind_micros``. Rows with a
    null key or event time are ignored. ``row_id`` distinguishes exact duplicates, so that a heavily
    duplicated row is still salted across tasks.
    """
    group_keys = [*rule.keys, batch_column]
    event_time = column(rule.sequence_column)
    events = feed.select(*columns(group_keys), event_time, row_id.alias("_row"))
    keyed_rows = events.where(all_not_null(rule.keys))
    late_groups = (
        keyed_rows.groupBy(columns(group_keys))
        .agg(F.min(event_time).alias("oldest"), F.max(event_time).alias("newest"))
        .withColumn(
            "newest_before",
            F.max("newest").over(_prior_batches_window(rule, batch_column)),
        )
        .where(F.col("oldest") < F.col("newest_before"))
        .drop("oldest", "newest")
    )
    # Without the coalesce, Spark would infer a not-null filter that parses every timestamp again.
    is_late = F.coalesce(event_time, "newest_before") < F.col("newest_before")
    lag_micros = F.unix_micros("newest_before") - F.unix_micros(event_time)
    return (
        salted_lookup_join(keyed_rows, late_groups, group_keys, spread_by=["_row"])
        .where(is_late)
        .select(
            *columns(group_keys),
            event_time,
            "newest_before",
            lag_micros.alias("behind_micros"),
        )
    )


def find_sequence_ties(
    feed: DataFrame, rule: MergeRule, compared: Sequence[str]
) -> DataFrame:
    """Find keys with conflicting versions at the same sequence value, which need a tie breaker.

    A variant is a distinct combination of the ``compared`` columns. Returns the key and sequence
    value with ``tied_rows``, ``variants`` and ``decides_gold`` (true if the key has no newer
    version). Rows with a null key or sequence value are ignored.
    """
    version_keys = [*rule.keys, rule.sequence_column]
    sequence = column(rule.sequence_column)
    keyed_rows = feed.where(all_not_null(rule.keys))
    ties = (
        keyed_rows.groupBy(columns([*version_keys, *compared]))
        .agg(F.count("*").alias("_copies"))
        .groupBy(columns(version_keys))
        .agg(F.sum("_copies").alias("tied_rows"), F.count(sequence).alias("variants"))
        .where(F.col("variants") > 1)
    )
    max_sequences = keyed_rows.groupBy(columns(rule.keys)).agg(
        F.max(sequence).alias(rule.sequence_column), F.lit(True).alias("decides_gold")
    )
    # Including the sequence value in the join key distributes a hot key's ties across all tasks.
    return ties.join(max_sequences, version_keys, "left").fillna(
        {"decides_gold": False}
    )


def find_hot_keys(
    feed: DataFrame, keys: Sequence[str], batch_column: str, top_n: int = 20
) -> DataFrame:
    """Return ``place``, ``feed_rows``, ``drop_count`` and ``row_share`` for the ``top_n`` keys by row count."""
    sort_order = [
        F.desc("feed_rows"),
        *(key.asc_nulls_first() for key in columns(keys)),
    ]
    total_rows = feed.select(F.count("*")).scalar()
    return (
        feed.groupBy(columns(keys))
        .agg(
            F.count("*").alias("feed_rows"),
            F.count_distinct(column(batch_column)).alias("drop_count"),
        )
        .orderBy(*sort_order)
        .limit(top_n)
        .select(
            F.row_number().over(Window.orderBy(*sort_order)).alias("place"),
            "*",
            (F.col("feed_rows") / total_rows).alias("row_share"),
        )
    )


def _prior_batches_window(rule: MergeRule, batch_column: str) -> WindowSpec:
    key_window = Window.partitionBy(columns(rule.keys)).orderBy(column(batch_column))
    return key_window.rowsBetween(Window.unboundedPreceding, -1)

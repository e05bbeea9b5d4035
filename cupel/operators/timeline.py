"""Skew-aware temporal operators that avoid sorting a hot key in a single task.

Regular keys use a plain window. Hot keys are sorted hierarchically: rows within each second,
per-second aggregates within each day, and only per-day aggregates across the whole key. This bounds
every window regardless of how the rows cluster, since a second holds at most a million distinct
timestamps and a day 86,400 seconds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.cluster.scratch import materialize
from cupel.functions.names import all_not_null, column, columns
from cupel.operators.skew import ROWS_PER_TASK, SALT_COLUMN, HotKeys, split_hot_keys
from cupel.operators.summary import union_all


def truncate_overlapping_periods(
    periods: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return periods that extend past their key's next ``start``, with ``end`` set to that start.

    A null end is open-ended, and starts must not be null. Periods with the same key and start are
    deduplicated to the shortest. Returns only the key, start and end columns.
    """
    start_col = column(start)
    end_col = column(end)
    next_start = F.col("_next")

    # A span summarises consecutive periods as the last period plus the start of the first.
    def to_spans(df: DataFrame) -> DataFrame:
        shortest_periods = df.groupBy(*columns(keys), start_col).agg(
            F.min(end_col).alias(end)
        )
        return shortest_periods.withColumn("_first", start_col)

    def add_next_start(spans: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        next_span = F.lead("_first").over(
            Window.partitionBy(columns(partition_by)).orderBy(start_col)
        )
        return spans.select(
            *columns(keys), start_col, end_col, next_span.alias("_next")
        )

    projected_df = materialize(periods.select(*columns(keys), start_col, end_col))
    regular_df, hot_df = split_hot_keys(projected_df, keys, rows_per_task)
    linked_spans = [
        add_next_start(
            to_spans(regular_df.repartition(*columns(keys))), partition_by=keys
        )
    ]
    if hot_df is not None:
        spans, bucket_keys = to_spans(hot_df), [*keys, "_slice"]
        for time_bucket in (
            F.unix_seconds(start_col),
            _to_epoch_day(F.unix_seconds(start_col)),
        ):
            bucketed_df = spans.withColumn("_slice", time_bucket).repartition(
                *columns(bucket_keys)
            )
            linked_spans.append(add_next_start(bucketed_df, partition_by=bucket_keys))
            spans = bucketed_df.groupBy(columns(bucket_keys)).agg(
                F.max(start_col).alias(start),
                F.max_by(end_col, start_col).alias(end),
                F.min("_first").alias("_first"),
            )
        linked_spans.append(add_next_start(spans, partition_by=keys))
    return (
        union_all(linked_spans)
        .where(next_start.isNotNull() & (end_col.isNull() | (next_start < end_col)))
        .select(*columns(keys), start_col, next_start.alias(end))
    )


def join_as_of(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    instant: str,
    spread_by: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add a ``version`` struct to each event, holding its key's version as of the event time.

    This is the latest version at or before the ``instant`` timestamp, or null if there is none.
    Both inputs must use the same key and timestamp column names, and nulls in those columns never
    match. ``versions`` must have at most one row per key and timestamp.

    Events and versions are unioned and sorted into one timeline, which avoids a range join. If
    even a single second has too many rows for one task, its events are salted by the ``spread_by``
    columns, which should distinguish them from each other.
    """
    ts_col = column(instant)
    join_keys = [*keys, instant]
    is_event = F.col("version").isNull()

    def fill_versions(timeline: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        effective_version = _previous_version(
            [ts_col.asc_nulls_first(), is_event], partition_by
        )
        return (
            timeline.withColumn("_in_force", effective_version)
            .where(is_event)
            .select(*columns(events.columns), F.col("_in_force").alias("version"))
        )

    payload = F.struct(
        ts_col, *columns(name for name in versions.columns if name not in join_keys)
    )
    version_structs = versions.select(*columns(join_keys), payload.alias("version"))
    combined_df = materialize(
        events.unionByName(version_structs, allowMissingColumns=True)
    )
    valid_df = combined_df.where(is_event | all_not_null(join_keys))
    regular_df, hot_df = split_hot_keys(valid_df, keys, rows_per_task)
    if hot_df is None:
        return fill_versions(regular_df, partition_by=keys)

    bucketed_df = hot_df.withColumn("_second", F.unix_seconds(ts_col))
    bucket_keys = [*keys, "_second"]
    initial_versions = _versions_at_second_start(bucketed_df, keys).withColumn(
        instant, F.col("version")[instant]
    )
    bucket_versions = bucketed_df.where(~is_event).unionByName(
        initial_versions, allowMissingColumns=True
    )
    hot_buckets = HotKeys(bucketed_df, bucket_keys, rows_per_task, to_copy=~is_event)
    salted_df = hot_buckets.deal(bucketed_df.where(is_event), spread_by).unionByName(
        hot_buckets.copy(bucket_versions)
    )
    return fill_versions(regular_df, partition_by=keys).union(
        fill_versions(salted_df, partition_by=[*bucket_keys, SALT_COLUMN])
    )


def _versions_at_second_start(bucketed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the version in effect at the start of each ``_second`` in which a key has rows."""
    latest_version = F.max("version").alias("version")
    day_keys = [*keys, "_day"]
    per_second_df = (
        bucketed_df.where(all_not_null([*keys, "_second"]))
        .groupBy(*columns(keys), "_second")
        .agg(latest_version)
        .withColumn("_day", _to_epoch_day(F.col("_second")))
        .repartition(*columns(day_keys))
    )
    per_day_df = per_second_df.groupBy(columns(day_keys)).agg(latest_version)
    day_start_df = per_day_df.select(
        *columns(day_keys), _previous_version(["_day"], keys).alias("_overnight")
    )
    effective_version = F.coalesce(
        _previous_version(["_second"], day_keys), "_overnight"
    )
    return (
        per_second_df.join(day_start_df, day_keys, "left")
        .select(*columns(keys), "_second", effective_version.alias("version"))
        .where(F.col("version").isNotNull())
    )


def _previous_version(
    order_by: Sequence[Column | str], partition_by: Sequence[str]
) -> Column:
    """Return the last non-null version among the preceding rows of the window partition."""
    window = Window.partitionBy(columns(partition_by)).orderBy(*order_by)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.last("version", ignorenulls=True).over(preceding_frame)


def _to_epoch_day(epoch_seconds: Column) -> Column:
    return F.floor(epoch_seconds / 86_400)

"""SCD Type 2 history: every version of each record, with its validity period.

A new version can shorten a period but never extend it. Each version is therefore merged as if it
were current, its end timestamp is merged as a separate narrow row, and the table keeps the minimum
``valid_to``. This makes the merge idempotent and independent of batch order, and only keys and
timestamps have to be sorted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.names import all_not_null, column, columns
from cupel.operators.latest import MergeRule
from cupel.operators.lookup import adaptive_lookup_join
from cupel.operators.timeline import truncate_overlapping_periods
from cupel.storage.catalog import TableName
from cupel.storage.keyed import KeyedTable
from cupel.storage.warehouse import Warehouse
from cupel.streaming.sinks import merge_stream


def load_history(
    warehouse: Warehouse, name: TableName, changes_df: DataFrame, rule: MergeRule
) -> KeyedTable:
    """Merge a change stream into a history table with one row per key and timestamp.

    The rule's sequence column becomes ``valid_from``. ``valid_to`` is the key's next timestamp
    (exclusive), or null where ``is_current``. Rows with a null key or timestamp are dropped, and
    the rule breaks ties between rows that share both. A late-arriving version splits the period it
    falls into.
    """
    version_keys = [*rule.keys, rule.sequence_column]
    _, *order_columns = rule.precedence(changes_df.columns)
    if not order_columns:
        raise ValueError(
            "a history needs at least one column besides keys and sequence"
        )
    versions_df = changes_df.select(
        *columns(rule.keys),
        column(rule.sequence_column).alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
        *columns(
            column_name
            for column_name in changes_df.columns
            if column_name not in version_keys
        ),
    )
    version_rule = MergeRule(
        keys=[*rule.keys, "valid_from"],
        sequence_column=order_columns[0],
        tie_breakers=order_columns[1:],
        keep_least=["valid_to", "is_current"],
    )
    history = warehouse.keyed_table(
        name, versions_df.schema, version_rule, "version history"
    )

    def with_period_ends(batch_df: DataFrame) -> DataFrame:
        incoming_df = batch_df.where(all_not_null(version_rule.keys))
        period_ends_df = _compute_period_ends(
            history.read_unreconciled(), incoming_df, rule.keys
        )
        return incoming_df.unionByName(period_ends_df, allowMissingColumns=True)

    merge_stream(versions_df, history, prepare=with_period_ends)
    return history


def find_affected_periods(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the existing validity periods that an incoming version may shorten.

    ``existing_df`` may contain superseded rows; it is filtered to the incoming keys first.
    """
    earliest_df = incoming_df.groupBy(columns(keys)).agg(
        F.min("valid_from").alias("_earliest")
    )
    return (
        adaptive_lookup_join(existing_df, earliest_df, keys, ["valid_from"])
        .groupBy(*columns(keys), "valid_from", "_earliest")
        .agg(F.min("valid_to").alias("valid_to"))
        .where(F.isnull("valid_to") | (F.col("valid_to") > F.col("_earliest")))
        .drop("_earliest")
    )


def _compute_period_ends(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``valid_to`` for incoming versions and for the existing periods they shorten."""
    affected_df = find_affected_periods(existing_df, incoming_df, keys)
    periods_df = incoming_df.select(columns(affected_df.columns)).union(affected_df)
    period_ends_df = truncate_overlapping_periods(
        periods_df, keys, "valid_from", "valid_to"
    )
    return period_ends_df.withColumn("is_current", F.lit(False))

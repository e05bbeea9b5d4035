"""Measure re-identification risk in pseudonymised user data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.cluster.scratch import materialize
from cupel.functions.names import column, columns
from cupel.operators.components import connected_components
from cupel.operators.lookup import salted_lookup_join


def anonymity_set_sizes(
    users: DataFrame, readable: Sequence[str], id_column: str = "id"
) -> DataFrame:
    """Count accounts by anonymity set size, using the ``readable`` columns as quasi-identifiers.

    A profile is a distinct combination of those columns, and its anonymity set is all accounts
    that ever had it. Each account is counted under its smallest set, so a ``crowd_size`` of 1 means
    it is uniquely identifiable. Returns ``crowd_size``, ``accounts`` and ``account_share``.
    """
    account_profiles = (
        users.where(column(id_column).isNotNull())
        .select(
            column(id_column).alias("id"), F.struct(*columns(readable)).alias("profile")
        )
        .distinct()
    )
    set_sizes = account_profiles.groupBy("profile").agg(
        F.count("*").alias("crowd_size")
    )
    histogram = (
        salted_lookup_join(account_profiles, set_sizes, ["profile"], spread_by=["id"])
        .groupBy("id")
        .agg(F.min("crowd_size").alias("crowd_size"))
        .groupBy("crowd_size")
        .agg(F.count("*").alias("accounts"))
    )
    # n rows yield fewer than sqrt(2n) distinct set sizes, so this unpartitioned window stays small.
    total_accounts = F.sum("accounts").over(Window.partitionBy())
    return histogram.withColumn("account_share", F.col("accounts") / total_accounts)


def find_linked_accounts(
    users: DataFrame, shared: str, id_column: str = "id"
) -> DataFrame:
    """Group accounts that ever had the same ``shared`` value, following links transitively.

    Returns one row per non-null ``id`` with ``group_id`` (the smallest id in its group) and
    ``group_size``. Null values create no links. Each account is linked only to the smallest id with
    the same value, so a placeholder shared by millions adds one edge per account, not one per pair.
    """
    account_values = materialize(
        users.where(column(id_column).isNotNull())
        .select(
            column(id_column).cast("bigint").alias("node"),
            column(shared).alias("value"),
        )
        .distinct()
    )
    non_null_df = account_values.where(F.col("value").isNotNull())
    min_nodes = (
        non_null_df.groupBy("value")
        .agg(F.min("node").alias("neighbour"), F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    labels = connected_components(
        salted_lookup_join(non_null_df, min_nodes, ["value"], ["node"])
    )
    groups = labels.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    node_groups = salted_lookup_join(labels, groups, ["component"], spread_by=["node"])
    return (
        account_values.select("node")
        .distinct()
        .join(node_groups, "node", "left")
        .select(
            F.col("node").alias("id"),
            F.coalesce("group_id", "node").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )

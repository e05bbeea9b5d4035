"""Batch jobs for current and point-in-time views of orders and products."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.operators.latest import latest_as_of, latest_per_key
from cupel.operators.lookup import salted_lookup_join
from cupel.operators.summary import union_with_label
from cupel.operators.timeline import join_as_of
from cupel.shop.feeds import (
    LATEST_RECORD_RULE,
    ORDERS,
    PRODUCTS,
    read_changes,
    read_table,
)

FIRST_QUARTER_MONTH_ENDS = tuple(
    datetime(2025, month, 1, tzinfo=UTC) for month in (2, 3, 4)
)


def latest_per_key_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each product with its total number of feed rows."""
    return latest_per_key(
        read_changes(spark, data_dir, PRODUCTS),
        LATEST_RECORD_RULE,
        feed_rows=F.count("*"),
    )


def gold_as_of(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = FIRST_QUARTER_MONTH_ENDS,
) -> DataFrame:
    """Return a snapshot of the orders just before each cutoff, including late-arriving changes."""
    return latest_as_of(
        read_changes(spark, data_dir, ORDERS), LATEST_RECORD_RULE, cutoffs
    )


def union_price_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union list prices and order prices, labelled by source, with ``id`` as the product id."""
    product_id_columns = {PRODUCTS: "id", ORDERS: "productid"}
    prices = {
        feed: read_table(spark, data_dir, feed).select(
            id_column, "price", "timestamp", "drop_no"
        )
        for feed, id_column in product_id_columns.items()
    }
    return union_with_label(prices, "table_name", last=True)


def gold_orders_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each current order to its product's current name, company and list price."""
    products_df = latest_per_key(
        read_changes(spark, data_dir, PRODUCTS), LATEST_RECORD_RULE
    ).select(
        F.col("id").alias("productid"),
        F.lit(True).alias("product_found"),
        F.col("product_name").alias("listed_name"),
        "company_name",
        F.col("price").alias("list_price"),
    )
    orders_df = _read_latest_orders(spark, data_dir).select("id", "productid", "price")
    return (
        salted_lookup_join(
            orders_df, products_df, ["productid"], spread_by=["id"], how="left"
        )
        .select(*orders_df.columns, *products_df.columns[1:])
        .fillna({"product_found": False})
    )


def orders_price_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current order to its product's list price and stock as of the order timestamp."""
    dedup_rule = replace(
        LATEST_RECORD_RULE, keys=("id", "timestamp"), sequence_column="drop_no"
    )
    versions_df = latest_per_key(
        read_changes(spark, data_dir, PRODUCTS), dedup_rule
    ).select(F.col("id").alias("productid"), "timestamp", "price", "stock")
    orders_df = _read_latest_orders(spark, data_dir).select(
        "id", "productid", "price", "timestamp"
    )
    return join_as_of(
        orders_df, versions_df, ["productid"], "timestamp", spread_by=["id"]
    ).select(
        *orders_df.columns,
        F.col("version.timestamp").alias("listed_at"),
        F.col("version.price").alias("list_price"),
        "version.stock",
    )


def _read_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_per_key(read_changes(spark, data_dir, ORDERS), LATEST_RECORD_RULE)

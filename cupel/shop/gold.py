"""Jobs that merge change streams into gold tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.operators.cleaning import clean, drop_columns
from cupel.operators.latest import MergeRule
from cupel.operators.merge_audit import build_change_feed
from cupel.plans.settings import CATALOG, GOLD_SCHEMA, TableSettings
from cupel.shop.feeds import (
    LATEST_RECORD_RULE,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    USERS,
    as_changes,
    read_changes,
    get_record_schema,
    store_and_stream,
    stream_backlog,
    stream_table,
    with_instants,
)
from cupel.sources.csv_lines import check_csv_lines
from cupel.sources.lines import get_valid_records
from cupel.storage.catalog import TableName
from cupel.storage.warehouse import Warehouse
from cupel.streaming.history import load_history
from cupel.streaming.layers import load_gold
from cupel.streaming.sinks import merge_stream
from cupel.streaming.totals import merge_with_totals, read_totals

PRODUCT_HISTORY = TableName(CATALOG, GOLD_SCHEMA, "fake_products_history")
PRODUCT_CHANGES = TableName(CATALOG, GOLD_SCHEMA, "fake_products_changes")
PRODUCT_REVENUE = TableName(CATALOG, GOLD_SCHEMA, "fake_orders_revenue")


def gold_orders_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each order from the silver table in micro-batches."""
    warehouse = Warehouse.scratch(spark)
    source = TableSettings(ORDERS)
    silver_df = store_and_stream(
        warehouse, source.silver_table, read_changes(spark, data_dir, ORDERS)
    )
    return load_gold(warehouse, source.gold_table, silver_df, LATEST_RECORD_RULE).read()


def gold_sequence_by_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the last delivered version of each order, for sources with unreliable timestamps."""
    rule = MergeRule(sequence_column="drop_no", tie_breakers=("timestamp",))
    return _merge_into_gold(spark, data_dir, ORDERS, rule, as_changes)


def gold_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest clickstream event per user and event type."""
    rule = MergeRule(keys=("user_id", "event_type"), sequence_column="ts")
    return _merge_into_gold(spark, data_dir, "events", rule, lambda df: df)


def gold_keyed_by_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest user record per email address, merging on its hash, never the plaintext."""
    rule = MergeRule(
        keys=("personal_email",), tie_breakers=LATEST_RECORD_RULE.tie_breakers
    )
    return _merge_into_gold(
        spark, data_dir, USERS, rule, lambda df: with_instants(clean(df))
    )


def gold_replay_feed(
    spark: SparkSession, data_dir: str, replay_up_to: int = 6
) -> DataFrame:
    """Load gold orders, then replay old drops with a new checkpoint. The merge is idempotent."""
    changes_df = as_changes(stream_table(spark, data_dir, ORDERS))
    gold = load_gold(
        Warehouse.scratch(spark),
        TableSettings(ORDERS).gold_table,
        changes_df,
        LATEST_RECORD_RULE,
    )
    merge_stream(
        changes_df.where(F.col("drop_no") <= replay_up_to), gold, feed="replay"
    )
    return gold.read()


def gold_backfill_then_stream(
    spark: SparkSession, data_dir: str, backfill_up_to: int = 8, stream_from: int = 7
) -> DataFrame:
    """Backfill gold products in one batch, then merge a stream that overlaps the backfill."""
    return _backfill_and_stream(spark, data_dir, PRODUCTS, backfill_up_to, stream_from)


def gold_bucketed_patches(
    spark: SparkSession, data_dir: str, stream_from: int = 11
) -> DataFrame:
    """Merge a small increment into a large gold orders table without rewriting existing files."""
    return _backfill_and_stream(spark, data_dir, ORDERS, stream_from - 1, stream_from)


def gold_two_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's latest version across both senders; ``feed`` identifies the sender."""
    table_feed_df = (
        stream_table(spark, data_dir, ORDERS)
        .transform(with_instants)
        .transform(drop_columns, ("nonsense_column", "drop_no"))
        .withColumn("feed", F.lit("table"))
    )

    def parse_valid_orders(lines_df: DataFrame) -> DataFrame:
        validated_df = check_csv_lines(lines_df, get_record_schema(ORDERS))
        return get_valid_records(validated_df).withColumn("feed", F.lit("files"))

    table_name = TableSettings(ORDERS).gold_table
    rule = MergeRule(tie_breakers=("feed",))
    gold = load_gold(
        Warehouse.scratch(spark), table_name, table_feed_df, rule, feed="table"
    )
    merge_stream(
        stream_table(spark, data_dir, ORDER_LINES),
        gold,
        "files",
        prepare=parse_valid_orders,
    )
    return gold.read()


def gold_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each product with its validity period (SCD Type 2)."""
    warehouse = Warehouse.scratch(spark)
    changes_df = stream_backlog(warehouse, data_dir, PRODUCTS)
    return load_history(
        warehouse, PRODUCT_HISTORY, changes_df, LATEST_RECORD_RULE
    ).read()


def gold_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each drop's product inserts and updates, with before and after values."""
    products_df = read_changes(spark, data_dir, PRODUCTS)
    changes_df = build_change_feed(
        products_df,
        LATEST_RECORD_RULE,
        "drop_no",
        tracked=("timestamp", "price", "stock"),
    )
    return Warehouse.scratch(spark).replace_table(PRODUCT_CHANGES, changes_df).read()


def gold_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain order counts and revenue per product as orders are upserted."""
    warehouse = Warehouse.scratch(spark)
    changes_df = stream_backlog(warehouse, data_dir, ORDERS)
    gold = warehouse.keyed_table(
        TableSettings(ORDERS).gold_table, changes_df.schema, LATEST_RECORD_RULE
    )
    merge_with_totals(
        warehouse, gold, PRODUCT_REVENUE, changes_df, group="productid", amount="price"
    )
    return read_totals(warehouse.read(PRODUCT_REVENUE), "productid").withColumnsRenamed(
        {
            "row_count": "order_count",
            "amount_count": "priced_orders",
            "amount": "revenue",
        }
    )


def _merge_into_gold(
    spark: SparkSession,
    data_dir: str,
    source: str,
    rule: MergeRule,
    to_silver: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    changes_df = stream_backlog(warehouse, data_dir, source, to_silver)
    return load_gold(
        warehouse, TableSettings(source).gold_table, changes_df, rule
    ).read()


def _backfill_and_stream(
    spark: SparkSession, data_dir: str, feed: str, backfill_up_to: int, stream_from: int
) -> DataFrame:
    if stream_from > backfill_up_to + 1:
        raise ValueError(
            f"the drops between {backfill_up_to} and {stream_from} would be lost"
        )
    warehouse = Warehouse.scratch(spark)
    table_name = TableSettings(feed).gold_table
    backfill_df = read_changes(spark, data_dir, feed).where(
        F.col("drop_no") <= backfill_up_to
    )
    gold = warehouse.keyed_table(table_name, backfill_df.schema, LATEST_RECORD_RULE)
    gold.merge(backfill_df)
    changes_df = as_changes(stream_table(spark, data_dir, feed))
    merge_stream(changes_df.where(F.col("drop_no") >= stream_from), gold)
    return gold.read()

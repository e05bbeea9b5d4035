"""End-to-end medallion jobs, from CSV drops through bronze and silver to gold and its summary."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.cluster.parallel import run_in_parallel
from cupel.operators.lineage import FILE_NAME, LOAD_TIMESTAMP, with_file_metadata
from cupel.operators.summary import union_all, union_with_label
from cupel.plans.ingest import ingest
from cupel.plans.medallion import full_refresh, promote_to_gold, run_source, run_sources
from cupel.plans.reports import layer_report
from cupel.plans.settings import TableSettings
from cupel.shop.feeds import (
    FEEDS,
    ORDERS,
    PRODUCTS,
    USERS,
    get_feed_settings,
    land_feeds,
    read_table,
    stream_table,
    with_instants,
)
from cupel.sources.rescue import HELD_BACK, RESCUED
from cupel.storage.warehouse import Warehouse
from cupel.streaming.layers import load_bronze


def bronze_orders_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every order row into typed bronze, with its source file and load timestamp."""
    # File names appear in the output, so disable compression to keep the plain file extension.
    source = get_feed_settings(ORDERS, format_options={"compression": "none"})
    return (
        ingest(land_feeds(spark, data_dir, [source]), source)
        .read()
        .drop(RESCUED, HELD_BACK)
    )


def medallion_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV drops through bronze, silver and gold and return each order's latest version."""
    return _load_gold_records(spark, data_dir, get_feed_settings(ORDERS))


def medallion_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV drops through bronze, silver and gold and return each product's latest version."""
    return _load_gold_records(spark, data_dir, get_feed_settings(PRODUCTS))


def medallion_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest version, with surname, address and email hashed from silver on."""
    return _load_gold_records(spark, data_dir, get_feed_settings(USERS))


def medallion_json_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load gold products from JSON drops, which, unlike CSV, preserve empty strings."""
    return _load_gold_records(
        spark, data_dir, get_feed_settings(PRODUCTS, file_format="json")
    )


def medallion_all_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three feeds from CSV drops to gold and return the gold summary table."""
    sources = [get_feed_settings(feed) for feed in FEEDS]
    return run_sources(land_feeds(spark, data_dir, sources), sources)


def medallion_custom_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three feeds with a custom catalog, composite keys and sequencing by ``drop_no``."""
    extra_key_by_feed = {
        ORDERS: "productid",
        PRODUCTS: "company_name",
        USERS: "country",
    }
    sources = [
        get_feed_settings(
            feed,
            catalog="shop",
            bronze_schema="shop_bronze",
            silver_schema="shop_silver",
            gold_schema="shop_gold",
            keys=("id", extra_key),
            sequence_column="drop_no",
            tie_breakers=("timestamp",),
        )
        for feed, extra_key in extra_key_by_feed.items()
    ]
    return run_sources(land_feeds(spark, data_dir, sources), sources)


def medallion_add_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline for orders and products, then rerun it with users added as a source.

    Returns each run's summary with ``bronze_rows_added``, which shows that the second run only
    loads the new source.
    """
    sources = [get_feed_settings(feed) for feed in FEEDS]
    root = land_feeds(spark, data_dir, sources).root
    sources_by_run = {
        1: [source for source in sources if source.name != USERS],
        2: sources,
    }
    return union_all(
        _run_with_metrics(Warehouse(spark, root), active_sources).select(
            F.lit(run_no).alias("run_no"), "*"
        )
        for run_no, active_sources in sources_by_run.items()
    )


def medallion_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold users from bronze after adding ``person_name`` to the sensitive columns."""
    warehouse = Warehouse.scratch(spark)
    source = get_feed_settings(USERS)
    warehouse.replace_table(source.bronze_table, read_table(spark, data_dir, USERS))
    promote_to_gold(warehouse, source)
    updated_source = replace(
        source, sensitive_columns=(*source.sensitive_columns, "person_name")
    )
    return full_refresh(warehouse, updated_source).gold.read()


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for all nine tables to show no rows or ids are lost between layers."""
    warehouse = Warehouse.scratch(spark)

    def load_and_report(feed: str) -> DataFrame:
        source = get_feed_settings(feed)
        stream_df = with_instants(
            with_file_metadata(stream_table(spark, data_dir, feed))
        )
        load_bronze(warehouse, source.bronze_table, stream_df)
        promote_to_gold(warehouse, source)
        return layer_report(warehouse, source)

    return union_with_label(
        dict(zip(FEEDS, run_in_parallel(spark, load_and_report, FEEDS))), "source_name"
    )


def _load_gold_records(
    spark: SparkSession, data_dir: str, source: TableSettings
) -> DataFrame:
    gold = run_source(land_feeds(spark, data_dir, [source]), source)
    return gold.read().drop(FILE_NAME, LOAD_TIMESTAMP)


def _run_with_metrics(warehouse: Warehouse, sources: list[TableSettings]) -> DataFrame:
    def count_bronze_rows(source: TableSettings) -> int:
        bronze = warehouse.find(source.bronze_table)
        return bronze.read().count() if bronze else 0

    counts_before = run_in_parallel(warehouse.spark, count_bronze_rows, sources)
    summary_df = run_sources(warehouse, sources)
    counts_after = run_in_parallel(warehouse.spark, count_bronze_rows, sources)
    rows_added_by_table = F.map_from_arrays(
        F.lit([str(source.gold_table) for source in sources]),
        F.lit(
            [after - before for after, before in zip(counts_after, counts_before)]
        ).cast("array<bigint>"),
    )
    return summary_df.select(
        "table_name",
        F.element_at(rows_added_by_table, F.col("table_name")).alias(
            "bronze_rows_added"
        ),
        "table_rows",
        "unique_ids",
    )

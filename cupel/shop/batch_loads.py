"""Batch jobs that load the feeds from landing folders."""

from pyspark.sql import DataFrame, SparkSession

from cupel.cluster.parallel import run_in_parallel
from cupel.operators.profile import describe_columns
from cupel.operators.summary import union_with_label
from cupel.plans.settings import (
    BRONZE_SUFFIX,
    BRONZE_SCHEMA,
    SummarySettings,
    TableSettings,
)
from cupel.plans.simple_load import load_simple_table, load_simple_tables
from cupel.plans.source_schema import get_or_infer_columns
from cupel.plans.summary import run_summary
from cupel.shop.feeds import (
    FEEDS,
    PRODUCTS,
    USERS,
    write_to_landing,
    land_feeds,
    read_table,
)
from cupel.sources.drops import append_drop, read_drops
from cupel.storage.warehouse import Warehouse


def simple_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each feed's CSV folder into a table of string columns and profile those columns."""
    sources = [TableSettings(feed) for feed in FEEDS]
    tables = load_simple_tables(land_feeds(spark, data_dir, sources), sources)
    profiles = {str(table.name): describe_columns(table.read()) for table in tables}
    return union_with_label(profiles, "table_name")


def csv_headerless_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load headerless user drops with positional column names (``_c0``, ``_c1`` and so on)."""
    num_columns = len(read_table(spark, data_dir, USERS).columns)
    schema_ddl = ", ".join(f"_c{index} STRING" for index in range(num_columns))
    source = TableSettings(
        USERS, header=False, columns=schema_ddl, format_options={"lineSep": "\n"}
    )
    return load_simple_table(land_feeds(spark, data_dir, [source]), source).read()


def csv_append_drops(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Append the product feed as a CSV drop ``runs`` times, then read the folder back."""
    products_df = read_table(spark, data_dir, PRODUCTS)
    folder = Warehouse.scratch(spark).path(TableSettings(PRODUCTS).source_folder)
    for _ in range(runs):
        append_drop(products_df, folder)
    return read_drops(spark, folder, schema=products_df.schema)


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed's schema from all of its CSV records and save it."""
    sources = [TableSettings(feed) for feed in FEEDS]
    warehouse = land_feeds(spark, data_dir, sources)
    column_dfs = run_in_parallel(
        spark, lambda source: get_or_infer_columns(warehouse, source), sources
    )
    return union_with_label(dict(zip(FEEDS, column_dfs)), "source_name")


def format_switch_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product feed from CSV, JSON, Parquet and ORC drops, labelled by ``file_format``."""
    warehouse = Warehouse.scratch(spark)
    products_df = read_table(spark, data_dir, PRODUCTS)
    formats = ("csv", "json", "parquet", "orc")

    def round_trip(file_format: str) -> DataFrame:
        source = TableSettings(PRODUCTS, f"landing/{file_format}", file_format)
        folder = write_to_landing(warehouse, source, products_df)
        return read_drops(spark, folder, source.drop_format, products_df.schema)

    return union_with_label(
        dict(zip(formats, run_in_parallel(spark, round_trip, formats))), "file_format"
    )


def summary_of_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feeds to bronze tables and summarise them. Ids may be duplicated or null."""
    warehouse = Warehouse.scratch(spark)

    def write_bronze(feed: str) -> None:
        warehouse.replace_table(
            TableSettings(feed).bronze_table, read_table(spark, data_dir, feed)
        )

    run_in_parallel(spark, write_bronze, FEEDS)
    settings = SummarySettings(FEEDS, schema=BRONZE_SCHEMA, ending=BRONZE_SUFFIX)
    return run_summary(warehouse, settings)

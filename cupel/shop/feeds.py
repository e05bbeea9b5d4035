"""Schemas and I/O helpers for the shop's tables, each stored at ``<data_dir>/<name>.parquet``.

* ``fake_orders``, ``fake_products`` and ``fake_users`` are change feeds. Each row is a full version
  of record ``id``, created at ``timestamp`` (an ISO-8601 string) and delivered in drop ``drop_no``.
  Rows may be late or duplicated, and any column except ``drop_no`` may be null or malformed.
* ``drop_log`` records when each drop landed.
* ``order_csv_lines``, ``user_csv_lines`` and ``product_json_lines`` contain the unparsed lines of
  a second sender's files.
* ``events`` is the clickstream of the shop's website.
"""

import math
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cupel.cluster.parallel import run_in_parallel
from cupel.operators.cleaning import drop_columns, parse_instants
from cupel.operators.latest import MergeRule
from cupel.plans.settings import TableSettings
from cupel.sources.drops import ROWS_PER_FILE, append_drop
from cupel.sources.file_stream import compute_files_per_batch, stream_parquet
from cupel.storage.catalog import TableName
from cupel.storage.warehouse import Warehouse

ORDERS, PRODUCTS, USERS = FEEDS = ("fake_orders", "fake_products", "fake_users")
ORDER_LINES = "order_csv_lines"
USER_LINES = "user_csv_lines"
PRODUCT_LINES = "product_json_lines"

# Schema DDL for each record type. Both senders use these exact column names.
RECORD_COLUMNS = {
    ORDERS: (
        "id BIGINT, productid BIGINT, price DOUBLE, product_name STRING, "
        "timestamp TIMESTAMP, nonsense_column BIGINT"
    ),
    PRODUCTS: (
        "id BIGINT, product_name STRING, price DOUBLE, description STRING, stock BIGINT, "
        "company_name STRING, timestamp TIMESTAMP, nonsense_column BIGINT"
    ),
    USERS: (
        "id BIGINT, Person_Name STRING, person_surname STRING, Personal_Address STRING, "
        "city STRING, Country STRING, personal_email STRING, "
        "timestamp TIMESTAMP, nonsense_column BIGINT"
    ),
}

# Keep the record with the latest timestamp, breaking ties by the highest drop number.
LATEST_RECORD_RULE = MergeRule(
    keys=("id",), sequence_column="timestamp", tie_breakers=("drop_no",)
)

# Merge a backlog in roughly this many micro-batches to limit the work lost on failure.
BACKLOG_BATCHES = 3
_MIN_ROWS_PER_FILE = 30_000


def get_feed_settings(feed: str, **overrides: Any) -> TableSettings:
    """Return the settings for one of the three feeds, with any overrides applied."""
    defaults = {
        "columns": f"{RECORD_COLUMNS[feed]}, drop_no BIGINT",
        "tie_breakers": ("drop_no",),
    }
    return TableSettings(feed, **(defaults | overrides))


def get_record_schema(feed: str) -> StructType:
    """Return a feed's record schema for the second sender's files, which have no ``drop_no``."""
    return StructType.fromDDL(RECORD_COLUMNS[feed])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw input table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batches: int = 1
) -> DataFrame:
    """Stream a raw input table in up to ``max_batches`` micro-batches of whole files."""
    return stream_parquet(spark, f"{data_dir}/{name}.parquet", max_batches)


def with_instants(rows: DataFrame) -> DataFrame:
    """Parse ``timestamp``. UTC offsets vary, so the raw strings do not sort chronologically."""
    return parse_instants(rows, ["timestamp"])


def as_changes(rows: DataFrame) -> DataFrame:
    """Prepare a feed for merging by dropping the unused column and parsing timestamps."""
    return rows.transform(drop_columns).transform(with_instants)


def read_changes(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read an entire feed in one batch and apply ``as_changes``."""
    return as_changes(read_table(spark, data_dir, feed))


def write_to_landing(
    warehouse: Warehouse, source: TableSettings, rows: DataFrame
) -> str:
    """Append the rows to the source's landing folder as several new files and return its path.

    CSV is compressed because it would otherwise use more storage than all layers combined.
    """
    folder = warehouse.path(source.source_folder)
    drop_format = source.drop_format.compressed()
    append_drop(rows, folder, drop_format, min(_rows_per_file(rows), ROWS_PER_FILE))
    return folder


def land_feeds(
    spark: SparkSession, data_dir: str, sources: list[TableSettings]
) -> Warehouse:
    """Create a scratch warehouse with each source's full feed written to its landing folder."""
    warehouse = Warehouse.scratch(spark)

    def land_feed(source: TableSettings) -> None:
        write_to_landing(warehouse, source, read_table(spark, data_dir, source.name))

    run_in_parallel(spark, land_feed, sources)
    return warehouse


def stream_backlog(
    warehouse: Warehouse,
    data_dir: str,
    name: str,
    to_silver: Callable[[DataFrame], DataFrame] = as_changes,
) -> DataFrame:
    """Write an input table to bronze and stream it through ``to_silver`` in micro-batches."""
    raw_df = read_table(warehouse.spark, data_dir, name)
    return to_silver(
        store_and_stream(warehouse, TableSettings(name).bronze_table, raw_df)
    )


def store_and_stream(
    warehouse: Warehouse, name: TableName, rows: DataFrame
) -> DataFrame:
    """Write the rows to a table and stream it back in several micro-batches."""
    table = warehouse.replace_table(name, rows, _rows_per_file(rows))
    return table.read_stream(compute_files_per_batch(table.read(), BACKLOG_BATCHES))


def _rows_per_file(rows: DataFrame) -> int:
    """Size files so each batch gets at least one, and up to one per core, avoiding small files."""
    rows_per_batch = max(math.ceil(rows.count() / BACKLOG_BATCHES), 1)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return math.ceil(
        rows_per_batch / min(cores, math.ceil(rows_per_batch / _MIN_ROWS_PER_FILE))
    )

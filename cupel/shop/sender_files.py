"""Jobs that validate, audit and ingest the second sender's raw files, which may be malformed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.cluster.parallel import run_in_parallel
from cupel.operators.lineage import LOAD_TIMESTAMP, with_file_metadata, with_load_time
from cupel.operators.summary import union_with_label
from cupel.plans.medallion import promote_to_gold
from cupel.plans.settings import TableSettings
from cupel.shop.feeds import (
    ORDER_LINES,
    ORDERS,
    PRODUCT_LINES,
    PRODUCTS,
    USER_LINES,
    USERS,
    read_table,
    get_record_schema,
    stream_table,
)
from cupel.sources.csv_lines import check_csv_lines, scan_as_text
from cupel.sources.drops import DropFormat, read_drops
from cupel.sources.file_audit import file_copies, header_verdicts, build_ingest_audit
from cupel.sources.json_lines import check_json_lines
from cupel.sources.lines import OK, restore_files
from cupel.sources.rescue import EXTRA_FIELDS
from cupel.storage.warehouse import Warehouse
from cupel.streaming.raw_files import (
    ValidatedLoadResult,
    LineValidator,
    archive_files,
    load_any_layout,
    load_with_quarantine,
)


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV file's header before loading to catch reordered or missing columns."""
    validation_results = {
        table: header_verdicts(
            read_table(spark, data_dir, table), get_record_schema(feed).names
        )
        for table, feed in ((ORDER_LINES, ORDERS), (USER_LINES, USERS))
    }
    return union_with_label(validation_results, "source_table")


def csv_scan_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user files with all columns as strings, tolerating missing or extra fields.

    Files with a mismatched header are skipped and listed in ``fake_users_refused_files``.
    """
    scan = scan_as_text(
        read_table(spark, data_dir, USER_LINES), get_record_schema(USERS).names
    )
    rejected_files_table = TableSettings(USERS).refused_files_table
    Warehouse.scratch(spark).replace_table(rejected_files_table, scan.refused_files)
    return scan.rows


def file_ingest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each order file's received, loaded and rejected line counts and event time range."""
    lines_df = read_table(spark, data_dir, ORDER_LINES)
    return build_ingest_audit(check_csv_lines(lines_df, get_record_schema(ORDERS)))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files resent under a new name, which filename-based ingestion would reload."""
    tables = (ORDER_LINES, USER_LINES, PRODUCT_LINES)
    duplicate_dfs = run_in_parallel(
        spark, lambda table: file_copies(read_table(spark, data_dir, table)), tables
    )
    return union_with_label(dict(zip(tables, duplicate_dfs)), "source_table")


def text_scan_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the product files and read each line with its file name, file size and load time."""
    folder = Warehouse.scratch(spark).path(TableSettings(PRODUCTS).source_folder)
    restore_files(read_table(spark, data_dir, PRODUCT_LINES), folder)
    return (
        read_drops(spark, folder, DropFormat("text"))
        .transform(with_file_metadata)
        .transform(with_file_metadata, field="file_size", output="file_size")
        .transform(with_load_time, "ingested_at")
    )


def archive_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the order files and archive them again, recording each line's actual line number."""
    warehouse = Warehouse.scratch(spark)
    source = TableSettings(ORDERS)
    folder = warehouse.path(source.source_folder)
    restore_files(read_table(spark, data_dir, ORDER_LINES), folder)
    return archive_files(warehouse, source.lines_table, folder).read()


def bronze_orders_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order files into typed bronze and quarantine; return each line with its status."""
    lines_df = stream_table(spark, data_dir, ORDER_LINES)
    return _union_bronze_and_quarantine(
        _load_bronze_and_quarantine(
            Warehouse.scratch(spark), TableSettings(ORDERS), lines_df, check_csv_lines
        )
    )


def bronze_json_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON product files into typed bronze, quarantining malformed records."""
    lines_df = stream_table(spark, data_dir, PRODUCT_LINES)
    source = TableSettings(PRODUCTS)
    return _union_bronze_and_quarantine(
        _load_bronze_and_quarantine(
            Warehouse.scratch(spark), source, lines_df, check_json_lines
        )
    )


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order files with differing schemas into one bronze table, keeping unknown fields."""
    lines_df = stream_table(spark, data_dir, ORDER_LINES)
    schema = get_record_schema(ORDERS)
    table_name = TableSettings(ORDERS).bronze_table
    bronze = load_any_layout(Warehouse.scratch(spark), table_name, lines_df, schema)
    return bronze.read().select("file_name", *schema.names, EXTRA_FIELDS)


def medallion_raw_user_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each user's latest valid record from raw files, with its file name and PII hashed."""
    warehouse = Warehouse.scratch(spark)
    source = TableSettings(USERS, tie_breakers=("file_name",))
    _load_bronze_and_quarantine(
        warehouse, source, stream_table(spark, data_dir, USER_LINES), check_csv_lines
    )
    return promote_to_gold(warehouse, source).read().drop(LOAD_TIMESTAMP)


def _load_bronze_and_quarantine(
    warehouse: Warehouse,
    source: TableSettings,
    lines_df: DataFrame,
    validator: LineValidator,
) -> ValidatedLoadResult:
    tables = (source.bronze_table, source.quarantine_table)
    return load_with_quarantine(
        warehouse, *tables, lines_df, get_record_schema(source.name), validator
    )


def _union_bronze_and_quarantine(load_result: ValidatedLoadResult) -> DataFrame:
    """Union the typed bronze records with the raw quarantined lines."""
    bronze_df = load_result.bronze.read()
    data_columns = bronze_df.drop("file_name", LOAD_TIMESTAMP).columns
    return (
        bronze_df.withColumn("status", F.lit(OK))
        .unionByName(load_result.quarantine.read(), allowMissingColumns=True)
        .select("file_name", "status", *data_columns, "raw_line")
    )

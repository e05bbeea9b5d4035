"""Ingest a source's new files into bronze using the configured ingest mode."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from cupel.functions.parsing import cast_as
from cupel.operators.lineage import with_lineage_columns, with_load_time
from cupel.plans.erasure import build_erasure_filter
from cupel.plans.settings import TableSettings
from cupel.plans.source_schema import save_schema, resolve_source_schema
from cupel.sources.csv_lines import check_csv_lines
from cupel.sources.drops import stream_drops
from cupel.sources.headed_records import CsvRecordBatch, stream_records
from cupel.sources.json_lines import check_json_lines
from cupel.sources.lines import stream_text_files
from cupel.sources.rescue import parse_with_rescue, with_rescue_columns
from cupel.storage.plain import PlainTable
from cupel.storage.warehouse import Warehouse
from cupel.streaming.layers import load_bronze
from cupel.streaming.raw_files import (
    load_any_layout,
    load_with_quarantine,
    load_with_rescue,
)
from cupel.streaming.sinks import Transform, for_each_batch


def ingest(warehouse: Warehouse, source: TableSettings) -> PlainTable:
    """Append the source's new files to its bronze table according to its ``ingest_mode``."""
    spark = warehouse.spark
    folder = warehouse.path(source.source_folder)
    table_name = source.bronze_table
    mode = source.ingest_mode
    schema = resolve_source_schema(warehouse, source)
    row_filter = build_erasure_filter(warehouse, source)
    if mode == "typed":
        df = stream_drops(
            spark, folder, schema, source.drop_format, source.files_per_batch
        )
        return load_bronze(warehouse, table_name, df, row_filter)
    if mode == "new_columns":
        records = stream_records(
            spark, folder, source.drop_format, source.files_per_batch
        )
        return _load_with_schema_evolution(
            warehouse, source, records, schema, row_filter
        )

    lines = stream_text_files(spark, folder, source.files_per_batch)
    if mode == "rescue":
        return load_with_rescue(warehouse, table_name, lines, schema, row_filter)
    if mode == "any_layout":
        return load_any_layout(
            warehouse, table_name, lines, schema, source.keys, row_filter
        )
    validator = check_csv_lines if source.file_format == "csv" else check_json_lines
    tables = (table_name, source.quarantine_table)
    return load_with_quarantine(
        warehouse, *tables, lines, schema, validator, row_filter
    ).bronze


def _load_with_schema_evolution(
    warehouse: Warehouse,
    source: TableSettings,
    records: DataFrame,
    schema: StructType,
    row_filter: Transform,
) -> PlainTable:
    """Load records, adding new header columns as strings to the saved schema and then to bronze."""

    def open_bronze() -> PlainTable:
        bronze_schema = with_lineage_columns(with_rescue_columns(schema))
        return warehouse.append_table(source.bronze_table, bronze_schema)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal schema
        csv_batch = CsvRecordBatch(batch_df)
        if new_columns := csv_batch.new_names(schema.names):
            new_fields = [StructField(name, StringType()) for name in new_columns]
            save_schema(warehouse, source, StructType([*schema, *new_fields]))
            schema = resolve_source_schema(warehouse, source)
        parsed_df = parse_with_rescue(
            csv_batch.as_text(schema.names, source.keys), schema, cast_as
        )
        open_bronze().append_batch(row_filter(with_load_time(parsed_df)), batch_id)

    for_each_batch(records, open_bronze().progress_folder(), append_batch)
    return open_bronze()

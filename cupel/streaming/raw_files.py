"""Bronze ingestion for unreliable source files, tolerating malformed lines and schema drift.

The loaders read either ``stream_text_files`` or a stream from a line table. All lines of a file
must arrive in the same micro-batch, so a line table has to be read without a batch size limit.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cupel.cluster.scratch import materialize
from cupel.operators.lineage import with_lineage_columns, with_load_time
from cupel.sources.csv_lines import parse_by_header, rescue_csv_lines
from cupel.sources.lines import (
    LINE_COLUMNS,
    get_valid_records,
    number_lines,
    get_rejected_lines,
    stream_text_files,
)
from cupel.sources.rescue import EXTRA_FIELDS, with_rescue_columns
from cupel.storage.catalog import TableName
from cupel.storage.plain import PlainTable
from cupel.storage.warehouse import Warehouse
from cupel.streaming.sinks import Transform, for_each_batch, unfiltered

LineValidator = Callable[[DataFrame, StructType], DataFrame]

_QUARANTINE_COLUMNS = "file_name STRING, line_no BIGINT, status STRING, raw_line STRING, load_timestamp TIMESTAMP"


class ValidatedLoadResult(NamedTuple):
    """The output tables of a validated load: bronze for valid lines, quarantine for the rest."""

    bronze: PlainTable
    quarantine: PlainTable


def archive_files(
    warehouse: Warehouse, name: TableName, source_path: str
) -> PlainTable:
    """Append new text files from ``source_path`` to a line table without parsing them."""
    archive = warehouse.append_table(name, StructType.fromDDL(LINE_COLUMNS))

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        archive.append_batch(number_lines(batch_df), batch_id)

    for_each_batch(
        stream_text_files(warehouse.spark, source_path),
        archive.progress_folder(),
        append_batch,
    )
    return archive


def load_with_quarantine(
    warehouse: Warehouse,
    bronze_name: TableName,
    quarantine_name: TableName,
    lines_df: DataFrame,
    schema: StructType,
    validator: LineValidator,
    row_filter: Transform = unfiltered,
) -> ValidatedLoadResult:
    """Append lines that pass ``validator`` to bronze as typed records, and quarantine the rest.

    Each table tracks its own committed batches, so a restart recovers from a failure between the
    two appends without writing duplicates.
    """
    bronze = warehouse.append_table(bronze_name, with_lineage_columns(schema))
    quarantine = warehouse.append_table(
        quarantine_name, StructType.fromDDL(_QUARANTINE_COLUMNS)
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = materialize(validator(_as_line_table(batch_df), schema))
        bronze.append_batch(
            row_filter(with_load_time(get_valid_records(validated_df))), batch_id
        )
        quarantine.append_batch(
            with_load_time(get_rejected_lines(validated_df)).hint("rebalance"), batch_id
        )

    for_each_batch(lines_df, bronze.progress_folder(), append_batch)
    return ValidatedLoadResult(bronze, quarantine)


def load_with_rescue(
    warehouse: Warehouse,
    name: TableName,
    lines_df: DataFrame,
    schema: StructType,
    row_filter: Transform = unfiltered,
) -> PlainTable:
    """Append CSV lines to bronze, rescuing nonconforming values, lines and files as text."""
    output_schema = with_rescue_columns(schema)
    return _parse_and_append(
        warehouse,
        name,
        lines_df,
        output_schema,
        lambda df: row_filter(rescue_csv_lines(df, schema)),
    )


def load_any_layout(
    warehouse: Warehouse,
    name: TableName,
    lines_df: DataFrame,
    schema: StructType,
    required_columns: Sequence[str] = ("id",),
    row_filter: Transform = unfiltered,
) -> PlainTable:
    """Append CSV files to one bronze table, tolerating reordered, missing or extra columns."""

    def parse_batch(batch_df: DataFrame) -> DataFrame:
        return row_filter(parse_by_header(batch_df, schema, required_columns))

    output_schema = StructType(list(schema)).add(EXTRA_FIELDS, "string")
    return _parse_and_append(warehouse, name, lines_df, output_schema, parse_batch)


def _parse_and_append(
    warehouse: Warehouse,
    name: TableName,
    lines_df: DataFrame,
    output_schema: StructType,
    parse: Transform,
) -> PlainTable:
    bronze = warehouse.append_table(name, with_lineage_columns(output_schema))

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        bronze.append_batch(with_load_time(parse(_as_line_table(batch_df))), batch_id)

    for_each_batch(lines_df, bronze.progress_folder(), append_batch)
    return bronze


def _as_line_table(batch_df: DataFrame) -> DataFrame:
    return batch_df if "line_no" in batch_df.columns else number_lines(batch_df)

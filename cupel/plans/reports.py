"""Operational reports for a single source. Each load is treated as one batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.names import column, columns
from cupel.operators.cleaning import lower_column_names, parse_instants
from cupel.operators.lineage import FILE_NAME, LOAD_TIMESTAMP, file_row_index
from cupel.operators.merge_audit import (
    find_hot_keys,
    find_late_rows,
    merge_outcomes,
    find_sequence_ties,
)
from cupel.operators.summary import control_totals, union_with_label
from cupel.plans.settings import TableSettings
from cupel.plans.source_schema import resolve_source_schema
from cupel.sources.file_audit import file_copies, header_verdicts
from cupel.sources.rescue import explode_rescued_values
from cupel.storage.warehouse import Warehouse
from cupel.streaming.raw_files import archive_files

Report = Callable[[Warehouse, TableSettings], DataFrame]


def layer_report(warehouse: Warehouse, source: TableSettings) -> DataFrame:
    """Return control totals for the bronze, silver and gold tables to check for data loss."""
    totals_by_layer = {
        layer: control_totals(df, source.keys[0], source.sequence_column)
        for layer, df in _read_layer_tables(warehouse, source).items()
    }
    return union_with_label(totals_by_layer, "layer")


def key_report(warehouse: Warehouse, source: TableSettings) -> DataFrame:
    """Count each key's rows in bronze, silver and gold, to trace a record or verify an erasure."""
    layers = _read_layer_tables(warehouse, source)
    sequence = column(source.sequence_column)
    projected = {
        layer: df.select(*columns(source.keys), sequence)
        for layer, df in layers.items()
    }
    counts = [
        F.count_if(F.col("_layer") == layer).alias(f"{layer}_rows") for layer in layers
    ]
    gold_sequence = F.max(F.when(F.col("_layer") == "gold", sequence)).alias(
        source.sequence_column
    )
    return (
        union_with_label(projected, "_layer")
        .groupBy(columns(source.keys))
        .agg(*counts, gold_sequence)
    )


def rescue_report(warehouse: Warehouse, source: TableSettings) -> DataFrame:
    """Return the raw values and records that did not match the source schema."""
    return explode_rescued_values(warehouse.read(source.bronze_table), source.keys)


def merge_report(warehouse: Warehouse, source: TableSettings) -> DataFrame:
    """Count the inserted, updated and late-arriving keys in each load."""
    return merge_outcomes(
        warehouse.read(source.silver_table), source.merge_rule, LOAD_TIMESTAMP
    )


def late_row_report(warehouse: Warehouse, source: TableSettings) -> DataFrame:
    """Return the rows that were loaded after a newer version of their key."""
    silver_df = warehouse.read(source.silver_table)
    return find_late_rows(
        silver_df, source.merge_rule, LOAD_TIMESTAMP, file_row_index()
    )


def tie_report(warehouse: Warehouse, source: TableSettings) -> DataFrame:
    """Return the keys that have conflicting versions with the same sequence value."""
    silver_df = warehouse.read(source.silver_table)
    values_df = silver_df.drop(
        *source.keys, source.sequence_column, FILE_NAME, LOAD_TIMESTAMP
    )
    return find_sequence_ties(silver_df, source.merge_rule, compared=values_df.columns)


def busy_key_report(warehouse: Warehouse, source: TableSettings) -> DataFrame:
    """Return the keys with the most rows. Hot keys often indicate a stuck upstream producer."""
    return find_hot_keys(
        warehouse.read(source.silver_table), source.keys, LOAD_TIMESTAMP
    )


def header_report(warehouse: Warehouse, source: TableSettings) -> DataFrame:
    """Validate each CSV file's header. Archives the raw lines and needs no prior pipeline run."""
    return header_verdicts(
        _lines(warehouse, source), resolve_source_schema(warehouse, source).names
    )


def resent_file_report(warehouse: Warehouse, source: TableSettings) -> DataFrame:
    """Find duplicate text files redelivered under a new name.

    Archives the raw lines and needs no prior pipeline run.
    """
    return file_copies(_lines(warehouse, source)).where("is_copy")


REPORTS: dict[str, Report] = {
    "layers": layer_report,
    "keys": key_report,
    "rescued": rescue_report,
    "merges": merge_report,
    "late-rows": late_row_report,
    "ties": tie_report,
    "busy-keys": busy_key_report,
    "headers": header_report,
    "resent-files": resent_file_report,
}


def _read_layer_tables(
    warehouse: Warehouse, source: TableSettings
) -> dict[str, DataFrame]:
    """Read bronze, silver and gold, normalising column names and timestamps for comparison."""
    table_names = {
        "bronze": source.bronze_table,
        "silver": source.silver_table,
        "gold": source.gold_table,
    }
    return {
        layer: parse_instants(
            lower_column_names(warehouse.read(name)), source.instant_columns
        )
        for layer, name in table_names.items()
    }


def _lines(warehouse: Warehouse, source: TableSettings) -> DataFrame:
    return archive_files(
        warehouse, source.lines_table, warehouse.path(source.source_folder)
    ).read()

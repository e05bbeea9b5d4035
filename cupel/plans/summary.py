"""Summary job that fully recomputes a table of row and id counts."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from cupel.operators.summary import count_rows_and_ids, union_with_label
from cupel.plans.settings import (
    SUMMARY_TABLE,
    SummarySettings,
    TableSettings,
    resolve_sources,
)
from cupel.storage.catalog import TableName
from cupel.storage.warehouse import Warehouse


def run_summary(warehouse: Warehouse, settings: SummarySettings) -> DataFrame:
    """Write and return a summary of the configured tables in a single layer."""
    id_columns = dict.fromkeys(settings.tables, settings.id_column)
    return _write_summary(warehouse, id_columns, settings.target_table)


def summarize_gold(
    warehouse: Warehouse, sources: Iterable[TableSettings | str]
) -> DataFrame:
    """Write a summary of the sources' gold tables to the first source's gold schema.

    Each source's first key column is used as its id column.
    """
    resolved = resolve_sources(sources)
    target = TableName(resolved[0].catalog, resolved[0].gold_schema, SUMMARY_TABLE)
    id_columns = {source.gold_table: source.keys[0] for source in resolved}
    return _write_summary(warehouse, id_columns, target)


def _write_summary(
    warehouse: Warehouse, id_columns: Mapping[TableName, str], target: TableName
) -> DataFrame:
    counts = {
        str(table_name): count_rows_and_ids(warehouse.read(table_name), id_column)
        for table_name, id_column in id_columns.items()
    }
    return warehouse.replace_table(
        target, union_with_label(counts, "table_name", last=True)
    ).read()

"""Batch job that runs a full load of each source's folder into its own table."""

from collections.abc import Iterable

from cupel.cluster.parallel import run_in_parallel
from cupel.plans.settings import TableSettings, resolve_sources
from cupel.plans.source_schema import get_declared_schema
from cupel.sources.drops import as_text, read_drops
from cupel.storage.plain import PlainTable
from cupel.storage.warehouse import Warehouse


def load_simple_table(warehouse: Warehouse, source: TableSettings) -> PlainTable:
    """Overwrite ``<source>_simple_table`` from all source files, reading CSV columns as strings."""
    schema = get_declared_schema(source)
    if schema and source.file_format == "csv":
        schema = as_text(schema, schema.names)
    folder = warehouse.path(source.source_folder)
    df = read_drops(warehouse.spark, folder, source.drop_format, schema)
    return warehouse.replace_table(source.simple_table, df)


def load_simple_tables(
    warehouse: Warehouse, sources: Iterable[TableSettings | str]
) -> list[PlainTable]:
    """Run ``load_simple_table`` for each source in parallel."""
    resolved_sources = resolve_sources(sources)
    return run_in_parallel(
        warehouse.spark,
        lambda source: load_simple_table(warehouse, source),
        resolved_sources,
    )

"""Incremental job that loads landing files through bronze, silver and gold, then summarises gold.

Each layer is a separate stream with its own checkpoint, so the job can be stopped at any point and
restarted. A run with no new files changes nothing.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

from cupel.cluster.parallel import run_in_parallel
from cupel.operators.cleaning import clean
from cupel.operators.lineage import FILE_NAME, LOAD_TIMESTAMP
from cupel.plans.erasure import apply_erasures
from cupel.plans.ingest import ingest
from cupel.plans.settings import TableSettings, resolve_sources
from cupel.plans.source_schema import get_declared_schema
from cupel.plans.summary import summarize_gold
from cupel.sources.drops import read_drops
from cupel.sources.rescue import prepare_for_silver
from cupel.storage.keyed import KeyedTable
from cupel.storage.plain import PlainTable
from cupel.storage.warehouse import Warehouse
from cupel.streaming.layers import load_gold, load_silver


class RebuildResult(NamedTuple):
    """A rebuilt gold table, and the orphaned folders from earlier runs that still hold old rows.

    A run deletes only what it wrote itself. Until these ``leftovers`` are purged, they may expose
    plaintext values that are now hashed.
    """

    gold: KeyedTable
    leftovers: list[str]


def run_sources(
    warehouse: Warehouse, sources: Iterable[TableSettings | str]
) -> DataFrame:
    """Run the pipeline for every source, then overwrite and return the gold summary."""
    resolved_sources = resolve_sources(sources)
    run_in_parallel(
        warehouse.spark, lambda source: run_source(warehouse, source), resolved_sources
    )
    return summarize_gold(warehouse, resolved_sources)


def run_source(warehouse: Warehouse, source: TableSettings) -> KeyedTable:
    """Apply pending erasure requests, then load the source's new files through to gold."""
    apply_erasures(warehouse, source)
    ingest(warehouse, source)
    return promote_to_gold(warehouse, source)


def promote_to_gold(warehouse: Warehouse, source: TableSettings) -> KeyedTable:
    """Load the source's new bronze rows into silver, then merge them into gold."""
    df = prepare_for_silver(
        _get_bronze_table(warehouse, source).read_stream(source.files_per_batch)
    )
    _check_mergeable(source, clean(df, source.cleaning).schema)
    silver = load_silver(warehouse, source.silver_table, df, source.cleaning)
    changes = silver.read_stream(source.files_per_batch)
    return load_gold(
        warehouse,
        source.gold_table,
        changes,
        source.merge_rule,
        buckets=source.gold_buckets,
        digests=source.sensitive_columns,
    )


def full_refresh(warehouse: Warehouse, source: TableSettings) -> RebuildResult:
    """Rebuild silver and gold from bronze, leaving bronze unchanged.

    Use this after changing a source's cleaning or merge settings to apply them to existing rows.
    The old tables are dropped from the catalog once the settings are validated against bronze.
    """
    df = prepare_for_silver(_get_bronze_table(warehouse, source).read())
    _check_mergeable(source, clean(df, source.cleaning).schema)
    warehouse.start_over(source.gold_table)
    warehouse.start_over(source.silver_table)
    return RebuildResult(
        promote_to_gold(warehouse, source), leftovers(warehouse, source)
    )


def reload_source(warehouse: Warehouse, source: TableSettings) -> RebuildResult:
    """Rebuild all layers from the files currently in the source's folder.

    Use this after changing how the files are read, such as their schema. Rows from files that have
    since been removed will no longer be in any table.
    """
    folder = warehouse.path(source.source_folder)
    if warehouse.files.is_empty(folder):
        raise FileNotFoundError(f"no files in {folder} to reload from")
    raw_df = read_drops(
        warehouse.spark, folder, source.drop_format, get_declared_schema(source)
    )
    source.merge_rule.check(
        [*clean(raw_df, source.cleaning).columns, FILE_NAME, LOAD_TIMESTAMP]
    )
    for name in (*source.row_tables, source.columns_table):
        warehouse.start_over(name)
    return RebuildResult(run_source(warehouse, source), leftovers(warehouse, source))


def leftovers(warehouse: Warehouse, source: TableSettings) -> list[str]:
    """List the source's orphaned table folders that could not be deleted."""
    return [
        folder
        for name in source.row_tables
        for folder in warehouse.given_up_folders(name)
    ]


def _check_mergeable(source: TableSettings, schema: StructType) -> None:
    source.merge_rule.check(schema.names)
    if (
        isinstance(schema[source.sequence_column].dataType, StringType)
        and not source.text_sequence
    ):
        raise ValueError(
            f"{source.name} would be sequenced by the text of {source.sequence_column!r}, in which "
            "9 beats 10; list it in instant_columns, declare its type, or set text_sequence"
        )


def _get_bronze_table(warehouse: Warehouse, source: TableSettings) -> PlainTable:
    bronze = warehouse.find(source.bronze_table)
    if not isinstance(bronze, PlainTable):
        raise LookupError(f"there is no bronze table {source.bronze_table} yet")
    return bronze

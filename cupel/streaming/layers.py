"""Medallion layers: raw data in bronze, cleaned data in silver, the latest row per key in gold."""

from collections.abc import Collection
from dataclasses import asdict

from pyspark.sql import DataFrame

from cupel.operators.cleaning import Cleaning, clean
from cupel.operators.latest import MergeRule
from cupel.operators.lineage import with_load_time
from cupel.storage.catalog import TableName
from cupel.storage.keyed import KeyedTable
from cupel.storage.plain import PlainTable
from cupel.storage.warehouse import Warehouse
from cupel.streaming.sinks import (
    Transform,
    append_stream,
    for_each_batch,
    merge_stream,
    unfiltered,
)


def load_bronze(
    warehouse: Warehouse,
    name: TableName,
    source_df: DataFrame,
    row_filter: Transform = unfiltered,
) -> PlainTable:
    """Append the stream's rows that pass ``row_filter`` to bronze, adding ``load_timestamp``.

    Bronze stores the data as delivered, so it contains PII in plaintext.
    """
    timestamped_df = with_load_time(source_df)
    bronze = warehouse.append_table(name, timestamped_df.schema)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        bronze.append_batch(row_filter(batch_df), batch_id)

    for_each_batch(timestamped_df, bronze.progress_folder(), append_batch)
    return bronze


def load_silver(
    warehouse: Warehouse,
    name: TableName,
    bronze_df: DataFrame,
    cleaning: Cleaning = Cleaning(),
) -> PlainTable:
    """Append a stream to a silver table, cleaning and hashing it before anything is written."""
    cleaned_df = clean(bronze_df, cleaning)
    silver = warehouse.append_table(
        name, cleaned_df.schema, built_with=asdict(cleaning)
    )
    append_stream(cleaned_df, silver)
    return silver


def load_gold(
    warehouse: Warehouse,
    name: TableName,
    changes_df: DataFrame,
    rule: MergeRule = MergeRule(),
    feed: str = "main",
    buckets: int = 0,
    digests: Collection[str] = (),
) -> KeyedTable:
    """Merge a change stream into a gold table that holds the latest version of each key."""
    gold = warehouse.keyed_table(name, changes_df.schema, rule, buckets=buckets)
    merge_stream(changes_df, gold, feed, digests=digests)
    return gold

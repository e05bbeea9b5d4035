"""Deduplicate redelivered changes before writing them to an append-only table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.names import column
from cupel.operators.latest import MergeRule
from cupel.sources.drops import TIMESTAMP_FORMAT_OPTIONS
from cupel.storage.catalog import TableName
from cupel.storage.keyed import KeyedTable
from cupel.storage.warehouse import Warehouse
from cupel.streaming.sinks import for_each_batch

ROW_DIGEST = "row_digest"
_DIGEST_BYTES = 16


def append_deduplicated(
    warehouse: Warehouse, name: TableName, changes_df: DataFrame
) -> KeyedTable:
    """Append each distinct row of the stream once, no matter how late its duplicates arrive.

    The target table serves as the deduplication state. ``dropDuplicates`` without a watermark would
    keep a second copy of it in the state store, and would send all duplicates of a row to one task.
    The table is bucketed by ``row_digest``, so the anti join reads only that column and shuffles
    only the incoming batch.
    """
    hashed_df = with_row_digest(changes_df)
    rule = MergeRule([ROW_DIGEST], sequence_column=changes_df.columns[0])
    table = warehouse.keyed_table(
        name, hashed_df.schema, rule, "each distinct row once"
    )
    for_each_batch(
        hashed_df,
        table.progress_folder("main"),
        lambda batch_df, _: table.insert_new(batch_df),
    )
    return table


def with_row_digest(df: DataFrame) -> DataFrame:
    """Add ``row_digest``, a SHA-256 hash of the row truncated to 128 bits.

    Rows that are equal under SQL ``GROUP BY`` semantics get the same digest.
    """
    # Adding zero normalizes -0.0 to 0.0.
    normalized_columns = [
        (
            (column(name) + 0.0).alias(name)
            if dtype in ("double", "float")
            else column(name)
        )
        for name, dtype in df.dtypes
    ]
    row_json = F.to_json(
        F.struct(normalized_columns),
        {**TIMESTAMP_FORMAT_OPTIONS, "timeZone": "UTC", "ignoreNullFields": "true"},
    )
    return df.withColumn(
        ROW_DIGEST, F.substring(F.unhex(F.sha2(row_json, 256)), 1, _DIGEST_BYTES)
    )

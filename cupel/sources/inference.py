"""Infer a source's schema from its files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.operators.profile import infer_text_types
from cupel.sources.drops import CSV, DropFormat, read_drops
from cupel.sources.rescue import UNREADABLE


def infer_drop_columns(
    spark: SparkSession,
    folder: str,
    drop_format: DropFormat = CSV,
    infer_types: bool = True,
) -> DataFrame:
    """Return ``column_name``, ``column_no`` and ``inferred_type`` for each column in the files.

    CSV types are inferred from all records, or are all ``string`` if ``infer_types`` is false.
    Other formats are self-describing. The corrupt record column for malformed JSON is excluded.
    """
    df = read_drops(spark, folder, drop_format).drop(UNREADABLE)
    if drop_format.name == "csv" and infer_types:
        return infer_text_types(df)
    return schema_to_columns_df(spark, df.schema)


def has_records(
    spark: SparkSession, folder: str, drop_format: DropFormat = CSV
) -> bool:
    """Return whether a CSV folder has data rows to infer types from. Always true for other formats."""
    return drop_format.name != "csv" or bool(
        read_drops(spark, folder, drop_format).take(1)
    )


def schema_to_columns_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Convert a schema to the output format of ``infer_drop_columns``."""
    name_type_pairs = F.lit(
        [[field.name, field.dataType.simpleString()] for field in schema]
    )
    return spark.tvf.posexplode(name_type_pairs.cast("array<array<string>>")).select(
        F.col("col")[0].alias("column_name"),
        (F.col("pos") + 1).alias("column_no"),
        F.col("col")[1].alias("inferred_type"),
    )

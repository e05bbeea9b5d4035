"""Lineage columns that record each row's source file and load time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FILE_NAME = "file_name"
LOAD_TIMESTAMP = "load_timestamp"


def with_file_metadata(
    rows: DataFrame,
    field: str = FILE_NAME,
    output: str = FILE_NAME,
    metadata_column: str = "_metadata",
) -> DataFrame:
    """Add a field of the hidden file metadata, such as ``file_size``, as the column ``output``."""
    value = F.col(metadata_column)[field]
    return rows.withColumn(
        output, _decode_file_name(value) if field == FILE_NAME else value
    )


def with_load_time(rows: DataFrame, output: str = LOAD_TIMESTAMP) -> DataFrame:
    """Add the load timestamp, which is constant within a batch and therefore within a file."""
    return rows.withColumn(output, F.current_timestamp())


def with_lineage_columns(schema: StructType) -> StructType:
    """Return a copy of the schema with ``file_name`` and ``load_timestamp`` appended."""
    return (
        StructType(list(schema))
        .add(FILE_NAME, "string")
        .add(LOAD_TIMESTAMP, "timestamp")
    )


def file_row_index() -> Column:
    """Return the row's index in its source Parquet file, which is stable across retries."""
    return F.col("_metadata.row_index")


def _decode_file_name(file_name: Column) -> Column:
    """URL-decode a file name, preserving plus signs. Spark reports ``a b.csv`` as ``a%20b.csv``."""
    decoded = F.try_url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.when(file_name.contains("%"), decoded), file_name)

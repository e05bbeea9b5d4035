"""Streaming file sources that read each file in a folder exactly once."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cupel.cluster.files import FileSystemClient

# By default Spark skips files over a week older than the newest one. Always accept late drops.
_MAX_FILE_AGE = "36500d"
# Limits how much of a large backlog must be reprocessed after a failure.
BYTES_PER_BATCH = 256 * 1024**3


def create_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader limited to ``files_per_batch`` if set, otherwise ``BYTES_PER_BATCH``."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)


def compute_files_per_batch(df: DataFrame, num_batches: int) -> int:
    """Divide the input file count by ``num_batches``, rounding up. File names stay in the JVM."""
    return math.ceil(len(df._jdf.inputFiles()) / num_batches)


def stream_parquet(spark: SparkSession, path: str, num_batches: int = 1) -> DataFrame:
    """Stream a Parquet folder or single file in place, in at most ``num_batches`` micro-batches."""
    df = spark.read.parquet(path)
    reader = create_stream_reader(
        spark, df.schema, compute_files_per_batch(df, num_batches)
    )
    if not FileSystemClient(spark).is_file(path):
        return reader.parquet(path)
    # The streaming file source rejects a file path, but accepts a glob matching only that file.
    parent, separator, file_name = path.rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{file_name}}}")

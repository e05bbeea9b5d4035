"""Encoding and compression settings for Parquet files written by this library."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from cupel.cluster.session import default_setting

TIMESTAMP_TYPE_KEY = "spark.sql.parquet.outputTimestampType"
COMPRESSION_CODEC_KEY = "spark.sql.parquet.compression.codec"


def timestamps_as_micros(spark: SparkSession) -> AbstractContextManager[None]:
    """Write timestamps as 64-bit microseconds within the context, unless configured otherwise.

    Spark's default, INT96, is slower to read and has no statistics, which prevents data skipping
    on timestamp filters. The encoding can only be set through the session config.
    """
    return default_setting(spark, TIMESTAMP_TYPE_KEY, "TIMESTAMP_MICROS")


@contextmanager
def table_encoding(spark: SparkSession) -> Iterator[None]:
    """Use ``timestamps_as_micros`` and Zstandard for table writes, unless configured otherwise.

    Each layer stores another copy of the rows, and Snappy (the default) cannot compress hex digests.
    """
    with timestamps_as_micros(spark), default_setting(
        spark, COMPRESSION_CODEC_KEY, "zstd"
    ):
        yield

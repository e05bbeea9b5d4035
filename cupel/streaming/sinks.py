"""Streaming sinks that write all available data to a table and then stop."""

import logging
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cupel.cluster.parquet import table_encoding
from cupel.cluster.scratch import short_lived_scratch
from cupel.cluster.session import default_setting
from cupel.storage.keyed import KeyedTable
from cupel.storage.plain import PlainTable

logger = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

# Each merge task sorts its input rows, which take about 10x their on-disk size in memory. With
# Spark's default of 128 MB per task, a large batch would spill to disk before the shuffle.
MERGE_BYTES_PER_TASK = "32m"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def unfiltered(rows: DataFrame) -> DataFrame:
    """Return the input unchanged (a no-op filter)."""
    return rows


def append_stream(stream_df: DataFrame, table: PlainTable) -> None:
    """Append the stream's new rows to the table, exactly once."""
    writer = stream_df.writeStream.format("parquet").option("path", table.data_folder)
    _run_until_caught_up(stream_df.sparkSession, writer, table.progress_folder())
    table.refresh()


def merge_stream(
    stream_df: DataFrame,
    table: KeyedTable,
    feed: str = "main",
    prepare: Transform = unfiltered,
    digests: Collection[str] = (),
) -> None:
    """Merge the stream's new rows into the table, one micro-batch at a time.

    The checkpoint is named after ``feed``, so several streams can share a table. ``prepare`` runs
    on each batch before the merge, for operations that streaming does not support. For a streaming
    aggregation, only the updated groups are merged. For ``digests``, see ``KeyedTable.merge``.
    """

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.merge(prepare(batch_df), digests)

    with default_setting(
        stream_df.sparkSession, _MAX_PARTITION_BYTES_KEY, MERGE_BYTES_PER_TASK
    ):
        for_each_batch(stream_df, table.progress_folder(feed), merge_batch)


def for_each_batch(
    stream_df: DataFrame,
    checkpoint_dir: str,
    batch_handler: Callable[[DataFrame, int], None],
) -> None:
    """Call ``batch_handler`` with each new micro-batch and its ID. A failed batch is replayed."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch():
            batch_handler(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        process_with_cleanup
    )
    _run_until_caught_up(stream_df.sparkSession, writer, checkpoint_dir)


def _run_until_caught_up(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> None:
    with table_encoding(spark):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint_dir
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
    if (last_progress := query.lastProgress) and "addBatch" in last_progress.durationMs:
        logger.info(
            "caught up to batch %d in %s", last_progress.batchId, checkpoint_dir
        )
    else:
        logger.info("nothing new for %s", checkpoint_dir)

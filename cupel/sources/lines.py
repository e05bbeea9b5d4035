"""Line tables: raw text files stored as rows of ``file_name``, ``line_no`` and ``line``.

Storing lines as rows lets even the largest file be validated and parsed in parallel, and
preserves all delivered data until it has been validated.
"""

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cupel.cluster.files import FileSystemClient
from cupel.cluster.scratch import materialize
from cupel.operators.lineage import with_file_metadata
from cupel.operators.lookup import adaptive_lookup_join
from cupel.sources.file_stream import create_stream_reader

LINE_COLUMNS = "file_name STRING, line_no BIGINT, line STRING"

# Non-error line statuses. Any other status is a rejection reason.
OK, BLANK, HEADER = "ok", "blank", "header"


def stream_text_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the folder's files as lines. Apply ``number_lines`` to each batch to number them."""
    return (
        create_stream_reader(spark, "value STRING", files_per_batch)
        .text(folder)
        .transform(with_file_metadata)
        .transform(with_file_metadata, field="file_block_start", output="block")
        .withColumnRenamed("value", "line")
    )


def number_lines(batch_df: DataFrame) -> DataFrame:
    """Convert a batch from ``stream_text_files`` to a line table, numbering from 1 in each file.

    Spark splits a large file into blocks, and a line's position within its block is only known
    from the read order. That order is materialized so that retries cannot change it.
    """
    indexed_df = materialize(
        batch_df.withColumn("read_as", F.monotonically_increasing_id())
    )
    blocks_df = indexed_df.groupBy("file_name", "block").agg(
        F.count("*").alias("lines"), F.min("read_as").alias("first")
    )
    offset = _block_line_offset() + 1 - F.col("first")
    offsets_df = blocks_df.select("file_name", "block", offset.alias("shift"))
    return adaptive_lookup_join(
        indexed_df, offsets_df, ["file_name", "block"], spread_by=["read_as"]
    ).select("file_name", (F.col("read_as") + F.col("shift")).alias("line_no"), "line")


def renumber_lines(lines: DataFrame, lines_per_block: int = 16384) -> DataFrame:
    """Renumber each file's lines consecutively from 1. Each task sorts at most one block at a time."""
    blocked_df = lines.select("*", _line_block_index(lines_per_block))
    offsets_df = (
        blocked_df.groupBy("file_name", "block")
        .agg(F.count("*").alias("lines"))
        .select("file_name", "block", _block_line_offset().alias("start"))
    )
    block_row_number = F.row_number().over(
        Window.partitionBy("file_name", "block").orderBy("line_no")
    )
    return (
        blocked_df.withColumn("line_no", block_row_number)
        .join(offsets_df, ["file_name", "block"])
        .withColumn("line_no", F.col("start") + F.col("line_no"))
        .select(lines.columns)
    )


def restore_files(lines: DataFrame, folder: str, lines_per_block: int = 1024) -> None:
    """Write a line table back to UTF-8 files with their original names and LF line endings.

    Lines are sorted and concatenated into blocks in parallel. Each file needs a single writer,
    but that writer only streams the finished blocks to storage. Spark's writers cannot set file
    names, so tasks use Arrow's filesystem API. Each file is written to a temporary path and
    renamed when complete, which makes retries idempotent.
    """
    file_names_df = lines.select("file_name")
    if invalid_row := file_names_df.where(
        F.col("file_name").rlike("^[._]|^$|[/:]")
    ).first():
        raise ValueError(
            f"Spark could not read back a file named {invalid_row.file_name!r}"
        )
    fs_client = FileSystemClient(lines.sparkSession)
    fs_client.ensure_folder(folder)
    uri = quote(fs_client.qualified(folder), safe=":/@")

    # Nested so that it is serialized with the task and executors do not need this package.
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        rows = (row for batch in batches for row in batch.to_pylist())
        for file_name, file_rows in groupby(rows, key=itemgetter("file_name")):
            temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as stream:
                stream.writelines(f"{row['text']}\n".encode() for row in file_rows)
            fs.move(temp_path, f"{root}/{file_name}")
            yield pa.record_batch({"file_name": [file_name]})

    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    blocks_df = (
        lines.groupBy("file_name", _line_block_index(lines_per_block))
        .agg(F.array_join(sorted_lines["line"], "\n").alias("text"))
        .repartition("file_name")
        .sortWithinPartitions("file_name", "block")
    )
    blocks_df.mapInArrow(write_partition, "file_name STRING").write.format("noop").mode(
        "append"
    ).save()


def build_validation_result(
    lines: DataFrame, status: Column, record: Column
) -> DataFrame:
    """Build the standard output of the line validators.

    Returns one row per line with ``file_name``, ``line_no``, ``status``, the typed ``record`` for
    valid lines and ``raw_line`` for rejected lines.
    """
    status_col = F.col("status")
    result_struct = F.struct(
        status_col,
        F.when(status_col == OK, record).alias("record"),
        F.when(~status_col.isin(OK, BLANK, HEADER), F.col("line")).alias("raw_line"),
    )
    # The generator blocks predicate pushdown, which would reparse each line for every field.
    return lines.withColumn("status", status).select(
        "file_name", "line_no", F.inline(F.array(result_struct))
    )


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the typed columns of the valid lines, followed by ``file_name``."""
    return validated_df.where(F.col("status") == OK).select("record.*", "file_name")


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return ``file_name``, ``line_no``, ``status`` and ``raw_line`` for each rejected line."""
    return validated_df.where(F.col("raw_line").isNotNull()).drop("record")


def _line_block_index(lines_per_block: int) -> Column:
    return F.expr(f"line_no DIV {lines_per_block}").alias("block")


def _block_line_offset() -> Column:
    return F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - F.col("lines")

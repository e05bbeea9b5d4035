"""Read CSV files with an unknown schema by position, then map fields to columns by header.

Unlike a line table, this uses Spark's built-in CSV reader, so values may contain line breaks.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.cluster.scratch import materialize
from cupel.operators.lineage import FILE_NAME, with_file_metadata
from cupel.operators.lookup import adaptive_lookup_join
from cupel.sources.drops import DropFormat
from cupel.sources.file_stream import create_stream_reader
from cupel.sources.rescue import UNREADABLE

MAX_COLUMNS = 96


def stream_records(
    spark: SparkSession,
    folder: str,
    drop_format: DropFormat,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream each record, including headers, as a ``fields`` array without trailing empty fields."""
    column_names = [f"_c{i}" for i in range(MAX_COLUMNS + 1)]
    reader = create_stream_reader(
        spark, ", ".join(f"{name} STRING" for name in column_names), files_per_batch
    )
    records_df = reader.options(
        **replace(drop_format, header=False).read_options()
    ).csv(folder)
    non_null_positions = [
        F.when(F.isnotnull(name), pos) for pos, name in enumerate(column_names, 1)
    ]
    fields = F.slice(
        F.array(column_names), 1, F.coalesce(*reversed(non_null_positions), F.lit(0))
    )
    return with_file_metadata(records_df).select(fields.alias("fields"), FILE_NAME)


class CsvRecordBatch:
    """A micro-batch from ``stream_records``. Column names match case-insensitively."""

    def __init__(self, batch_df: DataFrame):
        # Materialize the read order so that retries cannot change it.
        self._records = materialize(
            batch_df.withColumn("read_as", F.monotonically_increasing_id())
        )
        first_record = F.min(
            F.struct(F.col("read_as").alias("first"), F.col("fields").alias("header"))
        )
        headers_df = self._records.groupBy(FILE_NAME).agg(first_record.alias("found"))
        self._headers = materialize(headers_df.select(FILE_NAME, "found.*"))

    def new_names(self, known_columns: list[str]) -> list[str]:
        """Return new column names, in header order, from files that have all ``known_columns``."""
        new_columns = (
            self._headers.where(
                F.forall(_header_indices(known_columns), lambda index: index >= 0)
            )
            .select(F.posexplode("header").alias("place", "name"))
            .where(~F.lower("name").isin([name.lower() for name in known_columns]))
            .groupBy(F.lower("name"))
            .agg(F.min("place").alias("place"), F.min("name").alias("name"))
            .orderBy("place", "name")
            .limit(MAX_COLUMNS)
            .collect()
        )
        if len(known_columns) + len(new_columns) > MAX_COLUMNS:
            raise ValueError(
                f"a source that gains columns can have at most {MAX_COLUMNS}"
            )
        return [row.name for row in new_columns]

    def as_text(
        self, column_names: list[str], required_columns: tuple[str, ...]
    ) -> DataFrame:
        """Return the given columns as strings (null if missing from a file), plus ``file_name``.

        Records that have more fields than their header, or whose file is missing a required
        column, are stored in ``_unreadable`` as a JSON array.
        """
        has_required_columns = F.forall(
            _header_indices(list(required_columns)), lambda index: index >= 0
        )
        layouts_df = self._headers.select(
            FILE_NAME,
            F.when(has_required_columns, F.col("first")).otherwise(-1).alias("first"),
            F.when(has_required_columns, F.size("header")).otherwise(-1).alias("width"),
            _header_indices(column_names).alias("places"),
        )
        return (
            adaptive_lookup_join(
                self._records, layouts_df, [FILE_NAME], spread_by=["read_as"]
            )
            .where(F.col("read_as") != F.col("first"))
            .select(
                *(
                    F.get("fields", F.col("places")[i]).alias(name)
                    for i, name in enumerate(column_names)
                ),
                F.when(F.size("fields") > F.col("width"), F.to_json("fields")).alias(
                    UNREADABLE
                ),
                FILE_NAME,
            )
        )


def _header_indices(column_names: list[str]) -> Column:
    header = F.transform("header", lambda name: F.lower(name))
    return F.array(
        [
            (F.array_position(header, name.lower()) - 1).cast("int")
            for name in column_names
        ]
    )

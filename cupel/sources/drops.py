"""Read and write landing folders, where upstream producers deliver new files (drops)."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from cupel.functions.parsing import TIMESTAMP_FORMAT, cast_as
from cupel.operators.cleaning import parse_instants
from cupel.operators.lineage import with_file_metadata
from cupel.sources.file_stream import create_stream_reader
from cupel.sources.rescue import UNREADABLE, parse_with_rescue

FILE_FORMATS = ("csv", "json", "parquet", "orc", "text")

# Multiline CSV is not splittable (one task per file), so cap the file size.
ROWS_PER_FILE = 2_000_000

TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# The default compression level (6) takes about twice as long and saves little extra space.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}


@dataclass(frozen=True)
class DropFormat:
    """File format settings for a source. ``options`` (e.g. ``sep``) are passed through to Spark.

    CSV follows RFC 4180 and preserves all values, except that empty strings become null. Spark's
    defaults would trim whitespace, escape with backslashes and end a record at any line break.

    The line separator is detected from a file's first line break and normalized to a line feed
    inside values. In a headerless file that first break may be inside a value, so set ``lineSep``
    if values can contain carriage returns.
    """

    name: str = "csv"
    header: bool = True
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.name not in FILE_FORMATS:
            raise ValueError(
                f"unknown file format {self.name!r}; choose one of {FILE_FORMATS}"
            )

    @property
    def is_typed(self) -> bool:
        """Whether the format stores column types, including timestamps."""
        return self.name in ("parquet", "orc")

    @property
    def can_misfit(self) -> bool:
        """Whether records can contain values that do not match the source schema."""
        return self.name in ("csv", "json")

    def compressed(self) -> "DropFormat":
        """Return a format that writes CSV as ``.csv.gz``, unless ``options`` sets ``compression``.

        Readers infer the codec from the file extension and never split CSV, so they need no config
        and lose no parallelism. Other formats are already compressed or would become unsplittable.
        """
        return (
            replace(self, options={**_GZIP_OPTIONS, **self.options})
            if self.name == "csv"
            else self
        )

    def write_options(self) -> dict[str, str | bool]:
        options: dict[str, str | bool] = (
            {} if self.is_typed else dict(TIMESTAMP_FORMAT_OPTIONS)
        )
        if self.name == "csv":
            options.update(
                header=self.header,
                escape='"',
                ignoreLeadingWhiteSpace=False,
                ignoreTrailingWhiteSpace=False,
                # Without quotes, the start of a file's first value could be mistaken for a BOM.
                quoteAll=not self.header,
            )
        return {**options, **self.options}

    def read_options(self) -> dict[str, str | bool]:
        options: dict[str, str | bool] = {}
        if self.can_misfit:
            options.update(columnNameOfCorruptRecord=UNREADABLE)
        if self.name == "csv":
            options.update(
                header=self.header,
                escape='"',
                charToEscapeQuoteEscaping='"',
                multiLine=True,
                # Fail on a header mismatch instead of silently swapping columns.
                enforceSchema=False,
            )
        return {**options, **self.options}


CSV = DropFormat()


def append_drop(
    df: DataFrame,
    folder: str,
    drop_format: DropFormat = CSV,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Append the rows to the folder as new files, leaving existing files unchanged."""
    writer = df.write.mode("append").format(drop_format.name)
    writer.options(maxRecordsPerFile=rows_per_file, **drop_format.write_options()).save(
        folder
    )


def read_drops(
    spark: SparkSession,
    folder: str,
    drop_format: DropFormat = CSV,
    schema: StructType | None = None,
) -> DataFrame:
    """Read all files in the folder as one batch. Without a schema, all CSV columns are strings."""
    reader = spark.read.format(drop_format.name).options(**drop_format.read_options())
    if schema is None:
        return reader.load(folder)
    timestamp_columns = _get_string_encoded_timestamp_columns(schema, drop_format)
    return parse_instants(
        reader.schema(as_text(schema, timestamp_columns)).load(folder),
        timestamp_columns,
    )


def stream_drops(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    drop_format: DropFormat = CSV,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the folder as a typed stream, adding each row's ``file_name``.

    CSV and JSON rows also get the rescue columns from ``cupel.sources.rescue``, so no data is lost.
    """

    def load_stream(read_schema: StructType) -> DataFrame:
        reader = create_stream_reader(spark, read_schema, files_per_batch).format(
            drop_format.name
        )
        return with_file_metadata(
            reader.options(**drop_format.read_options()).load(folder)
        )

    if not drop_format.can_misfit:
        return load_stream(schema)
    timestamp_columns = _get_string_encoded_timestamp_columns(schema, drop_format)
    raw_schema = as_text(
        schema, schema.names if drop_format.name == "csv" else timestamp_columns
    )
    return parse_with_rescue(
        load_stream(raw_schema.add(UNREADABLE, "string")), schema, cast_as
    )


def as_text(schema: StructType, column_names: list[str]) -> StructType:
    """Return the schema with the given columns changed to ``StringType``."""
    return StructType(
        [
            StructField(f.name, StringType()) if f.name in column_names else f
            for f in schema
        ]
    )


def _get_string_encoded_timestamp_columns(
    schema: StructType, drop_format: DropFormat
) -> list[str]:
    if drop_format.is_typed:
        return []
    return [f.name for f in schema if isinstance(f.dataType, TimestampType)]

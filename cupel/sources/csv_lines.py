"""Parse CSV files stored as a line table: RFC 4180, one record per line, one header per file.

A file's header is its first non-blank line. Headers are extracted with an aggregation and joined
back to the lines, so no file is collected into a single task. Column names match case-insensitively.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.functions.csv_fields import split_fields
from cupel.functions.parsing import empty_to_null, is_blank, parse_as
from cupel.operators.lookup import adaptive_lookup_join
from cupel.sources.lines import BLANK, HEADER, OK, build_validation_result
from cupel.sources.rescue import EXTRA_FIELDS, UNREADABLE, parse_with_rescue


class TextScanResult(NamedTuple):
    """The parsed rows, and the rejected files with their headers."""

    rows: DataFrame
    refused_files: DataFrame


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header_line_no`` and lowercased ``header`` (empty for a blank file)."""
    first_line = F.min(F.when(~is_blank(F.col("line")), F.struct("line_no", "line")))
    header = F.coalesce(split_fields(F.lower("first.line")), F.array())
    return (
        lines.groupBy("file_name")
        .agg(first_line.alias("first"))
        .select(
            "file_name",
            F.col("first.line_no").alias("header_line_no"),
            header.alias("header"),
        )
    )


def header_literal(column_names: Sequence[str]) -> Column:
    """Build the ``header`` array that ``extract_file_headers`` would return for these columns."""
    return F.lit([name.lower() for name in column_names])


def scan_as_text(lines: DataFrame, column_names: Sequence[str]) -> TextScanResult:
    """Read files whose header matches ``column_names``, mapping fields to string columns by position.

    Short lines are padded with nulls and extra fields are ignored. Empty fields become null.
    """
    headers_df = extract_file_headers(lines)
    header_ok = F.col("header") == header_literal(column_names)
    value_cols = [
        empty_to_null(F.get("fields", i)).alias(name)
        for i, name in enumerate(column_names)
    ]
    return TextScanResult(
        rows=_records(lines, headers_df.where(header_ok).drop("header")).select(
            value_cols
        ),
        refused_files=headers_df.where(~header_ok).select("file_name", "header"),
    )


def check_csv_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Validate each line against the schema; see ``build_validation_result`` for the output.

    A line is rejected as ``bad_header`` if its file's header does not match the schema's columns in
    order, as ``bad_field_count``, or as ``bad_value`` if a non-empty field fails to parse.
    """
    raw_cols = {field.name: F.get("fields", i) for i, field in enumerate(schema)}
    value_cols = [
        parse_as(raw_cols[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
    parsed_df = _split_with_header_check(lines, schema).withColumn(
        "values", F.struct(*value_cols)
    )
    parse_failed = [
        (raw != "") & F.col("values")[name].isNull() for name, raw in raw_cols.items()
    ]
    status = (
        F.when(is_blank(F.col("line")), BLANK)
        .when(~F.col("header_ok"), "bad_header")
        .when(F.col("line_no") == F.col("header_line_no"), HEADER)
        .when(F.size("fields") != len(schema), "bad_field_count")
        .when(reduce(or_, parse_failed), "bad_value")
        .otherwise(OK)
    )
    return build_validation_result(parsed_df, status, F.col("values"))


def rescue_csv_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each record into a typed row, rescuing invalid values; see ``parse_with_rescue``.

    A line with the wrong field count is rescued in full. So is every line, including the header, of
    a file whose header does not match the schema's columns in order. Blank lines are skipped.
    """
    is_header = F.col("header_ok") & (F.col("line_no") == F.col("header_line_no"))
    is_corrupt = ~F.col("header_ok") | (F.size("fields") != len(schema))
    records_df = (
        _split_with_header_check(lines.where(~is_blank(F.col("line"))), schema)
        .where(~is_header)
        .select(
            *(F.get("fields", i).alias(name) for i, name in enumerate(schema.names)),
            F.when(is_corrupt, F.col("line")).alias(UNREADABLE),
            "file_name",
        )
    )
    return parse_with_rescue(records_df, schema, parse_as)


def parse_by_header(
    lines: DataFrame, schema: StructType, required_columns: Sequence[str]
) -> DataFrame:
    """Map fields to schema columns by name, using each file's own header.

    Missing, empty and unparseable fields become null. Fields outside the schema are kept in
    ``extra_fields`` as ``name=value;...``. For duplicate names, the first occurrence is used. Files
    missing a required column and lines whose field count differs from the header's are skipped.
    """
    header = F.col("header")

    def get_header_index(name: Column) -> Column:
        return (F.array_position(header, name) - 1).cast("int")

    def build_extra_field(name: Column) -> Column:
        return F.struct(name.alias("name"), get_header_index(name).alias("place"))

    def format_extra_field(extra: Column) -> Column:
        return F.concat(
            extra["name"], F.lit("="), empty_to_null(F.get("fields", extra["place"]))
        )

    layouts_df = (
        extract_file_headers(lines)
        .where(
            F.forall(
                header_literal(required_columns),
                lambda name: F.array_contains(header, name),
            )
        )
        .select(
            "file_name",
            "header_line_no",
            F.size(header).alias("width"),
            F.transform(header_literal(schema.names), get_header_index).alias("places"),
            F.transform(
                F.array_except(header, header_literal(schema.names)), build_extra_field
            ).alias("others"),
        )
    )
    value_cols = [
        parse_as(F.get("fields", F.col("places")[i]), field.dataType).alias(field.name)
        for i, field in enumerate(schema)
    ]
    extra_fields = empty_to_null(
        F.concat_ws(";", F.transform("others", format_extra_field))
    )
    # Use explode because a filter would be pushed down into the join, splitting every line twice.
    valid_fields = F.explode(
        F.when(F.size("fields") == F.col("width"), F.array("fields"))
    )
    return (
        _records(lines, layouts_df)
        .withColumn("fields", valid_fields)
        .select(*value_cols, extra_fields.alias(EXTRA_FIELDS), "file_name")
    )


def _split_with_header_check(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add ``header_line_no``, ``header_ok`` and ``fields`` (null if the header is invalid)."""
    header_ok = (F.col("header") == header_literal(schema.names)).alias("header_ok")
    headers_df = extract_file_headers(lines).select(
        "file_name", "header_line_no", header_ok
    )
    joined_df = adaptive_lookup_join(
        lines, headers_df, ["file_name"], spread_by=["line_no"]
    )
    return joined_df.withColumn(
        "fields", F.when(F.col("header_ok"), split_fields(F.col("line")))
    )


def _records(lines: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Return the non-blank data lines of the files in ``headers_df``, split into ``fields``."""
    return (
        adaptive_lookup_join(lines, headers_df, ["file_name"], spread_by=["line_no"])
        .where((F.col("line_no") > F.col("header_line_no")) & ~is_blank(F.col("line")))
        .withColumn("fields", split_fields(F.col("line")))
    )

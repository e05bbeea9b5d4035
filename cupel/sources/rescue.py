"""Rescue data that does not match the source schema, keeping it as raw text in bronze only.

Bronze rows have two extra columns for this. ``_rescued`` lists unparseable values by ``column_name``
and ``raw_text``; a corrupt record is stored as a single entry with a null column name.
``_held_back`` flags rows to exclude from silver, where the null left by a failed parse would
overwrite a valid value or merge two records. An invalid timestamp alone does not exclude a row,
since a null timestamp never takes precedence over a non-null one.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType, TimestampType

from cupel.functions.names import column, columns
from cupel.operators.lineage import FILE_NAME, LOAD_TIMESTAMP

RESCUED = "_rescued"
HELD_BACK = "_held_back"
UNREADABLE = "_unreadable"
EXTRA_FIELDS = "extra_fields"


def parse_with_rescue(
    records_df: DataFrame,
    schema: StructType,
    parse_fn: Callable[[Column, DataType], Column],
) -> DataFrame:
    """Parse records into the schema's columns, the two rescue columns and ``file_name``.

    ``records_df`` must contain the schema's columns (some may still be strings), ``file_name``,
    and ``_unreadable`` with the raw text of each corrupt record.
    """
    source_types = dict(records_df.dtypes)
    target_types = {
        field.name: field.dataType
        for field in schema
        if source_types[field.name] == "string"
        and not isinstance(field.dataType, StringType)
    }
    parsed_names = {name: f"_parsed_{i}" for i, name in enumerate(target_types)}
    parsed_df = records_df.withColumns(
        {
            parsed_names[name]: parse_fn(column(name), target_types[name])
            for name in parsed_names
        }
    )

    is_corrupt = F.col(UNREADABLE).isNotNull()
    parse_failed = {
        name: F.isnull(parsed_names[name])
        & F.coalesce(column(name) != "", F.lit(False))
        for name in parsed_names
    }
    invalid_values = F.array(
        [
            F.when(
                parse_failed[name], _rescued_value_struct(name.lower(), column(name))
            )
            for name in parse_failed
        ]
    )
    rescued = F.when(
        is_corrupt, F.array(_rescued_value_struct(None, F.col(UNREADABLE)))
    )
    if parse_failed:
        rescued = rescued.when(
            reduce(or_, parse_failed.values()), F.array_compact(invalid_values)
        )
    blocking_failures = [
        parse_failed[name]
        for name in parse_failed
        if not isinstance(target_types[name], TimestampType)
    ]
    return parsed_df.select(
        *(
            F.when(~is_corrupt, column(parsed_names.get(name, name))).alias(name)
            for name in schema.names
        ),
        rescued.alias(RESCUED),
        reduce(or_, blocking_failures, is_corrupt).alias(HELD_BACK),
        FILE_NAME,
    )


def with_rescue_columns(schema: StructType) -> StructType:
    """Return the schema with the two rescue columns appended."""
    rescued_type = "ARRAY<STRUCT<column_name: STRING, raw_text: STRING>>"
    return StructType(
        [*schema, *StructType.fromDDL(f"{RESCUED} {rescued_type}, {HELD_BACK} BOOLEAN")]
    )


def prepare_for_silver(bronze_df: DataFrame) -> DataFrame:
    """Filter out ``_held_back`` rows, then drop the flag and any raw text, which may contain PII."""
    if HELD_BACK in bronze_df.columns:
        bronze_df = bronze_df.where(~F.col(HELD_BACK).eqNullSafe(True))
    return bronze_df.drop(RESCUED, HELD_BACK, EXTRA_FIELDS)


def explode_rescued_values(
    bronze_df: DataFrame, key_columns: tuple[str, ...]
) -> DataFrame:
    """Return one row per rescued value, with its record's keys, source file and load timestamp."""
    return bronze_df.select(
        *columns(key_columns), F.inline(RESCUED), HELD_BACK, FILE_NAME, LOAD_TIMESTAMP
    )


def _rescued_value_struct(column_name: str | None, raw_text: Column) -> Column:
    return F.struct(
        F.lit(column_name).cast("string").alias("column_name"),
        raw_text.alias("raw_text"),
    )

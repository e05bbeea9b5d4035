"""Data profiling reports with one row per input column.

The table is unpivoted into (column, value) pairs, so all columns share a single scan and the
generated code stays small regardless of table width.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.names import columns
from cupel.functions.parsing import INTEGER_PATTERN, is_full_match, parse_instant

_NUMBER_PATTERN = (
    r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|[+-]?Inf(?:inity)?"
)

# One bit per candidate type, narrowest first.
_INT, _BIGINT, _DOUBLE, _TIMESTAMP = 1, 2, 4, 8
_TYPE_NAMES = {
    _INT: "int",
    _BIGINT: "bigint",
    _DOUBLE: "double",
    _TIMESTAMP: "timestamp",
}


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's name, ordinal and type, with exact row, non-null and distinct counts."""
    return (
        _unpivot_columns(df)
        .groupBy("position", "text")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("position")
        .agg(
            *_name_and_number(df),
            _lookup_by_position([dtype for _, dtype in df.dtypes]).alias("data_type"),
            F.sum("rows").alias("table_rows"),
            F.sum(F.nvl2("text", "rows", F.lit(0))).alias("filled_rows"),
            F.count("text").alias("distinct_values"),
        )
        .drop("position")
    )


def infer_text_types(df: DataFrame) -> DataFrame:
    """Return each column's name, ordinal and the narrowest type that fits all its non-empty values.

    The candidates for ``inferred_type`` are int, bigint, double, timestamp (ISO-8601 with offset)
    and string. Unlike Spark's schema inference, this is exactly as strict as downstream ingestion.
    A column with no values is inferred as string.
    """
    type_mask = _compatible_types(F.col("text"))
    common_types = (
        _unpivot_columns(df)
        .groupBy("position")
        .agg(F.bit_and(type_mask).alias("types"))
    )
    narrowest_type = F.coalesce(
        *(
            F.when(F.col("types").bitwiseAND(bit) != 0, name)
            for bit, name in _TYPE_NAMES.items()
        ),
        F.lit("string"),
    )
    return common_types.select(
        *_name_and_number(df), narrowest_type.alias("inferred_type")
    )


def _unpivot_columns(df: DataFrame) -> DataFrame:
    """Unpivot into ``position``, ``text`` and ``rows``, where ``rows`` is 1 for each input value.

    Adds a null placeholder per column with ``rows`` set to 0, so that every position is present
    even for an empty table.
    """
    padding = df.sparkSession.range(0, len(df.columns), numPartitions=1).select(
        F.col("id").cast("int"), F.lit(None).cast("string"), F.lit(0)
    )
    values = [
        F.struct(F.lit(position), value.cast("string").alias("text"), F.lit(1))
        for position, value in enumerate(columns(df.columns))
    ]
    return (
        df.select(F.inline(F.array(*values)))
        .union(padding)
        .toDF("position", "text", "rows")
    )


def _name_and_number(df: DataFrame) -> list[Column]:
    ordinal = F.col("position") + 1
    return [
        _lookup_by_position(df.columns).alias("column_name"),
        ordinal.alias("column_no"),
    ]


def _lookup_by_position(values: Sequence[str]) -> Column:
    return F.get(F.lit(list(values)), F.col("position"))


def _compatible_types(text: Column) -> Column:
    # Use a range check for int, since a failed cast incurs an exception for every large value.
    bigint_value = text.try_cast("bigint")
    integer_mask = (
        F.when(F.octet_length(text) < 10, _INT | _BIGINT | _DOUBLE)
        .when(bigint_value.between(-(2**31), 2**31 - 1), _INT | _BIGINT | _DOUBLE)
        .when(bigint_value.isNotNull(), _BIGINT | _DOUBLE)
        .otherwise(_DOUBLE)
    )
    type_mask = (
        F.when(is_full_match(text, INTEGER_PATTERN), integer_mask)
        .when(is_full_match(text, _NUMBER_PATTERN), _DOUBLE)
        .when(parse_instant(text).isNotNull(), _TIMESTAMP)
        .otherwise(0)
    )
    return F.when(text != "", type_mask)

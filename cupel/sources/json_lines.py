"""Validate JSON Lines files stored as a line table."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.functions.json_members import (
    is_json_object,
    get_member,
    cast_member,
    parse_json_object,
)
from cupel.functions.parsing import is_blank
from cupel.sources.lines import BLANK, OK, build_validation_result


def check_json_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Validate each line against the schema; see ``build_validation_result`` for the output.

    A line is rejected as ``malformed`` if it is not a single JSON object, or as ``bad_value`` if a
    non-null member does not match its column's type. Members outside the schema are ignored.
    """
    members = {name: get_member(F.col("json"), name) for name in schema.names}
    value_cols = [
        cast_member(members[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
    json_df = lines.withColumn("json", parse_json_object(F.col("line"), schema.names))
    parsed_df = json_df.withColumn("values", F.struct(*value_cols))
    parse_failed = [
        raw.isNotNull() & F.col("values")[name].isNull()
        for name, raw in members.items()
    ]
    status = (
        F.when(is_blank(F.col("line")), BLANK)
        .when(~is_json_object(F.col("json")), "malformed")
        .when(reduce(or_, parse_failed), "bad_value")
        .otherwise(OK)
    )
    return build_validation_result(parsed_df, status, F.col("values"))

"""Strict parsing of JSON objects.

``from_json`` reads ``5`` and ``"5"`` as the same string and ignores content after an object. To
preserve the type, every JSON string is prefixed with a tag before parsing. To detect trailing
content, an untagged sentinel is appended after the object, where such content would displace it.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from cupel.functions.parsing import parse_as

_TAG = "~"
_REST_OF_STRING = r'((?:[^"\\]++|\\.)*+")'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_json_object(text: Column, member_names: Sequence[str]) -> Column:
    """Parse JSON once for ``is_json_object`` and ``get_member``.

    For duplicate keys, the last value is used.
    """
    tagged = F.regexp_replace(text, f'"{_REST_OF_STRING}', f'"{_TAG}$1')
    wrapped = F.concat(F.lit('{"pair":['), tagged, F.lit(',{"end":true}]}'))
    record_schema = StructType(
        [StructField(_TAG + name, StringType()) for name in member_names]
    )
    schema = StructType().add("pair", ArrayType(record_schema.add("end", "boolean")))
    return F.from_json(wrapped, schema.add("fault", "string"), _STRICT_JSON_OPTIONS)


def is_json_object(parsed: Column) -> Column:
    """Return whether the input was exactly one valid JSON object."""
    sentinel = F.get(parsed["pair"], 1)["end"]
    return (
        parsed["fault"].isNull()
        & _get_record(parsed).isNotNull()
        & sentinel.isNotNull()
    )


def get_member(parsed: Column, name: str) -> Column:
    """Return a top-level member for ``cast_member``, or null if it is missing or JSON null."""
    return _get_record(parsed)[_TAG + name]


def cast_member(value: Column, data_type: DataType) -> Column:
    """Cast a member to ``data_type``, returning null on a JSON type mismatch or failed cast."""
    text = F.when(value.startswith(_TAG), F.substr(value, F.lit(len(_TAG) + 1)))
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return parse_as(value, data_type)
    if isinstance(data_type, FractionalType):
        # A number that overflows a double is parsed as "Infinity", including the quotes.
        return F.replace(value, F.lit('"')).try_cast(data_type)
    if isinstance(data_type, BooleanType):
        return F.when(value.isin("true", "false"), value == "true")
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return F.from_json(
            F.regexp_replace(value, f'"{_TAG}{_REST_OF_STRING}', '"$1'), data_type
        )
    return parse_as(text, data_type)


def _get_record(parsed: Column) -> Column:
    return F.get(parsed["pair"], 0)

"""JSON lines against Python's own parser. The damaged lines are made up for the tests."""

import json
import random
from datetime import date, datetime

from pyspark.sql.types import StructType

from cupel.shop import sender_files
from cupel.shop.feeds import PRODUCTS, get_record_schema
from cupel.sources.json_lines import check_json_lines
from tests.awkward_tables import EDGE_CASE_JSON_LINES
from tests.support import (
    assert_rows_equal,
    parse_timestamp_or_none,
    create_lines_df,
    collect_rows,
    run_duckdb_sql,
)

PRODUCT_FIELD_TYPES = {
    "id": int,
    "product_name": str,
    "price": float,
    "description": str,
    "stock": int,
    "company_name": str,
    "timestamp": datetime,
    "nonsense_column": int,
}


def reference_parse_line(line):
    """Return the expected status, the eight field values and the raw line (None if valid)."""

    def reject_constant(name):
        raise ValueError(name)

    def try_cast(value, field_type):
        if field_type is int and type(value) is int and -(2**63) <= value < 2**63:
            return value
        if field_type is float and type(value) in (int, float):
            return float(value)
        if type(value) is str and field_type in (str, datetime):
            return value if field_type is str else parse_timestamp_or_none(value)
        return None

    try:
        record = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return ("malformed", *[None] * 8, line)
    values = {
        name: try_cast(record.get(name), field_type)
        for name, field_type in PRODUCT_FIELD_TYPES.items()
    }
    if any(
        record.get(name) is not None and value is None for name, value in values.items()
    ):
        return ("bad_value", *[None] * 8, line)
    return ("ok", *values.values(), None)


def test_json_lines_parsing_matches_json_module(spark, data_dir):
    lines = collect_rows(
        run_duckdb_sql(data_dir, "SELECT file_name, line FROM product_json_lines")
    )

    expected = [
        (name, *reference_parse_line(line)) for name, line in lines if line.strip(" ")
    ]
    assert_rows_equal(sender_files.bronze_json_products(spark, data_dir), expected)


def test_fuzzed_lines_match_reference_parser(spark):
    rng = random.Random(1)
    valid_line = '{"id":7,"product_name":"a \\"b\\"","price":1.5,"timestamp":"2025-01-01T00:00:00Z"}'
    fuzz_tokens = [*'"\\{}[],:-~ \t', "", "e5", "E999", "null", '"end":true']

    def mutate_line(line):
        pos = rng.randint(0, len(line))
        return line[:pos] + rng.choice(fuzz_tokens) + line[pos + rng.randint(0, 2) :]

    lines = [
        mutate_line(line) for line in [valid_line] * 1000 + EDGE_CASE_JSON_LINES * 40
    ]
    checked_df = check_json_lines(
        create_lines_df(spark, {"a": lines}), get_record_schema(PRODUCTS)
    )

    actual_df = checked_df.where("status != 'blank'").select(
        "status", "record.*", "raw_line"
    )
    assert_rows_equal(
        actual_df, [reference_parse_line(line) for line in lines if line.strip(" ")]
    )


def test_parses_booleans_dates_and_nested_fields(spark):
    schema = StructType.fromDDL(
        "sold BOOLEAN, day DATE, box STRUCT<tags: ARRAY<STRING>>"
    )
    lines = [
        '{"sold":false,"day":"2025-01-02","box":{"tags":["~a","\\"~"]}}',
        '{"sold":"true"}',
    ]

    checked_df = check_json_lines(create_lines_df(spark, {"a": lines}), schema)

    assert_rows_equal(
        checked_df.select("status", "record.*"),
        [
            ("ok", False, date(2025, 1, 2), {"tags": ["~a", '"~']}),
            ("bad_value", None, None, None),
        ],
    )

"""Strict text parsing. All malformed values here are made up for the tests."""

import csv
import io
import itertools

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from cupel.functions.csv_fields import split_fields
from cupel.functions.parsing import format_timestamp, parse_as, parse_instant
from tests.awkward_tables import TIMESTAMPS, INVALID_TIMESTAMPS, ONE_LINE_TEXTS
from tests.support import (
    timestamp_at,
    create_df,
    parse_timestamp_or_none,
    collect_rows,
    session_settings,
)


def apply_to_strings(spark, column_fn, texts):
    df = create_df(spark, "text STRING", [(text,) for text in texts])
    return [value for (value,) in collect_rows(df.select(column_fn(F.col("text"))))]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("zone", ["UTC", "Asia/Kathmandu"])
def test_timestamp_parsing_is_independent_of_session_settings(spark, ansi, zone):
    texts = [*TIMESTAMPS, *INVALID_TIMESTAMPS]
    settings = {"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": zone}

    with session_settings(spark, settings):
        actual = apply_to_strings(spark, parse_instant, texts)

    assert actual == [parse_timestamp_or_none(text) for text in texts]
    assert actual.count(None) == len(INVALID_TIMESTAMPS)


def test_timestamp_round_trips_with_microsecond_precision(spark):
    ts = timestamp_at(0).replace(microsecond=123456)
    df = create_df(spark, "moment TIMESTAMP", [(ts,)])

    assert collect_rows(
        df.select(parse_instant(format_timestamp(F.col("moment"))))
    ) == [(ts,)]


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            LongType(),
            {"007": 7, "-9223372036854775808": -(2**63), "9223372036854775808": None},
        ),
        (
            LongType(),
            dict.fromkeys(["", " 1", "+1", "1.0", "1e3", "\u0663", "1\n", None]),
        ),
        (IntegerType(), {"2147483647": 2**31 - 1, "2147483648": None}),
        (
            DoubleType(),
            {"1": 1.0, "-2.50": -2.5, "1.": None, ".5": None, "NaN": None, "1d": None},
        ),
        (StringType(), {"": None, " ": " ", "NULL": "NULL"}),
    ],
)
def test_parse_as_returns_null_unless_value_strictly_matches_type(
    spark, data_type, expected
):
    actual = apply_to_strings(spark, lambda col: parse_as(col, data_type), expected)

    assert actual == list(expected.values())


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_fields_round_trips_csv_module_output(spark, quoting):
    def format_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        return buffer.getvalue()

    records = [list(pair) for pair in itertools.product(ONE_LINE_TEXTS, repeat=2)]

    assert (
        apply_to_strings(spark, split_fields, map(format_csv_line, records)) == records
    )


def test_split_fields_handles_stray_quotes_and_large_fields(spark):
    expected = {
        'a,"open,b': ["a", "open,b"],
        'a"b,c': ['a"b', "c"],
        '"a"b,': ["ab", ""],
        '"' + '""x' * 100_000 + '",y': ['"x' * 100_000, "y"],
    }

    assert apply_to_strings(spark, split_fields, expected) == list(expected.values())

"""Dropping, renaming and hashing. The people in these rows are made up for the tests."""

import hashlib

import pytest

from cupel import Cleaning, clean
from cupel.operators.cleaning import (
    sha2_digest,
    drop_columns,
    hash_columns,
    lower_column_names,
)
from tests.support import timestamp_at, create_df, collect_rows, sha256


def test_lowercases_names_before_matching_sensitive_columns(spark):
    ddl = (
        "id BIGINT, Person_Name STRING, Personal_Address STRING, Nonsense_Column BIGINT"
    )

    silver_df = clean(create_df(spark, ddl, [(1, "Ada", "1 Mill Lane", 7)]))

    assert silver_df.columns == ["id", "person_name", "personal_address"]
    assert collect_rows(silver_df) == [(1, "Ada", sha256("1 Mill Lane"))]


def test_drop_columns_ignores_case_and_missing_columns(spark):
    df = create_df(spark, "Id INT, City STRING, `a.b` INT", [])

    assert drop_columns(df, ["CITY", "fax", "A.B"]).columns == ["Id"]


def test_handles_dots_and_backticks_in_column_names(spark):
    df = create_df(spark, "`A.b` STRING, `C``d` STRING", [("x", "y")])

    silver_df = clean(df, Cleaning(sensitive_columns=["a.b"]))

    assert (silver_df.columns, collect_rows(silver_df)) == (
        ["a.b", "c`d"],
        [(sha256("x"), "y")],
    )


def test_rejects_column_names_that_collide_after_lowercasing(spark):
    with pytest.raises(ValueError, match=r"\['Id', 'id'\]"):
        lower_column_names(spark.range(1).select("id", "id").toDF("Id", "id"))


def test_hashing_preserves_nulls_and_does_not_normalize_text(spark):
    texts = ["", " a", "A", "caf\u00e9", "cafe\u0301"]
    df = create_df(spark, "personal_email STRING", [(text,) for text in [None, *texts]])

    assert collect_rows(hash_columns(df)) == [
        (None,),
        *((sha256(text),) for text in texts),
    ]


def test_hashing_matches_names_exactly_and_casts_numbers_to_string(spark):
    df = create_df(spark, "id BIGINT, country STRING", [(-12, "Chile")])

    assert collect_rows(hash_columns(df, ["id", "Country", "phone"])) == [
        (sha256("-12"), "Chile")
    ]


@pytest.mark.parametrize("bits", [224, 256, 384, 512])
def test_digest_length_is_configurable(spark, bits):
    silver_df = clean(
        create_df(spark, "person_surname STRING", [("abc",)]),
        Cleaning(digest_bits=bits),
    )

    assert collect_rows(silver_df) == [(hashlib.new(f"sha{bits}", b"abc").hexdigest(),)]


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError, match="128"):
        sha2_digest("email", 128)
    with pytest.raises(TypeError):
        Cleaning(sensitive_columns="email")


def test_invalid_timestamp_becomes_null_without_dropping_row(spark):
    df = create_df(
        spark, "id INT, Seen STRING", [(1, "2025-01-01T01:00:00+01:00"), (2, "n/a")]
    )

    assert collect_rows(clean(df, Cleaning(instant_columns=["seen"]))) == [
        (1, timestamp_at(0)),
        (2, None),
    ]

import pytest

from cupel.operators.profile import describe_columns, infer_text_types
from cupel.operators.summary import count_rows_and_ids, union_all, union_with_label
from tests.support import assert_rows_equal, create_df


def test_infers_narrowest_type_that_fits_all_values(spark):
    ts = "2025-01-01T00:00:00Z"
    cases = [
        (("-2147483648", "0002147483647", ""), "int"),
        (("1", "2147483648", None), "bigint"),
        (("1", "9223372036854775808", "2"), "double"),
        (("1.5E10", "NaN", "-Infinity"), "double"),
        ((ts, None, ""), "timestamp"),
        ((ts, ts, "2025-02-30T00:00:00Z"), "string"),
        ((ts, "1", "1"), "string"),
        (("1", " 2", "3"), "string"),
        ((None, "", None), "string"),
    ]
    ddl = ", ".join(f"`C.{i}` STRING" for i in range(1, len(cases) + 1))

    inferred_df = infer_text_types(
        create_df(spark, ddl, zip(*(values for values, _ in cases)))
    )

    assert_rows_equal(
        inferred_df,
        [(f"C.{i}", i, dtype) for i, (_, dtype) in enumerate(cases, start=1)],
    )


def test_value_in_last_row_affects_inferred_type(spark):
    df = spark.range(50_000).selectExpr(
        "if(id = 49999, 'x', '1') AS a", "if(id = 49999, '0.5', '1') AS b", "'x' AS c"
    )

    expected = [("a", 1, "string"), ("b", 2, "double"), ("c", 3, "string")]
    assert_rows_equal(infer_text_types(df), expected)
    assert_rows_equal(infer_text_types(df.select("c")), [("c", 1, "string")])


def test_column_statistics_are_exact_including_for_empty_input(spark):
    df = create_df(
        spark, "id INT, Name STRING", [(1, "a"), (1, "A"), (None, ""), (2, None)]
    )

    assert_rows_equal(
        describe_columns(df),
        [("id", 1, "int", 4, 3, 2), ("Name", 2, "string", 4, 3, 3)],
    )
    assert_rows_equal(
        describe_columns(df.select("id").limit(0)), [("id", 1, "int", 0, 0, 0)]
    )


def test_id_count_includes_duplicates_and_excludes_nulls(spark):
    assert_rows_equal(
        count_rows_and_ids(create_df(spark, "id INT", [(1,), (1,), (None,)])), [(3, 2)]
    )


def test_union_is_positional_and_preserves_duplicates(spark):
    tables = {name: create_df(spark, f"{name} INT", [(1,), (1,)]) for name in "abc"}

    union_df = union_with_label(tables, "source", last=True)

    assert union_df.columns == ["a", "source"]
    assert_rows_equal(union_df, [(1, name) for name in "aabbcc"])
    with pytest.raises(ValueError, match="no tables"):
        union_all([])

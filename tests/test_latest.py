import math

import pytest
from pyspark.sql import functions as F

from cupel import MergeRule, latest_per_key
from cupel.operators.latest import latest_as_of
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    create_df,
    get_physical_plan,
    collect_rows,
)

CHANGE_SCHEMA = "id BIGINT, price DOUBLE, name STRING, timestamp TIMESTAMP"


@pytest.mark.parametrize(
    ("loser", "winner"),
    [
        pytest.param(
            (1, 9.0, "z", timestamp_at(1)),
            (1, None, None, timestamp_at(2)),
            id="whole-later-row",
        ),
        pytest.param(
            (1, 9.0, "z", None),
            (1, 1.0, "a", timestamp_at(1)),
            id="null-sequence-loses",
        ),
        pytest.param(
            (None, 1.0, "a", None), (None, 2.0, "a", None), id="null-is-a-key"
        ),
        pytest.param(
            (1, math.inf, "z", timestamp_at(1)),
            (1, math.nan, "a", timestamp_at(1)),
            id="nan-is-highest",
        ),
        pytest.param(
            (1, 1.0, "\uff5e", timestamp_at(1)),
            (1, 1.0, "\U0001f600", timestamp_at(1)),
            id="code-points",
        ),
    ],
)
def test_latest_row_is_independent_of_input_order(spark, loser, winner):
    for rows in ([loser, winner, loser], [winner, winner, loser]):
        assert_rows_equal(
            latest_per_key(create_df(spark, CHANGE_SCHEMA, rows), MergeRule()), [winner]
        )


def test_tie_breakers_take_precedence_over_column_order(spark):
    df = create_df(
        spark,
        CHANGE_SCHEMA,
        [(1, 9.0, "a", timestamp_at(1)), (1, 1.0, "b", timestamp_at(1))],
    )

    assert_rows_equal(
        latest_per_key(df, MergeRule(tie_breakers=["name"])),
        [(1, 1.0, "b", timestamp_at(1))],
    )


def test_composite_keys_and_extra_aggregates(spark):
    df = create_df(
        spark,
        CHANGE_SCHEMA,
        [(1, 1.0, "a", None), (1, 2.0, "a", None), (1, 3.0, "A", None)],
    )

    latest_df = latest_per_key(
        df, MergeRule(["id", "name"], "price"), versions=F.count("*")
    )

    assert_rows_equal(latest_df, [(1, 2.0, "a", None, 2), (1, 3.0, "A", None, 1)])


def test_keep_least_takes_minimum_across_versions_without_affecting_ranking(spark):
    df = create_df(
        spark,
        CHANGE_SCHEMA,
        [
            (1, 5.0, "a", timestamp_at(2)),
            (1, None, "b", timestamp_at(2)),
            (1, 3.0, "c", None),
        ],
    )

    assert_rows_equal(
        latest_per_key(df, MergeRule(keep_least=["price"])),
        [(1, 3.0, "b", timestamp_at(2))],
    )


def test_preserves_non_orderable_columns(spark):
    df = spark.range(3).selectExpr("1 AS id", "0 AS timestamp", "map('k', id) AS tags")

    assert latest_per_key(df, MergeRule()).first().tags == {"k": 2}


def test_hot_key_is_partially_aggregated_before_single_shuffle(spark):
    df = spark.range(1000).selectExpr("id DIV 900 AS id", "id AS timestamp")

    _, pre_shuffle_plan = get_physical_plan(latest_per_key(df, MergeRule())).split(
        "Exchange "
    )

    assert "partial_max" in pre_shuffle_plan


def test_as_of_cutoff_is_exclusive(spark):
    df = create_df(
        spark,
        "id INT, timestamp TIMESTAMP",
        [(1, timestamp_at(1)), (1, timestamp_at(2)), (2, None)],
    )

    snapshots_df = latest_as_of(
        df,
        MergeRule(),
        [timestamp_at(1), timestamp_at(2), timestamp_at(3), timestamp_at(3)],
    )

    assert sorted(collect_rows(snapshots_df)) == [
        (timestamp_at(2), 1, timestamp_at(1)),
        (timestamp_at(3), 1, timestamp_at(2)),
    ]


def test_rejects_invalid_merge_rules(spark):
    with pytest.raises(TypeError, match="keys"):
        MergeRule(keys="id")
    with pytest.raises(ValueError, match="at least one key"):
        MergeRule(keys=[])
    with pytest.raises(ValueError, match="cannot also be a key"):
        MergeRule(sequence_column="id")
    with pytest.raises(ValueError, match="timestamp"):
        latest_per_key(spark.range(1), MergeRule())

"""Test joins, timelines and graphs on skewed data where one key holds a third of the rows."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cupel.operators.components import connected_components
from cupel.operators.lookup import adaptive_lookup_join, salted_lookup_join
from cupel.operators.skew import SALT_COLUMN, HotKeys
from cupel.operators.timeline import truncate_overlapping_periods, join_as_of
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    create_df,
    get_physical_plan,
    collect_rows,
)

pytestmark = pytest.mark.usefixtures("no_broadcast")


@pytest.fixture
def orders(spark):
    product_expr = "CASE WHEN id < 1000 THEN 1 WHEN id < 1500 THEN NULL ELSE id DIV 3 END AS product"
    return spark.range(3000).selectExpr("id", product_expr)


@pytest.fixture
def products(spark):
    return spark.range(800).selectExpr("id AS product", "id * 2 AS price")


def test_salting_splits_hot_keys_into_groups_near_rows_per_task(orders):
    salted_df = HotKeys(orders, ["product"], rows_per_task=100).deal(orders, ["id"])

    salt_counts_df = salted_df.groupBy("product", SALT_COLUMN).count()

    assert salt_counts_df.agg(F.max("count")).first()[0] < 150
    assert (
        salt_counts_df.where(F.col("product") > 1).agg(F.max(SALT_COLUMN)).first()[0]
        == 0
    )


def test_key_with_many_replicated_rows_gets_fewer_salts(orders):
    should_replicate = F.col("id") < 200

    hot_keys = HotKeys(orders, ["product"], rows_per_task=10, to_copy=should_replicate)

    assert hot_keys.copy(orders.where(should_replicate)).count() == 800


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_plain_join(orders, products, how):
    joined_df = salted_lookup_join(
        orders, products, ["product"], ["id"], how, rows_per_task=100
    )

    assert SALT_COLUMN in get_physical_plan(joined_df)
    assert_rows_equal(joined_df, collect_rows(orders.join(products, "product", how)))


def test_hot_keys_beyond_broadcast_limit_are_still_joined(
    orders, products, monkeypatch
):
    monkeypatch.setattr("cupel.operators.skew.MAX_BUSY_KEYS", 5)

    joined_df = salted_lookup_join(
        orders, products, ["product"], ["id"], rows_per_task=2
    )

    assert_rows_equal(joined_df, collect_rows(orders.join(products, "product")))


def test_mismatched_join_key_types_are_rejected(orders, products):
    int_key_df = products.withColumn("product", F.col("product").cast("int"))

    with pytest.raises(TypeError, match="same types"):
        salted_lookup_join(orders, int_key_df, ["product"], ["id"])


@pytest.mark.parametrize(("limit", "salted"), [(1_000_000, False), (100, True)])
def test_lookup_is_broadcast_only_within_size_limit(orders, products, limit, salted):
    joined_df = adaptive_lookup_join(
        orders, products, ["product"], ["id"], max_broadcast_bytes=limit
    )

    assert (SALT_COLUMN in get_physical_plan(joined_df)) == salted
    assert_rows_equal(joined_df, collect_rows(orders.join(products, "product")))


def random_clustered_timestamp(rng):
    """Return a timestamp near one of a few midnights to cover ties and second/day boundaries."""
    days = rng.choice([-30_000, 0, 1, 2, 9])
    return timestamp_at(0) + timedelta(
        days, seconds=rng.randint(-2, 2), microseconds=rng.randint(-1, 2)
    )


@pytest.mark.parametrize(
    ("count", "rows_per_task"), [(30, 1), (500, 120), (500, 10_000)]
)
def test_periods_are_truncated_across_second_and_day_boundaries(
    spark, count, rows_per_task
):
    rng = random.Random(count)
    points = [
        (rng.choice([1, 1, 2, 3, 4, None]), random_clustered_timestamp(rng))
        for _ in range(count)
    ]

    def find_next_start(key, start):
        return min(
            (ts for other_key, ts in points if other_key == key and ts > start),
            default=None,
        )

    after_last_start = max(start for _, start in points) + timedelta(1)
    periods = [
        (*point, rng.choice([None, after_last_start, find_next_start(*point)]))
        for point in points
    ]
    periods_df = create_df(
        spark, "id BIGINT, since TIMESTAMP, until TIMESTAMP", periods
    )

    truncated_df = truncate_overlapping_periods(
        periods_df, ["id"], "since", "until", rows_per_task
    )

    expected = {
        (*point, find_next_start(*point)) for point in points if find_next_start(*point)
    }
    assert_rows_equal(truncated_df, expected - set(periods))


@pytest.mark.parametrize("rows_per_task", [3, 60, 10_000])
def test_as_of_join_matches_brute_force_search(spark, rows_per_task):
    rng = random.Random(rows_per_task)

    def random_key_and_timestamp():
        ts = rng.choice(
            [
                None,
                timestamp_at(0),
                timestamp_at(0),
                *(random_clustered_timestamp(rng) for _ in range(5)),
            ]
        )
        return rng.choice([None, *[1] * 5, *range(2, 10)]), ts

    events = [(event_id, *random_key_and_timestamp()) for event_id in range(400)]
    prices = {
        random_key_and_timestamp(): rng.choice([None, 1, 2, 3]) for _ in range(80)
    }
    versions = [(*version_key, price) for version_key, price in prices.items()]

    joined_df = join_as_of(
        create_df(spark, "id BIGINT, product BIGINT, moment TIMESTAMP", events),
        create_df(spark, "product BIGINT, moment TIMESTAMP, price INT", versions),
        keys=["product"],
        instant="moment",
        spread_by=["id"],
        rows_per_task=rows_per_task,
    )

    def find_version_as_of(product, event_ts):
        timestamps = [
            ts
            for key, ts in prices
            if key == product and None not in (key, ts, event_ts)
        ]
        valid_from = max((ts for ts in timestamps if ts <= event_ts), default=None)
        return valid_from, prices[product, valid_from] if valid_from else None

    expected = [(*event, *find_version_as_of(*event[1:])) for event in events]
    assert_rows_equal(
        joined_df.select("id", "product", "moment", "version.*"), expected
    )


def test_connected_components_of_chain_star_and_pairs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-100, 0), 100)
    star = list(range(1000, 1100))
    pairs = [[2**63 - 1, -(2**63)], [0, 5], [6, 7]]
    edges = [
        *zip(chain, chain[1:]),
        *((node, star[50]) for node in star),
        *pairs,
        (7, 6),
    ]
    edges_df = create_df(spark, "node BIGINT, neighbour BIGINT", edges)

    labels_df = connected_components(edges_df)

    components_df = labels_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node"))
    )
    assert_rows_equal(
        components_df.drop("component"),
        [(sorted(nodes),) for nodes in (chain, star, *pairs)],
    )

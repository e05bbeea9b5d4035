"""Test version history, totals and deduplication across batches, restarts and failures."""

import math
import re

import pytest
from pyspark.errors import StreamingQueryException

from cupel import MergeRule, Warehouse
from cupel.storage.keyed import KeyedTable
from cupel.streaming.history import find_affected_periods, load_history
from cupel.streaming.redelivery import ROW_DIGEST, append_deduplicated, with_row_digest
from cupel.streaming.totals import load_running_counts, merge_with_totals, read_totals
from tests.support import (
    ParquetTestSource,
    assert_rows_equal,
    timestamp_at,
    fail_after_calls,
    create_df,
    get_ancestor_operators,
    get_physical_plan,
    reopen_warehouse,
    table_name,
)

COLUMNS = "id BIGINT, timestamp TIMESTAMP, product STRING, price DOUBLE"
TABLE = table_name("streamed")
TOTALS = table_name("totals")


@pytest.fixture
def inbox(spark, tmp_path):
    return ParquetTestSource(spark, tmp_path / "inbox", COLUMNS)


def test_late_version_splits_existing_validity_period(warehouse, inbox):
    def load_versions(*versions):
        changes_df = inbox.deliver(*((1, ts, name, None) for ts, name in versions))
        table = load_history(
            reopen_warehouse(warehouse), TABLE, changes_df, MergeRule()
        )
        return table.read().drop("id", "price")

    assert_rows_equal(
        load_versions(
            (timestamp_at(10), "b"), (timestamp_at(90), "d"), (None, "undated")
        ),
        [
            (timestamp_at(10), timestamp_at(90), False, "b"),
            (timestamp_at(90), None, True, "d"),
        ],
    )
    expected = [
        (timestamp_at(10), timestamp_at(50), False, "b"),
        (timestamp_at(50), timestamp_at(90), False, None),
        (timestamp_at(90), None, True, "d"),
    ]
    assert_rows_equal(load_versions((timestamp_at(50), None)), expected)
    assert_rows_equal(
        load_versions((timestamp_at(10), "a"), (timestamp_at(90), "d")), expected
    )


def test_rows_are_deduplicated_after_restart_and_failure(warehouse, inbox):
    existing_rows = [
        (1, timestamp_at(1), "a", math.nan),
        (None, None, None, None),
        (2, timestamp_at(500), "", 0.0),
    ]
    append_deduplicated(warehouse, TABLE, inbox.deliver(*existing_rows, *existing_rows))
    inbox.deliver(existing_rows[1])
    new_rows = [
        (1, timestamp_at(1), "A", math.nan),
        (2, timestamp_at(500), None, 0.0),
        (2, timestamp_at(500.000001), "", 0.0),
    ]
    changes_df = inbox.deliver(
        *existing_rows, *new_rows, (2, timestamp_at(500), "", -0.0)
    )

    with fail_after_calls(KeyedTable, "insert_new", calls=2), pytest.raises(
        StreamingQueryException
    ):
        append_deduplicated(reopen_warehouse(warehouse), TABLE, changes_df)

    table = append_deduplicated(reopen_warehouse(warehouse), TABLE, changes_df)
    assert_rows_equal(
        table.read_unreconciled().drop(ROW_DIGEST), existing_rows + new_rows
    )


def test_late_duplicates_are_detected_without_shuffling_stored_rows(
    spark, warehouse, inbox, no_broadcast
):
    stored_rows = [(key, timestamp_at(key), "a", 1.0) for key in range(50)]
    table = append_deduplicated(warehouse, TABLE, inbox.deliver(*stored_rows))
    batch_df = create_df(
        spark,
        COLUMNS,
        [stored_rows[0], stored_rows[-1], (0, timestamp_at(-1), "late", 1.0)],
    )

    new_df = table.new_rows(with_row_digest(batch_df))

    (ancestors,) = get_ancestor_operators(get_physical_plan(new_df), "FileScan")
    assert not any("Exchange" in op for op in ancestors)
    assert_rows_equal(new_df.select("product"), [("late",)])


def test_history_reconciles_only_keys_in_batch(warehouse, inbox, no_broadcast):
    changes_df = inbox.deliver(
        *(
            (key, timestamp_at(minute), "a", 1.0)
            for key in (1, 2)
            for minute in (1, 3, 5)
        )
    )
    history = load_history(warehouse, TABLE, changes_df, MergeRule())
    batch_df = create_df(
        warehouse.spark, "id BIGINT, valid_from TIMESTAMP", [(1, timestamp_at(4))]
    )

    affected_df = find_affected_periods(history.read_unreconciled(), batch_df, ["id"])

    (ancestors,) = get_ancestor_operators(get_physical_plan(affected_df), "__parts_")
    assert "Join" in next(
        op for op in ancestors if re.search("Join|Exchange|Sort|Aggregate", op)
    )
    assert_rows_equal(
        affected_df, [(1, timestamp_at(3), timestamp_at(5)), (1, timestamp_at(5), None)]
    )


def test_running_counts_avoid_double_counting_and_backfill_new_sources(
    warehouse, inbox
):
    def load_counts(**streams):
        return load_running_counts(
            reopen_warehouse(warehouse), TABLE, streams, ["product"]
        ).read()

    load_counts(old=inbox.deliver((1, timestamp_at(5), "a", 0.0), (1, None, "b", 0.0)))
    stream_df = inbox.deliver((None, timestamp_at(1), "a", 0.0))

    with fail_after_calls(KeyedTable, "merge"), pytest.raises(StreamingQueryException):
        load_counts(old=stream_df)

    groups = [("a", 2, 1, timestamp_at(1), timestamp_at(5)), ("b", 1, 1, None, None)]
    expected = [(source, *group) for source in ("old", "new") for group in groups]
    assert_rows_equal(load_counts(old=stream_df, new=stream_df), expected)


def merge_and_read_totals(warehouse, changes_df):
    warehouse = reopen_warehouse(warehouse)
    gold_table = warehouse.keyed_table(TABLE, changes_df.schema, MergeRule())
    merge_with_totals(
        warehouse, gold_table, TOTALS, changes_df, group="product", amount="price"
    )
    return read_totals(warehouse.read(TOTALS), "product")


def test_superseded_order_is_fully_retracted_from_totals(warehouse, inbox):
    inbox.deliver(
        (1, timestamp_at(1), "a", 1e300),
        (2, timestamp_at(1), "a", 0.1),
        (3, timestamp_at(1), "gone", 7.0),
    )
    inbox.deliver((1, timestamp_at(2), "a", math.nan), (3, timestamp_at(2), None, -2.5))

    totals_df = merge_and_read_totals(
        warehouse, inbox.deliver((2, timestamp_at(0), "outdated", 9.0))
    )

    assert_rows_equal(totals_df, [("a", 2, 1, 0.1), (None, 1, 1, -2.5)])


@pytest.mark.parametrize(
    "step", [(KeyedTable, "merge"), (Warehouse, "replace_table")], ids=str
)
def test_totals_do_not_double_count_orders_after_failure(warehouse, inbox, step):
    merge_and_read_totals(warehouse, inbox.deliver((1, timestamp_at(1), "a", 1.0)))
    changes_df = inbox.deliver(
        (1, timestamp_at(2), "b", 2.0), (2, timestamp_at(2), "b", 3.0)
    )

    with fail_after_calls(*step), pytest.raises(StreamingQueryException):
        merge_and_read_totals(warehouse, changes_df)

    assert_rows_equal(merge_and_read_totals(warehouse, changes_df), [("b", 2, 2, 5.0)])

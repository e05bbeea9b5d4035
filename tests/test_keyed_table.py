"""Tests for upserts into keyed tables, which are stored as a snapshot plus patches."""

import random
import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from cupel import MergeRule
from cupel.storage import keyed
from cupel.storage.keyed import KeyedTable
from cupel.storage.warehouse import TableDefinitionChangedError
from cupel.streaming.sinks import merge_stream
from tests.support import (
    ParquetTestSource,
    assert_rows_equal,
    fail_after_calls,
    snapshot_files,
    create_df,
    latest_by_first_column,
    get_ancestor_operators,
    get_physical_plan,
    reopen_warehouse,
    session_settings,
    table_name,
)

COLUMNS = "id BIGINT, seq INT, name STRING"
RULE = MergeRule(sequence_column="seq")
TABLE_NAME = table_name("keyed")
FULL_SNAPSHOT_SCAN = "= 1)], PushedFilters: [IsNotNull(id)]"


@pytest.fixture
def open_table(warehouse):
    """Return a factory that opens the table as a new job run would."""

    def _open_table(rule=RULE, buckets=4, columns=COLUMNS):
        schema = StructType.fromDDL(columns)
        return reopen_warehouse(warehouse).keyed_table(
            TABLE_NAME, schema, rule, buckets=buckets
        )

    return _open_table


@pytest.mark.parametrize(
    ("buckets", "max_patches", "share", "broadcast", "parts"),
    [
        pytest.param(0, 9, 0, "10m", [1, 2, 3, 4, 5], id="patches"),
        pytest.param(3, 2, 100, "-1", [1, 6, 7], id="folded-patches"),
        pytest.param(2, 2, 0, "10m", [4, 5, 6], id="new-snapshot"),
    ],
)
def test_any_batch_sequence_keeps_latest_row_per_key(
    spark, open_table, monkeypatch, buckets, max_patches, share, broadcast, parts
):
    monkeypatch.setattr(keyed, "MAX_PATCHES", max_patches)
    monkeypatch.setattr(keyed, "SNAPSHOT_SHARE", share)
    rng = random.Random(buckets)
    value_pools = [[None, None, *range(30)], [None, *range(5)], [None, "", "a", "b"]]
    batches = [
        [tuple(map(rng.choice, value_pools)) for _ in range(25)] for _ in range(3)
    ]
    input_rows = []

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast}):
        for batch in [*batches, [], batches[0]]:
            table = open_table(buckets=buckets)
            table.merge(create_df(spark, COLUMNS, batch))
            input_rows += batch
            assert_rows_equal(table.read(), latest_by_first_column(input_rows))
            assert_rows_equal(
                spark.table(TABLE_NAME.sql), latest_by_first_column(input_rows)
            )

    assert (table.buckets, table.parts) == (buckets or 8, parts)


def test_new_table_is_empty_and_has_comment(spark, open_table):
    assert open_table().read().count() == spark.table(TABLE_NAME.sql).count() == 0
    assert spark.catalog.getTable(TABLE_NAME.sql).description == "gold table"


def test_small_batch_does_not_rewrite_files_or_shuffle_existing_rows(
    spark, open_table, no_broadcast
):
    table = open_table(buckets=0)
    table.merge(create_df(spark, COLUMNS, [(key, 1, "old") for key in range(50)]))
    files_before = snapshot_files(table.folder)

    table.merge(create_df(spark, COLUMNS, [(7, 2, "new")]))

    assert files_before.items() < snapshot_files(table.folder).items()
    assert "Exchange" not in get_physical_plan(table.read())
    (ancestors,) = get_ancestor_operators(
        get_physical_plan(table.last_effect()), FULL_SNAPSHOT_SCAN
    )
    assert "LeftSemi" in next(op for op in ancestors if re.search("Join|Exchange", op))
    assert "SelectedBucketsCount: 1 out of 8" in get_physical_plan(
        table.read().where("id = 7")
    )


def test_only_patched_keys_are_reconciled_and_filters_are_pushed_down(
    spark, open_table
):
    table = open_table()
    table.merge(
        create_df(
            spark, COLUMNS, [(key, 1, "a") for key in (None, 1, 2)] + [(3, 1, "b")]
        )
    )
    table.merge(create_df(spark, COLUMNS, [(None, 2, "b"), (1, 2, "b"), (3, 2, "a")]))
    filtered_df = table.read().where("name = 'a'")

    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plans = get_physical_plan(filtered_df), get_physical_plan(table.last_effect())

    assert_rows_equal(filtered_df, [(2, 1, "a"), (3, 2, "a")])
    assert re.search(r"= 1\)\], PushedFilters: [^\]]*EqualTo\(name,a\)", plans[0])
    for plan in plans:
        (ancestors,) = get_ancestor_operators(plan, FULL_SNAPSHOT_SCAN)
        assert "LeftSemi" in next(
            op for op in ancestors if re.search("Join|Aggregate", op)
        )


def test_last_effect_returns_old_and_new_rows(spark, open_table):
    table = open_table()
    initial_rows = [
        (1, 5, "kept"),
        (2, 5, "replaced"),
        (3, 5, "untouched"),
        (None, 5, "no key"),
    ]
    table.merge(create_df(spark, COLUMNS, initial_rows))
    assert table.last_effect().where("old IS NULL").count() == 4

    table.merge(
        create_df(spark, COLUMNS, [(1, 4, "late"), (2, 6, "new"), (4, 1, "added")])
    )

    expected = [(1, "kept", "kept"), (2, "replaced", "new"), (4, None, "added")]
    assert_rows_equal(
        table.last_effect().select("id", "old.name", "new.name"), expected
    )


def test_tombstone_persists_until_superseded_by_later_version(spark, open_table):
    rule = MergeRule(sequence_column="seq", delete_when="name = 'gone'")
    steps = [
        ([(1, 1, "a"), (2, 9, None), (3, 5, "gone")], [(1, 1, "a"), (2, 9, None)]),
        ([(1, 5, "gone"), (2, 5, "gone"), (3, 4, "late")], [(2, 9, None)]),
        ([(1, 4, "late"), (3, 6, "back")], [(2, 9, None), (3, 6, "back")]),
    ]

    for batch, expected in steps:
        open_table(rule).merge(create_df(spark, COLUMNS, batch))
        assert_rows_equal(spark.table(TABLE_NAME.sql), expected)


def test_failed_merge_is_invisible_to_readers_and_retried(spark, tmp_path, open_table):
    source = ParquetTestSource(spark, tmp_path / "inbox", COLUMNS)
    merge_stream(source.deliver((1, 1, "old")), open_table())
    changes_df = source.deliver((1, 2, "new"), (2, 1, "added"))

    with fail_after_calls(KeyedTable, "write_part"), pytest.raises(
        StreamingQueryException
    ):
        merge_stream(changes_df, open_table())

    assert_rows_equal(spark.table(TABLE_NAME.sql), [(1, 1, "old")])
    table = open_table()
    assert_rows_equal(table.read(), [(1, 1, "old")])
    assert len(table.unused_folders()) == 1
    merge_stream(changes_df, table)
    assert_rows_equal(table.read(), [(1, 2, "new"), (2, 1, "added")])


def test_replaying_batch_merged_before_checkpoint_commit_is_idempotent(
    spark, tmp_path, open_table
):
    changes_df = ParquetTestSource(spark, tmp_path / "inbox", COLUMNS).deliver(
        (1, 1, "a")
    )

    with fail_after_calls(KeyedTable, "merge"), pytest.raises(StreamingQueryException):
        merge_stream(changes_df, open_table())
    merge_stream(changes_df, open_table())

    assert_rows_equal(open_table().read(), [(1, 1, "a")])


def test_existing_reader_is_isolated_from_next_merge(spark, open_table):
    table = open_table()
    table.merge(create_df(spark, COLUMNS, [(1, 1, "old")]))
    before_df = table.read()

    table.merge(create_df(spark, COLUMNS, [(1, 2, "new")]))

    assert_rows_equal(before_df, [(1, 1, "old")])


def test_concurrent_write_is_detected_and_not_overwritten(
    spark, open_table, monkeypatch
):
    slow_writer = open_table()
    fast_writer = open_table()
    original_write_part = slow_writer.write_part

    def write_with_concurrent_merge(*args):
        original_write_part(*args)
        fast_writer.merge(create_df(spark, COLUMNS, [(2, 1, "fast")]))

    monkeypatch.setattr(slow_writer, "write_part", write_with_concurrent_merge)
    with pytest.raises(RuntimeError, match="at the same time"):
        slow_writer.merge(create_df(spark, COLUMNS, [(1, 1, "slow")]))

    assert_rows_equal(open_table().read(), [(2, 1, "fast")])


def test_rejects_reopening_table_with_different_definition(open_table):
    open_table()

    with pytest.raises(TableDefinitionChangedError, match="merge_rule"):
        open_table(rule=MergeRule(["name"], "seq"))
    with pytest.raises(TableDefinitionChangedError, match="buckets"):
        open_table(buckets=5)
    with pytest.raises(TableDefinitionChangedError, match="columns"):
        open_table(columns="id BIGINT, name STRING, seq INT, more INT")

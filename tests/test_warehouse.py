from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from cupel import MergeRule, TableName, Warehouse
from cupel.cluster.files import FileSystemClient
from cupel.cluster.parallel import run_in_parallel
from cupel.cluster.parquet import TIMESTAMP_TYPE_KEY
from cupel.cluster.scratch import materialize, new_scratch_path, short_lived_scratch
from tests.support import (
    assert_rows_equal,
    local_path,
    reopen_warehouse,
    session_settings,
    table_name,
)

TABLE_NAME = table_name("plain")


def test_replaced_table_returns_only_new_rows_via_warehouse_and_sql(spark, warehouse):
    warehouse.replace_table(TABLE_NAME, spark.range(3))
    assert spark.table(TABLE_NAME.sql).count() == 3

    warehouse.replace_table(TABLE_NAME, warehouse.read(TABLE_NAME).where("id > 1"))
    assert_rows_equal(spark.table(TABLE_NAME.sql), [(2,)])

    warehouse.replace_table(TABLE_NAME, spark.sql("SELECT 'a' AS Other"))
    assert spark.table(TABLE_NAME.sql).columns == ["Other"]
    assert_rows_equal(reopen_warehouse(warehouse).read(TABLE_NAME), [("a",)])


def test_reads_before_and_after_append_keep_separate_snapshots(spark, warehouse):
    table = warehouse.append_table(TABLE_NAME, spark.range(1).schema)
    count_dfs = []
    for batch_id in range(2):
        table.append_batch(spark.range(3), batch_id)
        count_dfs.append(table.read().groupBy().count())

    assert_rows_equal(count_dfs[0].union(count_dfs[1]), [(3,), (6,)])


def test_failed_replace_preserves_existing_rows(spark, warehouse):
    warehouse.replace_table(TABLE_NAME, spark.range(1))

    with pytest.raises(PySparkException):
        warehouse.replace_table(
            TABLE_NAME, spark.range(9).selectExpr("if(id < 8, id, raise_error('x'))")
        )

    assert_rows_equal(reopen_warehouse(warehouse).read(TABLE_NAME), [(0,)])
    assert_rows_equal(spark.table(TABLE_NAME.sql), [(0,)])


def test_run_removes_only_stale_folders_it_created(spark, warehouse):
    warehouse.replace_table(TABLE_NAME, spark.range(1))
    reopened = reopen_warehouse(warehouse)

    for _ in range(3):
        reopened.replace_table(TABLE_NAME, spark.range(1))

    assert [
        local_path(folder).name for folder in reopened.unused_folders(TABLE_NAME)
    ] == ["v1", "v3"]


def test_preexisting_folder_is_never_removed(spark, tmp_path):
    fs = FileSystemClient(spark)

    with pytest.raises(FileExistsError):
        fs.make_own_folder(str(tmp_path))

    assert not fs.remove_if_own(str(tmp_path))
    assert tmp_path.exists()


def test_externally_created_table_can_be_read_but_not_replaced(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    name = TableName("test_catalog", "default", "made_by_hand")
    spark.range(2).write.saveAsTable(name.sql)

    with pytest.raises(ValueError, match="did not create"):
        warehouse.replace_table(name, spark.range(5))

    assert warehouse.read(name).count() == spark.table(name.sql).count() == 2


def test_attach_registers_stored_tables_missing_from_catalog(spark, warehouse):
    df = spark.range(2).selectExpr("id", "id AS timestamp")
    plain, keyed = (
        TableName("lab", "forgotten", table) for table in ("plain", "keyed")
    )
    warehouse.replace_table(plain, df)
    warehouse.keyed_table(keyed, df.schema, MergeRule()).merge(df)
    for name in (plain, keyed):
        warehouse.find(name).unregister()
    assert spark.catalog.listTables("lab__forgotten") == []

    reopen_warehouse(warehouse).attach("lab")

    assert spark.table(plain.sql).count() == spark.table(keyed.sql).count() == 2


def test_root_path_supports_spaces_and_quotes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "the shop's tables"))

    name = warehouse.replace_table(table_name("quoted"), spark.range(2)).name

    assert warehouse.read(name).count() == spark.table(name.sql).count() == 2


def test_table_names_do_not_collide_across_catalogs(spark, warehouse):
    prod, dev = (TableName(catalog, "shared", "orders") for catalog in ("prod", "dev"))

    warehouse.replace_table(prod, spark.range(1))
    warehouse.replace_table(dev, spark.range(2))

    assert [spark.table(name.sql).count() for name in (prod, dev)] == [1, 2]


def test_repointing_table_to_another_root_requires_take_over_names(
    spark, warehouse, tmp_path
):
    name = table_name("contested")
    other_root = str(tmp_path / "other")
    Warehouse(spark, str(tmp_path / "owner")).replace_table(name, spark.range(1))

    with pytest.raises(ValueError, match="owner"):
        Warehouse(spark, other_root).replace_table(name, spark.range(2))
    assert warehouse.replace_table(name, spark.range(3)).read().count() == 3
    warehouse.start_over(name)

    assert spark.table(name.sql).count() == 1
    Warehouse(spark, other_root, take_over_names=True).replace_table(
        name, spark.range(2)
    )
    assert spark.table(name.sql).count() == 2


@pytest.mark.parametrize("table", ["", "a.b", "../a", "a b", "_hidden"])
def test_unsafe_table_names_are_rejected(table):
    with pytest.raises(ValueError, match="letters, digits and underscores"):
        table_name(table)


@pytest.mark.parametrize(("chosen", "stored"), [(None, "INT64"), ("INT96", "INT96")])
def test_parquet_timestamps_default_to_int64_unless_configured(
    spark, warehouse, chosen, stored
):
    def write_and_get_physical_type(table):
        df = warehouse.replace_table(
            table_name(table), spark.sql("SELECT now() AS t")
        ).read()
        return pq.read_metadata(local_path(df.inputFiles()[0])).schema[0].physical_type

    with session_settings(spark, {TIMESTAMP_TYPE_KEY: chosen} if chosen else {}):
        assert (
            run_in_parallel(spark, write_and_get_physical_type, "abc") == [stored] * 3
        )
        assert spark.conf.get(TIMESTAMP_TYPE_KEY, None) == chosen


def test_short_lived_scratch_uses_checkpoint_dir_and_is_removed_on_exit(spark):
    with short_lived_scratch():
        scratch_file = local_path(materialize(spark.range(1)).inputFiles()[0])
        assert scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))

    assert not scratch_file.parent.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context))


def test_run_in_parallel_completes_remaining_tasks_after_failure(spark):
    results = []

    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda divisor: results.append(6 // divisor), [0, 2, 3], at_once=1
        )

    assert results == [3, 2]

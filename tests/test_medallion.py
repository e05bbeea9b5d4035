"""Whole runs on real files. The people and the faulty lines are made up for the tests."""

import os
from dataclasses import replace
from tempfile import TemporaryDirectory

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from cupel import (
    SummarySettings,
    TableSettings,
    Warehouse,
    deliver_samples,
    full_refresh,
    load_simple_tables,
    reload_source,
    run_source,
    run_sources,
    run_summary,
)
from cupel.plans.ingest import ingest
from cupel.plans.reports import rescue_report
from cupel.plans.sample_drops import SAMPLE_SOURCES, set_up_source
from cupel.plans.source_schema import SchemaInferenceError
from cupel.sources.samples import sample_products
from cupel.storage.plain import PlainTable
from cupel.storage.warehouse import TableDefinitionChangedError
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    write_source_file,
    fail_after_calls,
    snapshot_files,
    local_path,
    reopen_warehouse,
    collect_rows,
    sha256,
    read_all_stored_text,
)

HEADER = "id,Person_Name,Personal_Email,timestamp,nonsense_column"
COLUMNS = "id BIGINT, Person_Name STRING, Personal_Email STRING, timestamp TIMESTAMP, nonsense_column INT"
USERS = TableSettings("users")


def make_user_line(key, name, minute):
    return f"{key},{name},{name}@example.org,{timestamp_at(minute).isoformat()},0"


def names(df):
    return dict(collect_rows(df.select("id", "person_name")))


def test_second_sample_batch_supersedes_first_in_gold(spark, warehouse):
    for seed in (1, 2):
        deliver_samples(warehouse, seed=seed)
        summary_df = run_sources(reopen_warehouse(warehouse), SAMPLE_SOURCES)

    row_counts = {"orders": 3000, "products": 1500, "users": 2000}
    gold_template = "test_catalog.test_gold_schema.fake_{}_clean"
    assert_rows_equal(
        summary_df,
        [(n, n, gold_template.format(name)) for name, n in row_counts.items()],
    )
    assert spark.table("test_silver_schema.fake_users_staging").count() == 4000
    expected_df = sample_products(spark, seed=2).drop("timestamp", "nonsense_column")
    products_df = spark.table("test_gold_schema.fake_products_clean")
    assert_rows_equal(
        products_df.select(expected_df.columns), collect_rows(expected_df)
    )


def test_rerun_ingests_only_new_files_regardless_of_modification_time(warehouse):
    write_source_file(
        warehouse,
        USERS,
        "1.csv",
        HEADER,
        make_user_line(1, "ada", 5),
        make_user_line(2, "bo", 5),
    )
    run_source(warehouse, USERS)
    first_load = collect_rows(warehouse.read(USERS.bronze_table))
    late_lines = [
        make_user_line(1, "outdated", 4),
        make_user_line(2, "newer", 6),
        make_user_line(2**40, "cy", 1),
    ]
    os.utime(
        write_source_file(warehouse, USERS, "2.csv", HEADER, *late_lines),
        (86400, 86400),
    )

    gold_df = run_source(reopen_warehouse(warehouse), USERS).read()

    expected = [(1, "ada", "1.csv"), (2, "newer", "2.csv"), (2**40, "cy", "2.csv")]
    assert_rows_equal(gold_df.select("id", "person_name", "file_name"), expected)
    assert_rows_equal(
        warehouse.read(USERS.bronze_table).where("file_name = '1.csv'"), first_load
    )
    assert warehouse.read(USERS.silver_table).count() == 5


def test_rerun_without_new_files_writes_nothing(warehouse):
    write_source_file(warehouse, USERS, "1.csv", HEADER, make_user_line(1, "ada", 1))
    run_source(warehouse, USERS)
    files_before = snapshot_files(warehouse.root)

    run_source(reopen_warehouse(warehouse), USERS)

    assert snapshot_files(warehouse.root) == files_before


def test_each_layer_replays_uncommitted_batch_without_duplicates(warehouse):
    write_source_file(warehouse, USERS, "1.csv", HEADER, make_user_line(1, "ada", 1))
    run_source(warehouse, USERS)
    for commit_file in local_path(warehouse.root).glob("**/commits/*"):
        commit_file.unlink()
    write_source_file(warehouse, USERS, "2.csv", HEADER, make_user_line(2, "bo", 1))

    run_source(reopen_warehouse(warehouse), USERS)

    for table in (USERS.bronze_table, USERS.silver_table, USERS.gold_table):
        assert_rows_equal(warehouse.read(table).select("id"), [(1,), (2,)])


def test_ignores_orphan_files_from_failed_tasks(spark, warehouse):
    write_source_file(warehouse, USERS, "1.csv", HEADER, make_user_line(1, "ada", 1))
    run_source(warehouse, USERS)
    # Streaming tasks write alongside committed files; batch tasks write to a temporary directory.
    for table, subdir in (
        (USERS.bronze_table, "_temporary"),
        (USERS.silver_table, "."),
    ):
        (data_file,) = local_path(warehouse.find(table).data_folder).rglob("*.parquet")
        (data_file.parent / subdir).mkdir(exist_ok=True)
        (data_file.parent / subdir / "part-of-a-lost-task.parquet").write_bytes(
            data_file.read_bytes()
        )

    run_source(reopen_warehouse(warehouse), USERS)

    for table in (USERS.bronze_table, USERS.silver_table):
        assert warehouse.read(table).count() == spark.table(table.sql).count() == 1


def test_backlog_loads_one_file_per_batch_into_bucketed_table(warehouse):
    source = replace(USERS, files_per_batch=1, gold_buckets=3)
    for minute in (2, 1):
        write_source_file(
            warehouse,
            source,
            f"{minute}.csv",
            HEADER,
            make_user_line(1, f"v{minute}", minute),
        )

    gold = run_source(warehouse, source)

    assert (names(gold.read()), gold.revision, gold.buckets) == ({1: "v2"}, 2, 3)


def test_adding_sensitive_column_requires_full_refresh_that_hashes_existing_rows(
    warehouse,
):
    write_source_file(warehouse, USERS, "1.csv", HEADER, make_user_line(1, "ada", 1))
    run_source(warehouse, USERS)
    bronze_files = snapshot_files(warehouse.find(USERS.bronze_table).data_folder)
    updated_source = replace(USERS, sensitive_columns=("personal_email", "person_name"))

    with pytest.raises(TableDefinitionChangedError, match="full refresh"):
        run_source(reopen_warehouse(warehouse), updated_source)
    stale_dirs = full_refresh(reopen_warehouse(warehouse), updated_source).leftovers

    for table in (USERS.silver_table, USERS.gold_table):
        hashed_df = warehouse.spark.table(table.sql).select(
            "person_name", "personal_email"
        )
        assert_rows_equal(hashed_df, [(sha256("ada"), sha256("ada@example.org"))])
        assert any(path.endswith(f"{table.table}/v1") for path in stale_dirs)
    assert (
        snapshot_files(warehouse.find(USERS.bronze_table).data_folder) == bronze_files
    )


def test_full_refresh_in_same_run_removes_plaintext_from_silver_and_gold_files(
    warehouse,
):
    write_source_file(warehouse, USERS, "1.csv", HEADER, make_user_line(1, "zoe", 1))
    run_source(warehouse, USERS)
    assert "zoe" in read_all_stored_text(warehouse, USERS.gold_table)
    updated_source = replace(USERS, sensitive_columns=("personal_email", "person_name"))

    assert full_refresh(warehouse, updated_source).leftovers == []

    assert "zoe" not in read_all_stored_text(
        warehouse, USERS.silver_table, USERS.gold_table
    )


@pytest.mark.parametrize("rebuild", [full_refresh, reload_source])
def test_rebuild_with_invalid_settings_leaves_tables_unchanged(warehouse, rebuild):
    write_source_file(warehouse, USERS, "1.csv", HEADER, make_user_line(1, "ada", 1))
    run_source(warehouse, USERS)

    with pytest.raises(ValueError, match="login"):
        rebuild(warehouse, replace(USERS, keys=("login",)))

    assert names(warehouse.read(USERS.gold_table)) == {1: "ada"}


def test_schema_change_requires_reload_that_creates_no_duplicates(warehouse):
    write_source_file(warehouse, USERS, "1.csv", HEADER, make_user_line(1, "ada", 1))
    run_source(warehouse, USERS)
    write_source_file(warehouse, USERS, "2.csv", HEADER, make_user_line("b-2", "bo", 1))
    string_id_source = replace(USERS, columns=COLUMNS.replace("id BIGINT", "id STRING"))

    with pytest.raises(TableDefinitionChangedError, match="reload"):
        run_source(reopen_warehouse(warehouse), string_id_source)
    gold = reload_source(reopen_warehouse(warehouse), string_id_source).gold

    assert names(gold.read()) == {"1": "ada", "b-2": "bo"}
    assert warehouse.read(USERS.silver_table).count() == 2


def test_table_names_can_be_reused_after_warehouse_is_deleted(
    spark, warehouse, tmp_path
):
    source = replace(
        USERS, bronze_schema="gone_a", silver_schema="gone_b", gold_schema="gone_c"
    )
    with TemporaryDirectory(dir=tmp_path) as root:
        write_source_file(
            Warehouse(spark, root), source, "1.csv", HEADER, make_user_line(1, "ada", 1)
        )
        run_sources(Warehouse(spark, root), [source])
    write_source_file(warehouse, source, "1.csv", HEADER, make_user_line(2, "bo", 1))

    run_sources(warehouse, [source])

    assert names(spark.table(source.gold_table.sql)) == {2: "bo"}


def test_invalid_timestamp_does_not_cause_string_comparison_in_gold(warehouse):
    later_ts = "2025-01-01T09:00:00-05:00"
    earlier_ts = "2025-01-01T12:00:00Z"
    lines = [f"1,later,,{later_ts},0", f"1,earlier,,{earlier_ts},0", "1,junk,,n/a,0"]
    write_source_file(warehouse, USERS, "1.csv", HEADER, *lines)

    assert names(run_source(warehouse, USERS).read()) == {1: "later"}


def test_bronze_columns_are_strings_without_type_inference(warehouse):
    source = replace(USERS, infer_types=False)
    write_source_file(warehouse, source, "1.csv", HEADER, make_user_line(1, "ada", 1))

    bronze_df = ingest(warehouse, source).read().select(HEADER.split(","))

    assert {dtype for _, dtype in bronze_df.dtypes} == {"string"}


def test_source_without_files_requires_declared_columns(warehouse):
    declared_source = replace(USERS, columns=COLUMNS)
    with pytest.raises(AnalysisException, match="landing/users"):
        run_source(warehouse, declared_source)

    set_up_source(warehouse, USERS)

    with pytest.raises(FileNotFoundError, match="declare the columns"):
        run_source(warehouse, USERS)
    assert_rows_equal(
        run_sources(warehouse, [declared_source]).drop("table_name"), [(0, 0)]
    )


@pytest.mark.parametrize("remedy", ["corrected", "taken away"])
def test_header_mismatch_blocks_ingestion_until_file_is_fixed_or_removed(
    warehouse, remedy
):
    source = replace(USERS, columns=COLUMNS)
    write_source_file(warehouse, source, "1.csv", HEADER, make_user_line(1, "ada", 1))
    invalid_file = write_source_file(
        warehouse,
        source,
        "2.csv",
        HEADER.replace("id", "key"),
        make_user_line(2, "bo", 1),
    )
    with pytest.raises(StreamingQueryException, match="2.csv"):
        ingest(warehouse, source)
    assert warehouse.read(source.bronze_table).isEmpty()

    invalid_file.unlink()
    if remedy == "corrected":
        write_source_file(
            warehouse, source, "2.csv", HEADER, make_user_line(2, "bo", 1)
        )

    bronze_df = ingest(reopen_warehouse(warehouse), source).read()
    assert bronze_df.count() == {"corrected": 2, "taken away": 1}[remedy]


def test_invalid_lines_are_quarantined_exactly_once_after_failure(warehouse):
    source = replace(USERS, ingest_mode="quarantine", columns=COLUMNS)
    lines = [
        "",
        HEADER,
        make_user_line(1, "ada", 1),
        "2,short",
        make_user_line("x", "bo", 1),
    ]
    write_source_file(warehouse, source, "1.csv", *lines)
    write_source_file(warehouse, source, "2.csv", make_user_line(3, "headless", 1))

    # Bronze is written first, so the failure occurs between the bronze and quarantine appends.
    with fail_after_calls(PlainTable, "append_batch"), pytest.raises(
        StreamingQueryException
    ):
        run_source(warehouse, source)
    gold = run_source(reopen_warehouse(warehouse), source)

    assert names(gold.read()) == {1: "ada"}
    assert warehouse.read(source.bronze_table).count() == 1
    assert_rows_equal(
        warehouse.spark.table(source.quarantine_table.sql).select(
            "file_name", "line_no", "status"
        ),
        [
            ("1.csv", 4, "bad_field_count"),
            ("1.csv", 5, "bad_value"),
            ("2.csv", 1, "bad_header"),
        ],
    )


def test_new_column_layout_loads_into_existing_tables(warehouse):
    source = replace(USERS, ingest_mode="any_layout", columns=COLUMNS)
    write_source_file(warehouse, source, "1.csv", HEADER, make_user_line(1, "ada", 1))
    run_source(warehouse, source)
    write_source_file(
        warehouse, source, "2.csv", "Backup,PERSON_NAME,id", "secret@example.org,bo,2"
    )

    gold_df = run_source(reopen_warehouse(warehouse), source).read()

    assert names(gold_df) == {1: "ada", 2: "bo"}
    assert "backup=secret@example.org" in read_all_stored_text(
        warehouse, source.bronze_table
    )
    assert "secret" not in read_all_stored_text(
        warehouse, source.silver_table, source.gold_table
    )


def read_rescued_values(warehouse, source):
    return rescue_report(warehouse, source).select(
        "id", "column_name", "raw_text", "file_name"
    )


def test_truncated_json_line_is_retained_only_in_bronze(warehouse):
    source = replace(USERS, file_format="json")
    truncated_line = '{"id":2,"personal_email":"secret@example.org","timest'
    valid_line = (
        '{"id":1,"personal_email":"ada@example.org","timestamp":"2025-01-01T00:00:00Z"}'
    )
    write_source_file(warehouse, source, "1.json", valid_line, truncated_line)

    gold_df = run_source(warehouse, source).read()

    assert_rows_equal(
        gold_df.drop("load_timestamp"),
        [(1, sha256("ada@example.org"), timestamp_at(0), "1.json")],
    )
    assert_rows_equal(
        read_rescued_values(warehouse, source), [(None, None, truncated_line, "1.json")]
    )
    assert "@" not in read_all_stored_text(
        warehouse, source.silver_table, source.gold_table
    )


def test_inferred_schema_mismatches_are_rescued_once_without_corrupting_gold(warehouse):
    source = TableSettings("prices")
    header = "id,Price,timestamp"
    earlier_ts = timestamp_at(1).isoformat()
    later_ts = timestamp_at(2).isoformat()
    write_source_file(warehouse, source, "1.csv", header, f"1,10,{earlier_ts}")
    run_source(warehouse, source)
    lines = [
        f"1,19.99,{later_ts}",
        f"A7,5,{later_ts}",
        f"B8,6,{later_ts}",
        "2,7,n/a",
        f"3,8,{later_ts},more",
    ]
    write_source_file(warehouse, source, "2.csv", header, *lines)

    with fail_after_calls(PlainTable, "append_batch"), pytest.raises(
        StreamingQueryException
    ):
        run_source(reopen_warehouse(warehouse), source)
    gold_df = run_source(reopen_warehouse(warehouse), source).read()

    assert_rows_equal(
        gold_df.select("id", "price", "timestamp"),
        [(1, 10, timestamp_at(1)), (2, 7, None)],
    )
    expected_rescued = [(1, "price", "19.99"), (None, "id", "A7"), (None, "id", "B8")]
    expected_rescued += [(2, "timestamp", "n/a"), (None, None, lines[-1])]
    assert_rows_equal(
        read_rescued_values(warehouse, source),
        [(*row, "2.csv") for row in expected_rescued],
    )


def test_schema_is_not_inferred_from_header_only_file(warehouse):
    source = TableSettings("steps", sequence_column="step")
    write_source_file(warehouse, source, "1.csv", "id,step")
    with pytest.raises(SchemaInferenceError):
        run_source(warehouse, source)
    write_source_file(warehouse, source, "2.csv", "id,step", "1,9", "1,10")

    assert_rows_equal(
        run_source(reopen_warehouse(warehouse), source).read().select("id", "step"),
        [(1, 10)],
    )


def test_rejects_string_sequence_column_before_merging(warehouse):
    source = TableSettings("changes", sequence_column="changed_at")
    lines = [
        "1,later,2025-01-01T09:00:00-05:00",
        "1,earlier,2025-01-01T12:00:00Z",
        "1,junk,n/a",
    ]
    write_source_file(warehouse, source, "1.csv", "id,person_name,changed_at", *lines)

    with pytest.raises(ValueError, match="instant_columns"):
        run_source(warehouse, source)

    assert (
        warehouse.find(source.silver_table) is warehouse.find(source.gold_table) is None
    )
    gold_by_timestamp = run_source(
        warehouse, replace(source, instant_columns=("changed_at",))
    )
    assert names(gold_by_timestamp.read()) == {1: "later"}
    gold_by_string = full_refresh(warehouse, replace(source, text_sequence=True)).gold
    assert names(gold_by_string.read()) == {1: "junk"}


def test_new_columns_propagate_to_all_layers_without_reload(spark, warehouse):
    source = replace(USERS, ingest_mode="new_columns")
    ts = timestamp_at(1).isoformat()
    write_source_file(warehouse, source, "1.csv", "id,timestamp", f"1,{ts}")
    run_source(warehouse, source)
    first_load = collect_rows(warehouse.read(source.gold_table))
    write_source_file(
        warehouse, source, "2.csv", "Personal_Email,ID,timestamp", f'"b@\no",2,{ts}'
    )
    write_source_file(
        warehouse, source, "3.csv", "timestamp,id", f"{ts},3", f"{ts},4,surplus"
    )
    write_source_file(warehouse, source, "4.csv", "5,headless@example.org")

    with fail_after_calls(Warehouse, "replace_table"), pytest.raises(
        StreamingQueryException
    ):
        run_source(reopen_warehouse(warehouse), source)
    gold_df = run_source(reopen_warehouse(warehouse), source).read()

    for table in (source.silver_table, source.gold_table):
        emails_df = spark.table(table.sql).select("id", "personal_email")
        assert_rows_equal(emails_df, [(1, None), (2, sha256("b@\no")), (3, None)])
    assert_rows_equal(gold_df.where("id = 1").drop("personal_email"), first_load)
    assert_rows_equal(
        read_rescued_values(warehouse, source).select("file_name"),
        [("3.csv",), ("4.csv",)],
    )


def test_interrupted_erasure_resumes_and_applies_to_later_files(warehouse):
    erasure_source = replace(USERS, erased_mailboxes=("zoe@example.org",))
    lines = [
        make_user_line(1, "zoe", 1),
        make_user_line(1, "zoe2", 2),
        make_user_line(2, "bo", 1),
        make_user_line("", "zoe", 9),
    ]
    write_source_file(
        warehouse, USERS, "1.csv", HEADER, *lines, make_user_line("", "guest", 1)
    )
    run_source(warehouse, USERS)
    with fail_after_calls(Warehouse, "rewrite_table"), pytest.raises(
        OSError, match="made up"
    ):
        run_source(warehouse, erasure_source)
    run_source(warehouse, erasure_source)
    lines = [
        make_user_line(1, "zoe3", 3),
        make_user_line(2, "zoe", 3),
        make_user_line(2, "bo2", 2),
    ]
    write_source_file(warehouse, USERS, "2.csv", HEADER, *lines)

    gold_df = run_source(reopen_warehouse(warehouse), USERS).read()

    assert names(gold_df) == {2: "bo2", None: "guest"}
    assert [
        warehouse.read(t).count() for t in (USERS.bronze_table, USERS.silver_table)
    ] == [3, 3]
    assert "zoe" not in read_all_stored_text(
        warehouse, *USERS.row_tables, USERS.barred_table
    )


def test_batch_load_recomputes_table_and_summary_supports_any_layer(spark, warehouse):
    for key in (1, ""):
        write_source_file(
            warehouse, USERS, f"drop{key}.csv", HEADER, make_user_line(key, "ada", 1)
        )
        (table,) = load_simple_tables(reopen_warehouse(warehouse), [USERS])

    settings = SummarySettings(
        ("users",), schema=USERS.bronze_schema, ending="_simple_table", target="counts"
    )
    run_summary(warehouse, settings)

    assert table.read().dtypes == [(name, "string") for name in HEADER.split(",")]
    assert_rows_equal(
        spark.table("test_bronze_schema.counts"), [(2, 1, str(USERS.simple_table))]
    )

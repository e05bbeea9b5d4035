"""Reports on a source that has had two loads. Its faulty files are made up for the tests."""

import pytest

from cupel import TableSettings, Warehouse, run_source
from cupel.plans.reports import REPORTS
from tests.support import assert_rows_equal, timestamp_at, write_source_file

ORDERS = TableSettings("orders")
HEADER = "ID,state,Timestamp"


def make_order_line(key, state, minute):
    return f"{key},{state},{timestamp_at(minute).isoformat()}"


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("reports")))
    first_batch = [
        HEADER,
        make_order_line(1, "paid", 5),
        make_order_line(2, "new", 1),
        ",lost,n/a",
    ]
    second_batch = [
        HEADER,
        make_order_line(1, "new", 3),
        make_order_line(2, "paid", 1),
        make_order_line(3, "new", 2),
    ]
    for file_name, lines in (("1.csv", first_batch), ("2.csv", second_batch)):
        write_source_file(warehouse, ORDERS, file_name, *lines)
        run_source(warehouse, ORDERS)
    write_source_file(warehouse, ORDERS, "3.csv", *first_batch)
    write_source_file(warehouse, ORDERS, "4.csv", "state,id,timestamp")
    return lambda report_name: REPORTS[report_name](warehouse, ORDERS).drop(
        "load_timestamp"
    )


def test_layers_are_consistent_despite_invalid_timestamp(report):
    expected = [(layer, 6, 1, 3, 1, timestamp_at(5)) for layer in ("bronze", "silver")]

    assert_rows_equal(
        report("layers"), [*expected, ("gold", 4, 1, 3, 1, timestamp_at(5))]
    )
    assert_rows_equal(report("rescued"), [(None, "timestamp", "n/a", False, "1.csv")])


def test_counts_inserted_updated_and_ignored_keys_per_load(report):
    assert_rows_equal(report("merges"), [(3, 3, 0, 0, 3), (3, 1, 1, 1, 4)])


def test_late_rows_and_ties_are_listed(report):
    assert_rows_equal(
        report("late-rows"), [(1, timestamp_at(3), timestamp_at(5), 120_000_000)]
    )
    assert_rows_equal(report("ties"), [(2, timestamp_at(1), 2, 2, True)])


def test_hot_keys_with_equal_counts_are_ranked_by_key(report):
    assert_rows_equal(
        report("busy-keys").select("place", "id"), [(1, 1), (2, 2), (3, None), (4, 3)]
    )


def test_files_can_be_audited_before_ingestion(report):
    assert_rows_equal(
        report("headers").where("verdict != 'ok'"), [("4.csv", 0, 0, "reordered")]
    )
    assert_rows_equal(report("resent-files"), [("3.csv", 4, "1.csv", True)])

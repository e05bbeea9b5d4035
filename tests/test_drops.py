"""Writing and reading folders of files. The odd and broken values are made up for the tests."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from cupel.operators.lineage import with_file_metadata, with_load_time
from cupel.sources.drops import DropFormat, append_drop, read_drops
from tests.awkward_tables import TEXTS
from tests.support import assert_rows_equal, timestamp_at, snapshot_files, create_df

COLUMNS = "text STRING, id BIGINT, seen TIMESTAMP"


@pytest.mark.parametrize(
    "drop_format",
    [
        DropFormat("csv"),
        DropFormat("csv", header=False, options={"lineSep": "\n"}),
        DropFormat("csv", options={"sep": ";"}),
        DropFormat("json"),
        DropFormat("parquet"),
        DropFormat("orc"),
    ],
    ids=["csv", "headerless", "semicolon", "json", "parquet", "orc"],
)
def test_values_round_trip_through_each_format(spark, tmp_path, drop_format):
    rows = [(text, 2**40, timestamp_at(0).replace(microsecond=1)) for text in TEXTS]

    append_drop(
        create_df(spark, COLUMNS, rows), str(tmp_path), drop_format, rows_per_file=1
    )

    if drop_format.name == "csv":
        rows = [(text or None, *rest) for text, *rest in rows]
    assert_rows_equal(
        read_drops(spark, str(tmp_path), drop_format, StructType.fromDDL(COLUMNS)), rows
    )


def test_append_adds_files_with_headers_and_preserves_existing_files(spark, tmp_path):
    append_drop(spark.range(3), str(tmp_path))
    initial_files = snapshot_files(str(tmp_path))

    append_drop(spark.range(3), str(tmp_path))

    assert initial_files.items() < snapshot_files(str(tmp_path)).items()
    assert all(file.read_text().startswith("id\n") for file in tmp_path.glob("*.csv"))
    assert_rows_equal(read_drops(spark, str(tmp_path)), [(text,) for text in "001122"])


def test_reordered_header_fails_instead_of_swapping_columns(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")

    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_drops(
            spark, str(tmp_path), schema=StructType.fromDDL("a INT, b INT")
        ).collect()


@pytest.mark.parametrize("header", [True, False])
def test_crlf_terminates_records_and_becomes_lf_in_quoted_values(
    spark, tmp_path, header
):
    (tmp_path / "drop.csv").write_bytes(b"a,b\r\n" * header + b'x,1\r\n"y\r\nz",2\r\n')

    schema = StructType.fromDDL("a STRING, b INT")
    df = read_drops(spark, str(tmp_path), DropFormat(header=header), schema)

    assert_rows_equal(df, [("x", 1), ("y\nz", 2)])


def test_adds_selected_file_metadata_columns(spark, tmp_path):
    (tmp_path / "week 1+2 100%.csv").write_text("id\n1\n")

    df = (
        read_drops(spark, str(tmp_path))
        .transform(with_file_metadata)
        .transform(with_file_metadata, "file_size", "bytes")
        .transform(with_load_time, "loaded")
    )

    assert df.columns == ["id", "file_name", "bytes", "loaded"]
    assert_rows_equal(df.drop("loaded"), [("1", "week 1+2 100%.csv", 5)])

"""Raw files as line tables. The faulty files are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from cupel.sources.csv_lines import scan_as_text
from cupel.sources.file_audit import file_copies
from cupel.sources.lines import renumber_lines, restore_files
from cupel.streaming.raw_files import archive_files
from tests.support import (
    assert_rows_equal,
    create_lines_df,
    collect_rows,
    session_settings,
    table_name,
)

FILES = {
    "big one.csv": [
        f"line {line_no}" if line_no % 7 else "" for line_no in range(3000)
    ],
    "d\u00e9p\u00f4t=1%.csv": ["", " padded ", "\U0001f600"],
}


def test_restore_and_archive_round_trip_across_many_splits(spark, warehouse, tmp_path):
    lines_df = create_lines_df(spark, FILES)
    output_dir = tmp_path / "files"

    restore_files(lines_df.repartition(5), str(output_dir), lines_per_block=100)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        archive = archive_files(warehouse, table_name("lines"), str(output_dir))

    restored = {
        file.name: file.read_text(encoding="utf-8") for file in output_dir.glob("[!.]*")
    }
    assert restored == {
        name: "\n".join(content) + "\n" for name, content in FILES.items()
    }
    assert_rows_equal(archive.read(), collect_rows(lines_df))


@pytest.mark.parametrize("name", ["../outside.csv", "_hidden.csv"])
def test_restore_rejects_file_names_that_cannot_be_read_back(spark, tmp_path, name):
    with pytest.raises(ValueError, match="could not read back"):
        restore_files(create_lines_df(spark, {name: ["a"]}), str(tmp_path / "files"))

    assert list(tmp_path.rglob("*")) == []


def test_renumbering_removes_gaps_across_blocks(spark):
    lines_df = create_lines_df(spark, FILES)
    gapped_df = lines_df.withColumn("line_no", F.col("line_no") * 3 - 100)

    assert_rows_equal(
        renumber_lines(gapped_df, lines_per_block=64), collect_rows(lines_df)
    )


def test_duplicate_files_match_on_content_and_order_ignoring_line_numbers(
    spark, no_broadcast
):
    files = {"a": "xxy", "b": "xxy", "gaps": "xxy", "shuffled": "xyx", "shorter": "xx"}
    multiplier = F.when(F.col("file_name") == "gaps", 10).otherwise(1)
    lines_df = create_lines_df(spark, files).withColumn(
        "line_no", F.col("line_no") * multiplier
    )

    duplicates_df = file_copies(lines_df).where("is_copy")

    assert_rows_equal(
        duplicates_df.select("file_name", "original_file"), [("b", "a"), ("gaps", "a")]
    )


def test_files_with_mismatched_headers_are_reported_and_skipped(spark, no_broadcast):
    files = {
        "good": [" ", "A,B", "1", '"",2,3'],
        "swapped": ["b,a", "1,2"],
        "blank": [""],
    }

    scan = scan_as_text(create_lines_df(spark, files), ["a", "b"])

    assert_rows_equal(scan.rows, [("1", None), (None, "2")])
    assert_rows_equal(scan.refused_files, [("swapped", ["b", "a"]), ("blank", [])])

"""Audit reports built from a line table, with one row per delivered file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.cluster.scratch import materialize
from cupel.operators.lookup import salted_lookup_join
from cupel.sources.csv_lines import extract_file_headers, header_literal
from cupel.sources.lines import HEADER, OK, renumber_lines

# A file's fingerprint has one 64-bit hash for each of these seeds.
_FINGERPRINT_SEEDS = (1, 2, 3)


def header_verdicts(lines: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """Validate each CSV file's header against ``expected_columns``.

    Returns ``missing_names``, ``unknown_names`` and a ``verdict``, which is the first match among
    ok, no_header, duplicate, missing, extra and reordered.
    """
    header = F.col("header")
    expected_header = header_literal(expected_columns)
    missing_count = F.size(F.array_except(expected_header, header))
    unknown_count = F.size(
        F.filter(header, lambda name: ~F.array_contains(expected_header, name))
    )
    verdict = (
        F.when(header == expected_header, "ok")
        .when(missing_count == len(expected_columns), "no_header")
        .when(F.size(F.array_distinct(header)) < F.size(header), "duplicate")
        .when(missing_count > 0, "missing")
        .when(unknown_count > 0, "extra")
        .otherwise("reordered")
    )
    return extract_file_headers(lines).select(
        "file_name",
        missing_count.alias("missing_names"),
        unknown_count.alias("unknown_names"),
        verdict.alias("verdict"),
    )


def build_ingest_audit(
    validated_df: DataFrame, timestamp_column: str = "timestamp"
) -> DataFrame:
    """Summarize the output of ``check_csv_lines`` per file.

    Returns the delivered, loaded and rejected line counts and the time range of the loaded records.
    """
    loaded_count = F.count_if(F.col("status") == OK)
    rejected_count = F.count("raw_line")
    return validated_df.groupBy("file_name").agg(
        F.bool_or(F.col("status") == HEADER).alias("header_ok"),
        (loaded_count + rejected_count).alias("data_lines"),
        loaded_count.alias("loaded_rows"),
        rejected_count.alias("rejected_rows"),
        F.min(F.col("record")[timestamp_column]).alias("first_timestamp"),
        F.max(F.col("record")[timestamp_column]).alias("last_timestamp"),
    )


def file_copies(lines: DataFrame) -> DataFrame:
    """Find files with the same lines in the same order.

    Returns ``line_count``, ``original_file`` (the name that sorts first among identical files) and
    ``is_copy``. Files are compared by a 192-bit fingerprint, computed in one scan without shuffling
    the lines. Only files with gaps in their line numbers are renumbered and scanned again.
    """
    files_df = materialize(_compute_file_fingerprints(lines))
    files_with_gaps_df = files_df.where("has_gaps").select("file_name")
    if not files_with_gaps_df.isEmpty():
        renumbered_df = renumber_lines(
            salted_lookup_join(lines, files_with_gaps_df, ["file_name"], ["line_no"])
        )
        files_df = materialize(
            files_df.where("NOT has_gaps").union(
                _compute_file_fingerprints(renumbered_df)
            )
        )

    join_keys = ["line_count", "fingerprint"]
    originals_df = files_df.groupBy(join_keys).agg(
        F.min("file_name").alias("original_file")
    )
    is_copy = F.col("original_file") != F.col("file_name")
    return salted_lookup_join(
        files_df, originals_df, join_keys, spread_by=["file_name"]
    ).select("file_name", "line_count", "original_file", is_copy.alias("is_copy"))


def _compute_file_fingerprints(lines: DataFrame) -> DataFrame:
    """Fingerprint each file. Line hashes include the line number, so they can be XORed in any order."""
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "line_no", "line"))
        for seed in _FINGERPRINT_SEEDS
    ]
    return lines.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.concat_ws(":", *hashes).alias("fingerprint"),
        ((F.min("line_no") != 1) | (F.max("line_no") != F.count("*"))).alias(
            "has_gaps"
        ),
    )

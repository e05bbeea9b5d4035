"""Helpers shared by the tests."""

import hashlib
import io
import itertools
import math
import re
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel import TableName, Warehouse
from cupel.sources.lines import LINE_COLUMNS

BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=UTC)


def timestamp_at(minutes):
    return BASE_TIMESTAMP + timedelta(minutes=minutes)


def table_name(table):
    return TableName("lab", "bench", table)


def reopen_warehouse(warehouse):
    """Return a new Warehouse on the same storage to simulate a job restart."""
    return Warehouse(warehouse.spark, warehouse.root)


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def fail_after_calls(target, method_name, calls=1):
    """Return a patch that makes the method raise OSError after call number ``calls`` completes."""
    original = getattr(target, method_name)
    counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(counter) == calls:
            raise OSError("a failure made up for the test")
        return result

    return mock.patch.object(target, method_name, wrapper)


def write_source_file(warehouse, source, file_name, *lines):
    """Write a text file to the source directory to simulate an upstream delivery."""
    path = local_path(warehouse.path(source.source_folder)) / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return path


def local_path(uri):
    return Path(uri.removeprefix("file:"))


def snapshot_files(uri):
    """Map each file under a directory to its contents, to verify a step leaves them unchanged."""
    return {
        path: path.read_bytes() for path in local_path(uri).rglob("*") if path.is_file()
    }


def read_all_stored_text(warehouse, *table_names):
    """Return all values in the tables' Parquet files, including stale files, as one string."""
    table_dirs = (
        local_path(warehouse.path(str(name).replace(".", "/"))) for name in table_names
    )
    files = (file for table_dir in table_dirs for file in table_dir.rglob("*.parquet"))
    return str([pq.ParquetFile(file).read().to_pylist() for file in files])


def create_df(spark, ddl, rows):
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_lines_df(spark, lines_by_file):
    """Create a DataFrame with one row per line from a mapping of file names to lines."""
    rows = [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return create_df(spark, LINE_COLUMNS, rows)


class ParquetTestSource:
    """A Parquet streaming source that tests append to one file at a time."""

    def __init__(self, spark, folder, ddl):
        self._spark = spark
        self._folder = str(folder)
        self._ddl = ddl

    def deliver(self, *rows):
        """Append the rows as one file and return a stream that reads one file per micro-batch."""
        create_df(self._spark, self._ddl, rows).coalesce(1).write.mode(
            "append"
        ).parquet(self._folder)
        reader = self._spark.readStream.schema(self._ddl).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(self._folder)


def collect_rows(table):
    """Collect a Spark DataFrame or Arrow table as a list of tuples."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_rows_equal(actual, expected, digits=None):
    """Assert rows match in any order. NaN equals NaN; ``digits`` limits the precision of doubles."""

    def normalize(value):
        if isinstance(value, float) and (digits or math.isnan(value)):
            return f"{value + 0.0:.{digits or 1}g}"
        return repr(value) if isinstance(value, (list, dict)) else value

    actual_counts, expected_counts = (
        Counter(tuple(map(normalize, row)) for row in rows)
        for rows in (collect_rows(actual), expected)
    )
    assert (
        list(actual_counts - expected_counts)[:5],
        list(expected_counts - actual_counts)[:5],
    ) == ([], [])


def run_duckdb_sql(data_dir, sql):
    """Run SQL in DuckDB against the Parquet files in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual_df, data_dir, sql):
    expected = run_duckdb_sql(data_dir, sql)
    actual = actual_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    # Floating-point sums depend on summation order, so compare revenue at reduced precision.
    assert_rows_equal(
        actual,
        collect_rows(expected),
        digits=12 if "revenue" in actual_df.columns else None,
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def latest_by_first_column(rows):
    """Return the greatest row for each value of the first column, with nulls sorting lowest."""
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return list({row[0]: row for row in sorted_rows}.values())


def parse_timestamp_or_none(text):
    """Parse an ISO-8601 timestamp with a UTC offset without Spark, returning None if invalid."""
    pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)"
    )
    try:
        return (
            datetime.fromisoformat(text)
            if re.fullmatch(pattern, text, re.ASCII)
            else None
        )
    except ValueError:
        return None


def get_physical_plan(df):
    """Return the physical plan before AQE changes it, as it would be for a large input."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_ancestor_operators(plan, leaf):
    """Yield the ancestor operators of each plan line containing ``leaf``, nearest first."""
    ancestors = []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = [(level, text) for level, text in ancestors if level < depth]
        if leaf in line:
            yield [text for _, text in reversed(ancestors)]
        ancestors.append((depth, line[depth:]))

"""Table-level row counts, and helpers to union them into a single report."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.names import column


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column position, using the column names of the first."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there are no tables to stack")
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).union(union_all(dfs[middle:]))


def union_with_label(
    dfs: Mapping[str, DataFrame], label: str, last: bool = False
) -> DataFrame:
    """Like ``union_all``, but add each input's name as a ``label`` column, first unless ``last``."""

    def add_label(name: str) -> DataFrame:
        label_col = F.lit(name).alias(label)
        return dfs[name].select(["*", label_col] if last else [label_col, "*"])

    return union_all(map(add_label, dfs))


def count_rows_and_ids(df: DataFrame, id_column: str = "id") -> DataFrame:
    """Return one row with ``table_rows`` and ``unique_ids``. Only the id column is read.

    ``unique_ids`` counts non-null ids. This equals the distinct count in a table keyed by id, but
    not in one with duplicate ids.
    """
    return df.agg(
        F.count("*").alias("table_rows"), F.count(column(id_column)).alias("unique_ids")
    )


def control_totals(
    df: DataFrame, id_column: str = "id", ts_column: str = "timestamp"
) -> DataFrame:
    """Return one row of control totals for reconciling a layer with the next."""
    return df.agg(
        F.count("*").alias("table_rows"),
        F.count_if(column(id_column).isNull()).alias("null_id_rows"),
        F.count_distinct(column(id_column)).alias("distinct_ids"),
        F.count_if(column(ts_column).isNull()).alias("null_timestamp_rows"),
        F.max(column(ts_column)).alias("latest_timestamp"),
    )

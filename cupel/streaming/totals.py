"""Aggregates maintained incrementally from change streams."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.cluster.parallel import run_in_parallel
from cupel.functions.names import column, columns
from cupel.operators.latest import MergeRule
from cupel.operators.summary import union_all
from cupel.storage.catalog import TableName
from cupel.storage.keyed import KeyedTable
from cupel.storage.warehouse import Warehouse
from cupel.streaming.sinks import for_each_batch, merge_stream

# Amounts are summed per magnitude band (a factor of 10**8), as decimals with full double precision.
_DIGITS_PER_BAND = 8
_MIN_EXPONENT = -304
_EXACT_DECIMAL_TYPE = "decimal(38, 17)"


def load_running_counts(
    warehouse: Warehouse,
    table_name: TableName,
    streams: Mapping[str, DataFrame],
    group_columns: Sequence[str],
    id_column: str = "id",
    timestamp_column: str = "timestamp",
) -> KeyedTable:
    """Keep ``table_rows``, ``filled_ids``, ``first_timestamp`` and ``last_timestamp`` up to date.

    There is one row per ``source_name`` (the key in ``streams``) and group. Each source has its own
    checkpoint, so sources can be added later. The counts are held in streaming state, and the groups
    updated by each batch are merged into the table. The row count only increases, so it serves as
    the sequence column.
    """
    merge_keys = ["source_name", *group_columns]
    counts_by_source = {
        source: stream_df.groupBy(
            F.lit(source).alias("source_name"), *columns(group_columns)
        ).agg(
            F.count("*").alias("table_rows"),
            F.count(column(id_column)).alias("filled_ids"),
            F.min(column(timestamp_column)).alias("first_timestamp"),
            F.max(column(timestamp_column)).alias("last_timestamp"),
        )
        for source, stream_df in streams.items()
    }
    schema = union_all(counts_by_source.values()).schema
    table = warehouse.keyed_table(
        table_name, schema, MergeRule(merge_keys, "table_rows"), "running counts"
    )
    run_in_parallel(
        warehouse.spark,
        lambda source: merge_stream(counts_by_source[source], table, source),
        counts_by_source,
    )
    return table


def merge_with_totals(
    warehouse: Warehouse,
    gold_table: KeyedTable,
    totals_name: TableName,
    changes_df: DataFrame,
    group: str,
    amount: str,
) -> None:
    """Merge a stream into ``gold_table`` and maintain totals of its current rows per ``group``.

    Each batch adds its upserted rows and retracts the versions they replace. The totals record the
    gold table revision they reflect. If that revision is stale, after a failure between the two
    writes or a merge by another job, they are fully recomputed, so no row is ever double-counted.
    Use ``read_totals`` on the stored table.
    """

    def get_build_metadata() -> dict[str, str | int]:
        return {
            "group": group,
            "amount": amount,
            "of": gold_table.folder,
            "revision": gold_table.revision,
        }

    def read_totals_if_current() -> DataFrame | None:
        totals_table = warehouse.find(totals_name)
        return (
            totals_table.read()
            if totals_table and totals_table.built_with == get_build_metadata()
            else None
        )

    def write_totals(deltas_df: DataFrame) -> None:
        totals_df = _aggregate_deltas(deltas_df, group)
        warehouse.replace_table(totals_name, totals_df, built_with=get_build_metadata())

    def recompute_totals() -> None:
        write_totals(
            _compute_deltas(
                gold_table.read().withColumn("_sign", F.lit(1)), group, amount
            )
        )

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        totals_df = read_totals_if_current()
        gold_table.merge(batch_df)
        if totals_df is None:
            recompute_totals()
        else:
            signed_df = _to_signed_changes(
                gold_table.last_effect(), gold_table.rule.keys
            ).where(gold_table.rule.is_live_sql)
            write_totals(
                _compute_deltas(signed_df, group, amount).unionByName(totals_df)
            )

    for_each_batch(
        changes_df, gold_table.progress_folder(totals_name.table), merge_batch
    )
    if read_totals_if_current() is None:
        recompute_totals()


def read_totals(totals_df: DataFrame, group: str) -> DataFrame:
    """Return ``row_count``, ``amount_count`` (rows with a finite amount) and ``amount`` per group."""
    return totals_df.groupBy(column(group)).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("amount_count").alias("amount_count"),
        F.sum(F.col("mantissa").cast("double") * F.pow(10, "exponent")).alias("amount"),
    )


def _to_signed_changes(
    merge_changes_df: DataFrame, merge_keys: Sequence[str]
) -> DataFrame:
    """Return the rows a merge adds with ``_sign`` 1, and the rows it replaces with ``_sign`` -1."""
    signed_versions = F.array(
        F.struct(F.col("old").alias("_row"), F.lit(-1).alias("_sign")),
        F.struct(F.col("new").alias("_row"), F.lit(1).alias("_sign")),
    )
    return (
        merge_changes_df.select(*columns(merge_keys), F.inline(signed_versions))
        .where(F.col("_row").isNotNull())
        .select(*columns(merge_keys), "_row.*", "_sign")
    )


def _compute_deltas(signed_df: DataFrame, group: str, amount: str) -> DataFrame:
    """Return each row's signed delta to the totals, with its amount as ``mantissa * 10**exponent``.

    A running sum of doubles would accumulate rounding error with every retraction, and one huge
    outlier would corrupt it permanently. Decimals cancel exactly, and the exponent keeps them in
    range.
    """
    finite_amount = F.when(
        F.abs(column(amount)) < float("inf"), column(amount).cast("double")
    )
    magnitude_band = F.coalesce(
        F.floor(F.log10(F.abs(finite_amount)) / _DIGITS_PER_BAND), F.lit(0)
    )
    exponent = F.greatest(magnitude_band * _DIGITS_PER_BAND, F.lit(_MIN_EXPONENT)).cast(
        "int"
    )
    mantissa = F.coalesce(finite_amount / F.pow(10, exponent), F.lit(0.0))
    sign = F.col("_sign")
    return signed_df.select(
        column(group),
        exponent.alias("exponent"),
        sign.alias("row_count"),
        F.when(finite_amount.isNotNull(), sign).otherwise(0).alias("amount_count"),
        (sign * mantissa).cast(_EXACT_DECIMAL_TYPE).alias("mantissa"),
    )


def _aggregate_deltas(deltas_df: DataFrame, group: str) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name) for name in ("row_count", "amount_count", "mantissa")
    ]
    return (
        deltas_df.groupBy(column(group), "exponent")
        .agg(*sum_exprs)
        .where(F.col("row_count") > 0)
    )

"""Per-batch data quality metrics: rule failures, distinct ids and arrival delays.

Each metric is a single aggregate with bounded state per batch, so a task shuffles only one small
row per batch, regardless of batch size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.names import column, columns

# 2**14 HyperLogLog registers give a standard error of 0.8 %.
ID_SKETCH_BITS = 14
# A KLL sketch of this size has a quantile rank error below 0.1 %.
DELAY_SKETCH_SIZE = 4096


def count_rule_failures(
    df: DataFrame, rules: Mapping[str, Column], group_keys: Sequence[str]
) -> DataFrame:
    """Return ``rule_name``, ``checked_rows`` and ``failed_rows`` for each group and rule.

    A rule is a predicate that valid rows satisfy. A null result counts as a failure.
    """
    rule_counts = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count("*").alias("checked_rows"),
            (F.count("*") - F.count_if(predicate)).alias("failed_rows"),
        )
        for name, predicate in rules.items()
    ]
    grouped = df.groupBy(columns(group_keys)).agg(
        F.array(*rule_counts).alias("_results")
    )
    return grouped.select(*columns(group_keys), F.inline("_results"))


def build_id_sketches(
    df: DataFrame, group_keys: Sequence[str], id_column: str = "id"
) -> DataFrame:
    """Return each group's ``table_rows`` and ``id_sketch``, a mergeable sketch of non-null ids."""
    return df.groupBy(columns(group_keys)).agg(
        F.count("*").alias("table_rows"),
        F.hll_sketch_agg(column(id_column), ID_SKETCH_BITS).alias("id_sketch"),
    )


def estimate_distinct_ids(
    sketches: DataFrame, source_column: str, batch_column: str
) -> DataFrame:
    """Estimate ``approx_ids`` and cumulative ``approx_ids_so_far`` from ``build_id_sketches``."""
    cumulative_window = Window.partitionBy(column(source_column)).orderBy(
        column(batch_column)
    )
    estimates = {
        "approx_ids": F.hll_sketch_estimate("id_sketch"),
        "approx_ids_so_far": F.hll_sketch_estimate(
            F.hll_union_agg("id_sketch").over(cumulative_window)
        ),
    }
    return sketches.withColumns(estimates).drop("id_sketch")


def summarize_arrival_delays(
    df: DataFrame,
    batch_arrivals: DataFrame,
    source_column: str,
    batch_column: str,
    event_time_column: str = "timestamp",
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Summarize the delay from event time to ``landed_at``, in microseconds, per source and batch.

    Count, minimum and maximum are exact; percentiles are approximate but always observed values.
    Each batch has a single arrival time, so event times are aggregated first and only the summaries
    are joined to ``batch_arrivals``.
    """
    negated_event_micros = -F.unix_micros(column(event_time_column))
    summaries = (
        df.groupBy(columns([source_column, batch_column]))
        .agg(
            F.count(negated_event_micros).alias("measured_rows"),
            F.min(negated_event_micros).alias("least"),
            F.kll_sketch_agg_bigint(negated_event_micros, DELAY_SKETCH_SIZE).alias(
                "sketch"
            ),
            F.max(negated_event_micros).alias("greatest"),
        )
        .where(F.col("measured_rows") > 0)
    )
    stats = {
        "min": F.col("least"),
        **{
            f"p{percentile}": F.kll_sketch_get_quantile_bigint(
                "sketch", F.lit(percentile / 100)
            )
            for percentile in percentiles
        },
        "max": F.col("greatest"),
    }
    arrival_micros = F.unix_micros(F.col("landed_at").cast("timestamp"))
    delays = [
        (arrival_micros + value).alias(f"{name}_micros")
        for name, value in stats.items()
    ]
    return summaries.join(batch_arrivals, batch_column).select(
        *columns([source_column, batch_column]), "measured_rows", *delays
    )

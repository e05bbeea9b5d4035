"""Feed monitoring reports for invalid values, late-arriving rows, sequence ties and hot keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.operators.lineage import file_row_index
from cupel.operators.merge_audit import (
    find_hot_keys,
    find_late_rows,
    merge_outcomes,
    find_sequence_ties,
)
from cupel.operators.monitoring import (
    summarize_arrival_delays,
    estimate_distinct_ids,
    build_id_sketches,
    count_rule_failures,
)
from cupel.operators.summary import union_with_label
from cupel.plans.settings import CATALOG, GOLD_SCHEMA
from cupel.shop.feeds import (
    BACKLOG_BATCHES,
    FEEDS,
    LATEST_RECORD_RULE,
    ORDERS,
    PRODUCTS,
    read_changes,
    read_table,
    stream_table,
    with_instants,
)
from cupel.sources.samples import PRICE_RANGE, STOCK_RANGE
from cupel.storage.catalog import TableName
from cupel.storage.warehouse import Warehouse
from cupel.streaming.totals import load_running_counts

DROP_COUNTS = TableName(CATALOG, GOLD_SCHEMA, "drop_counts")
DROP_ID_SKETCHES = TableName(CATALOG, GOLD_SCHEMA, "drop_id_sketches")

_COMMON_COLUMNS = ["drop_no", "id", "timestamp"]


def source_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail the source's validation rules, per feed, drop and rule."""
    failures = {
        feed: count_rule_failures(
            read_changes(spark, data_dir, feed),
            _get_validation_rules(feed),
            ["drop_no"],
        )
        for feed in FEEDS
    }
    return union_with_label(failures, "source_name")


def merge_outcomes_per_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ids that the merge inserts, updates or ignores as stale, per feed and drop."""
    return _union_feed_reports(
        spark, data_dir, lambda df: merge_outcomes(df, LATEST_RECORD_RULE, "drop_no")
    )


def hot_merge_keys(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return each feed's most frequent ids, to detect stuck senders and key skew in the merge."""
    return _union_feed_reports(
        spark, data_dir, lambda df: find_hot_keys(df, ["id"], "drop_no", top)
    )


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order changes that arrived after a newer version and must be ignored by the merge."""
    return find_late_rows(
        read_changes(spark, data_dir, ORDERS),
        LATEST_RECORD_RULE,
        "drop_no",
        file_row_index(),
    )


def sequence_tie_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with conflicting versions at the same timestamp, which need a tie-breaker."""
    orders_df = read_changes(spark, data_dir, ORDERS)
    return find_sequence_ties(
        orders_df, LATEST_RECORD_RULE, compared=("productid", "price", "product_name")
    )


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure freshness per feed and drop as the delay from event time to landing time."""
    changes_df = _union_feed_reports(
        spark, data_dir, lambda df: df.select(_COMMON_COLUMNS)
    )
    drop_log_df = read_table(spark, data_dir, "drop_log")
    return summarize_arrival_delays(changes_df, drop_log_df, "source_name", "drop_no")


def summary_approx_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's per-drop and cumulative distinct ids from one stored sketch per drop."""
    sketches_df = _union_feed_reports(
        spark, data_dir, lambda df: build_id_sketches(df, ["drop_no"])
    )
    sketch_table = Warehouse.scratch(spark).replace_table(DROP_ID_SKETCHES, sketches_df)
    return estimate_distinct_ids(sketch_table.read(), "source_name", "drop_no")


def stream_summary_by_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count streamed rows and ids per feed and drop, without rescanning."""
    streams = {
        feed: with_instants(stream_table(spark, data_dir, feed, BACKLOG_BATCHES))
        for feed in FEEDS
    }
    return load_running_counts(
        Warehouse.scratch(spark), DROP_COUNTS, streams, ["drop_no"]
    ).read()


def _get_validation_rules(feed: str) -> dict[str, Column]:
    rules = {
        "id_present": F.col("id").isNotNull(),
        "timestamp_valid": F.col("timestamp").isNotNull(),
    }
    if feed in (ORDERS, PRODUCTS):
        rules["price_in_range"] = F.col("price").between(*PRICE_RANGE)
    if feed == PRODUCTS:
        rules["stock_in_range"] = F.col("stock").between(*STOCK_RANGE)
    if feed == ORDERS:
        rules["productid_present"] = F.col("productid").isNotNull()
    return rules


def _union_feed_reports(
    spark: SparkSession, data_dir: str, report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    reports = {feed: report(read_changes(spark, data_dir, feed)) for feed in FEEDS}
    return union_with_label(reports, "source_name")

"""Check each shop job against its reference SQL, or plain Python where SQL cannot express it."""

import hashlib
import math
from datetime import UTC, datetime

import pytest

from cupel import run_source
from cupel.plans.source_schema import SchemaInferenceError
from cupel.shop import (
    batch_loads,
    feed_health,
    gold,
    medallion,
    sales,
    samples,
    sender_files,
    silver,
)
from cupel.shop.feeds import ORDERS, get_feed_settings, land_feeds, read_table
from cupel.shop.sql import load_statement
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    run_duckdb_sql,
)

STATEMENTS = {
    samples.source_drops_job: "sample_drop_counts",
    batch_loads.simple_tables_load: "simple_table_profiles",
    batch_loads.csv_append_drops: "landed_products_twice",
    batch_loads.csv_headerless_scan: "landed_users_by_position",
    batch_loads.csv_infer_schema: "inferred_column_types",
    batch_loads.format_switch_scan: "products_by_format",
    batch_loads.summary_of_raw_tables: "bronze_summary",
    medallion.medallion_orders: "current_landed_orders",
    medallion.medallion_products: "current_landed_products",
    medallion.medallion_users: "current_landed_users",
    medallion.medallion_json_drops: "current_products",
    medallion.medallion_all_summary: "gold_summary",
    medallion.medallion_custom_config: "composite_key_summary",
    medallion.medallion_add_source: "summaries_as_sources_grow",
    medallion.medallion_full_refresh: "current_users_with_hashed_names",
    medallion.layer_reconciliation: "layer_control_totals",
    sender_files.csv_header_check: "header_verdicts",
    sender_files.csv_scan_strings: "user_files_as_text",
    sender_files.file_ingest_ledger: "order_file_ledger",
    sender_files.resent_files: "file_copies",
    sender_files.archive_raw_files: "numbered_order_lines",
    sender_files.bronze_orders_quarantine: "order_line_outcomes",
    sender_files.bronze_schema_evolution: "orders_of_any_layout",
    sender_files.medallion_raw_user_files: "current_users_from_files",
    silver.silver_users_staging: "hashed_users",
    silver.silver_custom_lists: "hashed_users_for_export",
    silver.silver_dedup_stream: "distinct_order_versions",
    silver.silver_reidentification_risk: "accounts_per_crowd_size",
    gold.gold_orders_merge: "current_orders",
    gold.gold_sequence_by_drop: "last_delivered_orders",
    gold.gold_composite_key: "latest_events",
    gold.gold_keyed_by_digest: "current_user_per_mailbox",
    gold.gold_replay_feed: "current_orders",
    gold.gold_backfill_then_stream: "current_products",
    gold.gold_bucketed_patches: "current_orders",
    gold.gold_two_feeds: "current_orders_of_both_senders",
    gold.gold_version_history: "product_history",
    gold.gold_change_feed: "product_changes_per_drop",
    gold.gold_revenue_stream: "revenue_per_product",
    sales.latest_per_key_batch: "current_products_with_row_counts",
    sales.gold_as_of: "orders_at_month_ends",
    sales.union_price_feeds: "all_prices",
    sales.gold_orders_with_products: "orders_with_current_product",
    sales.orders_price_at_order_time: "orders_with_product_at_order_time",
    feed_health.source_value_checks: "rule_failures_per_drop",
    feed_health.merge_outcomes_per_drop: "merge_outcomes",
    feed_health.hot_merge_keys: "busiest_ids",
    feed_health.late_rows_report: "late_orders",
    feed_health.sequence_tie_conflicts: "tied_orders",
    feed_health.stream_summary_by_drop: "counts_per_drop",
}


def test_inferred_and_declared_schemas_produce_same_gold_table(spark, data_dir):
    source = get_feed_settings(ORDERS, columns="")
    sql = load_statement("current_landed_orders")
    warehouse = land_feeds(spark, data_dir, [source])

    if run_duckdb_sql(data_dir, sql).num_rows:
        orders_df = (
            run_source(warehouse, source).read().drop("file_name", "load_timestamp")
        )
        assert_matches_sql(orders_df, data_dir, sql)
    else:
        with pytest.raises(SchemaInferenceError):
            run_source(warehouse, source)


def test_bronze_orders_include_file_name_and_load_timestamp(spark, data_dir):
    started_at = datetime.now(UTC)
    bronze_df = medallion.bronze_orders_ingest(spark, data_dir)

    lineage_columns = ["file_name", "load_timestamp"]
    assert bronze_df.columns[-2:] == lineage_columns
    assert_matches_sql(
        bronze_df.drop(*lineage_columns), data_dir, load_statement("landed_orders")
    )
    loads = collect_rows(bronze_df.select(lineage_columns).distinct())
    assert len(loads) == len({name for name, _ in loads}) != 1
    assert all(name.endswith(".csv") and "/" not in name for name, _ in loads)
    assert all(started_at <= loaded_at <= datetime.now(UTC) for _, loaded_at in loads)


def test_text_lines_include_file_size_and_ingestion_timestamp(spark, data_dir):
    lines_df = sender_files.text_scan_lineage(spark, data_dir)

    sql = load_statement("product_lines_with_file_size")
    assert_matches_sql(lines_df.drop("ingested_at"), data_dir, sql)
    timestamps = {ts for (ts,) in collect_rows(lines_df.select("ingested_at"))}
    assert len(timestamps) <= 1 and None not in timestamps


def test_digests_match_hashlib(spark, data_dir):
    def compute_digests(email):
        bit_lengths = (224, 256, 384, 512)
        if email is None:
            return [None] * len(bit_lengths)
        return [
            hashlib.new(f"sha{bits}", email.encode()).hexdigest()
            for bits in bit_lengths
        ]

    users = collect_rows(
        run_duckdb_sql(data_dir, "SELECT id, drop_no, personal_email FROM fake_users")
    )
    expected = [
        (user_id, drop_no, *compute_digests(email)) for user_id, drop_no, email in users
    ]
    assert_rows_equal(silver.anonymize_digest_lengths(spark, data_dir), expected)


def test_linked_accounts_match_reference_connected_components(spark, data_dir):
    sql = "SELECT id, personal_email FROM fake_users WHERE id IS NOT NULL"
    account_emails = collect_rows(run_duckdb_sql(data_dir, sql))
    components = {account: {account} for account, _ in account_emails}
    first_id_by_email = {}
    for account, email in account_emails:
        if email:
            merged = (
                components[account]
                | components[first_id_by_email.setdefault(email, account)]
            )
            components.update(dict.fromkeys(merged, merged))

    expected = [
        (account, min(members), len(members)) for account, members in components.items()
    ]
    assert_rows_equal(silver.linked_user_accounts(spark, data_dir), expected)


@pytest.mark.parametrize("kind", ["users", "products", "orders"])
def test_samples_match_feed_row_count_and_schema(spark, data_dir, kind):
    feed = run_duckdb_sql(data_dir, f"SELECT * EXCLUDE (drop_no) FROM fake_{kind}")

    sample = getattr(samples, f"synth_{kind}")(spark, data_dir).toArrow()

    assert (sample.schema.names, sample.schema.types) == (
        feed.schema.names,
        feed.schema.types,
    )
    assert sorted(sample["id"].to_pylist()) == list(range(1, feed.num_rows + 1))

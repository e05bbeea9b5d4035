"""Tests for the physical plan properties that keep batch jobs fast on large tables."""

import re

import pytest

from cupel.shop import feed_health, sales, samples, silver
from tests.support import get_physical_plan, session_settings


@pytest.fixture
def plan_of(spark, small_data_dir, no_broadcast):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        yield lambda job: get_physical_plan(job(spark, small_data_dir))


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (samples.synth_users, 0),
        (silver.silver_custom_lists, 0),
        (sales.union_price_feeds, 0),
        (sales.latest_per_key_batch, 1),
        (sales.gold_as_of, 1),
        (feed_health.source_value_checks, 3),
    ],
)
def test_jobs_have_expected_shuffle_count_and_no_python_udfs(plan_of, job, shuffles):
    plan = plan_of(job)

    assert plan.count("Exchange ") == shuffles
    assert "Python" not in plan


@pytest.mark.parametrize(
    "job",
    [
        sales.gold_as_of,
        feed_health.late_rows_report,
        feed_health.sequence_tie_conflicts,
    ],
)
def test_filter_pushdown_does_not_duplicate_timestamp_parsing(plan_of, job):
    plan = plan_of(job)

    assert "RLIKE" in plan
    assert not re.search(r"Filter .*RLIKE", plan)


@pytest.mark.parametrize(
    ("job", "needed"),
    [
        (feed_health.hot_merge_keys, {"id", "drop_no"}),
        (
            feed_health.late_rows_report,
            {"id", "timestamp", "drop_no", "_tmp_metadata_row_index"},
        ),
        (feed_health.merge_outcomes_per_drop, {"id", "timestamp", "drop_no"}),
        (silver.silver_reidentification_risk, {"id", "Person_Name", "city", "Country"}),
    ],
)
def test_reports_prune_unused_columns(plan_of, job, needed):
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_of(job))

    assert set(re.findall(r"(\w+):", ",".join(read_schemas))) == needed

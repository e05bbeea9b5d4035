"""After executor loss, recomputed shuffle output must be consistent with the surviving output."""

import pytest

from cupel.llm.packing import pack_documents
from cupel.llm.queries import read_table
from cupel.llm.repeats import remove_duplicate_spans
from cupel.llm.simhash import drop_near_duplicates
from tests.support import session_settings

OPERATORS = {
    "near_copies": drop_near_duplicates,
    "repeats": lambda docs: remove_duplicate_spans(docs, block_bytes=20_000),
    "packing": lambda docs: pack_documents(docs, group_bytes=20_000),
}


def get_shuffle_statuses(spark_env):
    """Return the status of each registered shuffle, keyed by shuffle ID."""
    entries = spark_env.mapOutputTracker().shuffleStatuses().iterator()
    statuses = {}
    while entries.hasNext():
        entry = entries.next()
        statuses[entry._1()] = entry._2()
    return statuses


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, small_data_dir, no_broadcast, operator
):
    spark_env = spark.sparkContext._jsc.sc().env()
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = operator(
            read_table(spark, small_data_dir, "documents").repartition(4, "doc_id")
        )
        existing_statuses = get_shuffle_statuses(spark_env)
        baseline_rows = result_df.collect()
        new_statuses = [
            status
            for shuffle_id, status in get_shuffle_statuses(spark_env).items()
            if shuffle_id not in existing_statuses
        ]

        for status in new_statuses:
            for map_index in range(0, status.numAvailableMapOutputs(), 2):
                status.removeMapOutput(
                    map_index, spark_env.blockManager().shuffleServerId()
                )
        spark_env.mapOutputTracker().incrementEpoch()
        surviving_outputs = sum(
            status.numAvailableMapOutputs() for status in new_statuses
        )
        recovered_rows = result_df.collect()

    assert (
        0
        < surviving_outputs
        < sum(status.numAvailableMapOutputs() for status in new_statuses)
    )
    assert sorted(recovered_rows) == sorted(baseline_rows)

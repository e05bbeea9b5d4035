"""How much a run writes, sorts and shuffles. The people are made up for the tests."""

import gzip
from unittest import mock

import pyarrow.parquet as pq
import pytest

from cupel import MergeRule, TableSettings, run_source
from cupel.shop.feeds import write_to_landing
from cupel.storage import keyed
from cupel.streaming.sinks import merge_stream
from tests.awkward_tables import TEXTS
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    create_df,
    local_path,
    session_settings,
    sha256,
    table_name,
)

COLUMNS = "id BIGINT, personal_email STRING, timestamp TIMESTAMP"
USERS = TableSettings("users", columns=COLUMNS)


def test_landing_csv_is_compressed_and_loads_with_uncompressed_files(spark, warehouse):
    rows = [(key, text, timestamp_at(key)) for key in range(50) for text in TEXTS]
    landing_dir = local_path(
        write_to_landing(warehouse, USERS, create_df(spark, COLUMNS, rows))
    )
    compressed = [file.read_bytes() for file in landing_dir.glob("part-*")]
    (landing_dir / "plain.csv").write_text(
        "id,personal_email,timestamp\n-1,ann@example.org,\n"
    )

    run_source(warehouse, USERS)

    decompressed = list(map(gzip.decompress, compressed))
    assert all(
        content.startswith(b"id,personal_email,timestamp\n") for content in decompressed
    )
    assert 2 * sum(map(len, compressed)) < sum(map(len, decompressed))
    assert_rows_equal(
        warehouse.read(USERS.bronze_table).select("id", "personal_email", "timestamp"),
        [
            (-1, "ann@example.org", None),
            *((key, text or None, ts) for key, text, ts in rows),
        ],
    )


@pytest.mark.parametrize(("chosen", "stored"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_all_layers_use_zstd_unless_overridden(spark, warehouse, chosen, stored):
    conf_key = "spark.sql.parquet.compression.codec"
    write_to_landing(
        warehouse,
        USERS,
        create_df(spark, COLUMNS, [(1, "ann@example.org", timestamp_at(0))]),
    )

    with session_settings(spark, {conf_key: chosen} if chosen else {}):
        run_source(warehouse, USERS)
        assert spark.conf.get(conf_key, None) == chosen

    for name in (USERS.bronze_table, USERS.silver_table, USERS.gold_table):
        metadata = [
            pq.read_metadata(local_path(uri))
            for uri in warehouse.read(name).inputFiles()
        ]
        codecs = {
            meta.row_group(0).column(0).compression
            for meta in metadata
            if meta.num_rows
        }
        assert codecs == {stored}


@pytest.mark.parametrize("buckets", [0, 3])
def test_digests_are_merged_as_binary_and_break_ties_in_string_order(
    spark, warehouse, buckets
):
    source = TableSettings("users", columns=COLUMNS, gold_buckets=buckets)
    emails = {
        key: [f"user{key}.{i}@example.org" for i in range(4)] for key in range(40)
    }
    tied_rows = [
        (key, email, timestamp_at(0))
        for key in emails
        for email in [None, *emails[key]]
    ]
    write_to_landing(
        warehouse,
        source,
        create_df(spark, COLUMNS, [*tied_rows, (None, None, timestamp_at(0))]),
    )

    with mock.patch.object(
        keyed, "latest_per_key", wraps=keyed.latest_per_key
    ) as dedup_spy:
        gold = run_source(warehouse, source)

    assert dict(dedup_spy.call_args.args[0].dtypes)["personal_email"] == "binary"
    expected = [(key, max(map(sha256, emails[key]))) for key in emails]
    assert_rows_equal(
        gold.read().select("id", "personal_email"), [*expected, (None, None)]
    )


@pytest.mark.parametrize(("chosen", "tasks"), [(None, 3), ("128m", 1)])
def test_merge_uses_small_input_partitions_unless_overridden(
    spark, warehouse, chosen, tasks
):
    conf_key = "spark.sql.files.maxPartitionBytes"
    df = create_df(
        spark, COLUMNS, [(key % 2, None, timestamp_at(key)) for key in range(6)]
    )
    changes = warehouse.replace_table(
        table_name("changes"), df.coalesce(1), rows_per_file=1
    )
    gold = warehouse.keyed_table(table_name("current"), df.schema, MergeRule())
    large_file_conf = {
        "spark.sql.files.openCostInBytes": "20m",
        "spark.sql.files.minPartitionNum": 1,
    }
    partition_counts = []

    def record_partition_count(batch_df):
        partition_counts.append(batch_df.rdd.getNumPartitions())
        return batch_df

    with session_settings(
        spark, large_file_conf | ({conf_key: chosen} if chosen else {})
    ):
        merge_stream(changes.read_stream(), gold, prepare=record_partition_count)
        assert spark.conf.get(conf_key, None) == chosen

    assert partition_counts == [tasks]
    assert_rows_equal(
        gold.read(), [(0, None, timestamp_at(4)), (1, None, timestamp_at(5))]
    )

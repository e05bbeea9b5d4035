import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cupel.llm.queries import repeated_passages
from cupel.llm.repeats import find_duplicate_spans, remove_duplicate_spans
from cupel.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    read_input_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan


def brute_force_remove_repeats(rows, window=50):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, text in texts:
        for pos in range(len(text) - window + 1):
            ngram = text[pos : pos + window]
            min_doc_ids[ngram] = min(
                min_doc_ids.get(ngram, np.inf), np.inf if doc_id is None else doc_id
            )
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for pos in range(len(text) - window + 1):
            if min_doc_ids[text[pos : pos + window]] < (
                np.inf if doc_id is None else doc_id
            ):
                duplicate_mask[pos : pos + window] = b"\x01" * window
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\x01+", duplicate_mask)
        ]
        yield doc_id, len(text), spans, bytes(
            b for b, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([1, 2, 2, 2, 3, 255]), max_size=40),
        min_size=1,
        max_size=8,
    )
)
def test_suffix_and_lcp_arrays_match_naive_sort(strings):
    data = b"".join(bytes([*string, 0]) for string in strings * 2)
    text = np.frombuffer(data, np.uint8)

    suffix_array = build_suffix_array(text)

    suffixes = [data[start : data.index(0, start)] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(data)))
    assert suffixes == sorted(suffixes)
    expected_lcp = [
        min(20, len(os.path.commonprefix(pair)))
        for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(text, suffix_array, 20).tolist() == expected_lcp


@pytest.mark.parametrize(
    ("window", "block_bytes", "crowd"),
    [(50, 1 << 20, 8192), (50, 20_000, 3), (13, 50_000, 40)],
)
def test_spans_match_brute_force_regardless_of_partitioning(
    spark, window, block_bytes, crowd
):
    rng = random.Random(window)
    passages = [generate_text(seed, 40) for seed in range(5)] + ["a" * 200, "ab" * 90]

    def generate_mixed_text(doc_id):
        excerpts = (
            rng.choice(passages)[rng.randrange(30) :][: rng.randrange(200)]
            for _ in range(3)
        )
        return generate_text(f"own {doc_id}", rng.randrange(4)).join(excerpts)

    rows = [
        (doc_id, generate_mixed_text(doc_id)) for doc_id in rng.sample(range(150), 150)
    ] + make_edge_case_rows()
    rows += [(200 + i, passages[0]) for i in range(40)] + [(None, passages[1])]
    docs = with_conflicting_columns(create_documents_df(spark, rows))

    assert_rows_equal(
        find_duplicate_spans(docs, window, block_bytes, crowd),
        brute_force_remove_repeats(rows, window),
    )


def test_repeated_passages_digests_match_brute_force(spark, small_data_dir):
    rows = read_input_rows(small_data_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_remove_repeats(rows)
    ]

    result_df = repeated_passages(spark, small_data_dir)

    assert_rows_equal(result_df, expected)
    assert get_physical_plan(result_df).count("ReusedExchange") == 2


def test_span_removal_preserves_schema_and_utf8_boundaries(spark):
    shared = "x" * 25 + "y" * 25
    rows = [
        (1, f"ũ{shared}é"),
        (2, f"<é{shared}è>"),
        (3, shared),
        (4, None),
        (5, ""),
        (6, shared[1:]),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows).withColumn("n_chars", F.lit(-1))
    )

    deduplicated_df = remove_duplicate_spans(docs)

    expected = [
        (*rows[0], -1),
        (2, "<>", 2),
        (4, None, -1),
        (5, "", -1),
        (*rows[5], -1),
    ]
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated_df, [(*row, *CONFLICTING_COLUMN_NAMES) for row in expected]
    )


def test_extra_columns_of_any_type_pass_through_unchanged(spark):
    extra_exprs = (
        "timestamp'2025-03-09 02:30:00.000001Z', timestamp_ntz'2025-03-09 02:30', date'1999'",
        "1.50, map('a', array(1)), named_struct('t', timestamp'2020-01-01'), x'00ff', null",
    )
    docs = spark.sql(f"SELECT 1 AS doc_id, 'a' AS text, {', '.join(extra_exprs)}")

    assert remove_duplicate_spans(docs).collect() == docs.collect()


def test_empty_input_returns_no_rows(spark):
    assert find_duplicate_spans(create_documents_df(spark, [])).count() == 0
    assert remove_duplicate_spans(create_documents_df(spark, [])).count() == 0

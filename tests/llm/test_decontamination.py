import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm import cgk
from cupel.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_benchmark_copies,
    flag_contaminated,
)
from cupel.llm.queries import contaminated_documents, read_table
from cupel.llm.texts import split_words
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    read_input_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan, collect_rows

BENCHMARK_ITEMS = [
    (item_id, generate_text(f"item {item_id}", 10 + 3 * item_id))
    for item_id in range(20)
]


@pytest.fixture
def benchmark(spark):
    edge_case_items = [
        BENCHMARK_ITEMS[3],
        (90, None),
        (91, ""),
        (92, "two words"),
        (None, generate_text("unnamed", 12)),
    ]
    return create_df(
        spark, "item_id BIGINT, text STRING", BENCHMARK_ITEMS + edge_case_items
    )


def brute_force_matches(rows, items):
    patterns = [(item_id, split_words(text)) for item_id, text in items]
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        for item_id, pattern in patterns:
            if (distance := cgk.find_best_match(pattern, words)[0]) <= len(
                pattern
            ) // 5:
                yield doc_id, item_id, distance


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=12),
    st.lists(st.integers(0, 2), max_size=20),
)
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_token != pattern_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )

    assert cgk.find_best_match(pattern, text) == (min(row), row.index(min(row)))


def test_cgk_embedding_tolerates_shifted_input():
    tokens = np.arange(60)
    windows = np.array([tokens, np.roll(tokens, 1), tokens[::-1]])

    original, shifted, unrelated = cgk.compute_signatures(
        cgk.generate_walks(60, 200, 4, seed=0), windows
    )

    assert np.mean(original == shifted) > 0.4 and not np.any(original == unrelated)


def test_finds_edited_copies_at_target_recall_without_false_positives(spark, benchmark):
    rng = random.Random(0)

    def make_edited_copy(words, edit_rate):
        for _ in range(int(len(words) * edit_rate)):
            index = rng.randrange(len(words))
            num_deleted, num_inserted = rng.choice([(1, 0), (1, 1), (0, 1)])
            words[index : index + num_deleted] = generate_text(
                rng.random(), num_inserted
            ).split()
        return " ".join(
            [
                generate_text(rng.random(), rng.choice([0, 15])),
                *words,
                generate_text(rng.random(), 5),
            ]
        )

    rows = [
        (
            n,
            make_edited_copy(
                rng.choice(BENCHMARK_ITEMS)[1].split(), rng.choice([0.2, 0.2, 0.4])
            ),
        )
        for n in range(300)
    ]

    matches = find_benchmark_copies(
        create_documents_df(spark, rows), benchmark, MatchConfig(shard_bytes=4000)
    )

    matches, expected = {row[:3] for row in collect_rows(matches)}, set(
        brute_force_matches(rows, BENCHMARK_ITEMS)
    )
    assert matches <= expected and len(matches) >= 0.95 * len(expected) > 150


def test_contamination_flags_match_brute_force_on_sample_data(spark, small_data_dir):
    rows = read_input_rows(small_data_dir, "documents", "doc_id", "text")
    items = read_input_rows(small_data_dir, "benchmark", "item_id", "text")
    contaminated_ids = {doc_id for doc_id, _, _ in brute_force_matches(rows, items)}

    flagged_df = contaminated_documents(spark, small_data_dir).select(
        "doc_id", "contaminated"
    )

    assert contaminated_ids
    assert_rows_equal(
        flagged_df, [(doc_id, doc_id in contaminated_ids) for doc_id, _ in rows]
    )


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(shard_bytes=2000)], ids=["one", "many"]
)
def test_keeps_edge_case_rows_and_never_matches_across_documents(
    spark, benchmark, matching
):
    words = BENCHMARK_ITEMS[3][1].split()
    clean_rows = [
        (1, " ".join(words[:10])),
        (2, " ".join(words[10:])),
        *make_edge_case_rows(),
    ]
    contaminated_rows = [
        (None, f"{generate_text('long', 9000)} {', '.join(words)}!"),
        *[(3, generate_text("unnamed", 12))] * 2,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, clean_rows + contaminated_rows)
    ).coalesce(1)

    expected = [(None, 3, 0, 9000, 9019), *[(3, None, 0, 0, 12)] * 2]
    assert_rows_equal(find_benchmark_copies(docs_df, benchmark, matching), expected)
    expected = [(*row, *CONFLICTING_COLUMN_NAMES) for row in clean_rows]
    assert_rows_equal(drop_contaminated(docs_df, benchmark, matching), expected)
    expected = [(row[0], False, 0, None) for row in clean_rows] + [
        (row[0], True, 1, 0) for row in contaminated_rows
    ]
    assert_rows_equal(flag_contaminated(docs_df, benchmark, matching), expected)


def test_aggregates_document_matches_across_shards(spark, benchmark):
    docs_df = create_documents_df(
        spark,
        [(1, " ".join(text for _, text in BENCHMARK_ITEMS)), *BENCHMARK_ITEMS[2:]],
    )
    matching = MatchConfig(shard_bytes=3000)

    expected = [
        (1, True, len(BENCHMARK_ITEMS), 0),
        *((doc_id, True, 1, 0) for doc_id, _ in BENCHMARK_ITEMS[2:]),
    ]
    assert_rows_equal(flag_contaminated(docs_df, benchmark, matching), expected)
    assert drop_contaminated(docs_df, benchmark, matching).count() == 0


@pytest.mark.parametrize(
    "search", [find_benchmark_copies, flag_contaminated, drop_contaminated]
)
def test_scans_corpus_once_without_shuffle(
    spark, small_data_dir, benchmark, no_broadcast, search
):
    plan = get_physical_plan(
        search(read_table(spark, small_data_dir, "documents"), benchmark)
    )

    assert (
        plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
    )


def test_long_item_matches_heavily_edited_copy_but_not_partial_copy(spark):
    words = generate_text("essay", 3000).split()
    edited_words = [word for index, word in enumerate(words) if index % 6 != 3]
    docs_df = create_documents_df(
        spark, [(1, " ".join(["so", *edited_words])), (2, " ".join(words[:2000]))]
    )
    benchmark_df = create_df(
        spark, "item_id BIGINT, text STRING", [(7, " ".join(words))]
    )

    assert_rows_equal(
        find_benchmark_copies(docs_df, benchmark_df), [(1, 7, 500, 1, 2501)]
    )


def test_empty_input_returns_no_matches(spark, benchmark):
    assert find_benchmark_copies(create_documents_df(spark, []), benchmark).count() == 0
    assert drop_contaminated(
        create_documents_df(spark, BENCHMARK_ITEMS), benchmark.limit(0)
    ).count() == len(BENCHMARK_ITEMS)

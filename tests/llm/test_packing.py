import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm.packing import first_fit, pack_documents, build_training_sequences
from cupel.llm.queries import packed_sequences
from cupel.llm.tokens import WordEncoder, load_tokenizer
from tests.llm.corpus import (
    create_documents_df,
    read_input_rows,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows

FRAGMENTS = [
    *" \n\t\r.,'!#@`sAÉé×÷ßж7語🙂 \u0085 \x1c\x00",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


def expected_chunks(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), capacity):
            chunk = np.array(ids[start : start + capacity], "<u4")
            yield doc_id, start, len(chunk), zlib.crc32(chunk), len(
                ids
            ), chunk.tobytes()


def sequence_lengths(packed_df):
    chunks_by_sequence = defaultdict(list)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        chunks_by_sequence[sequence_id].append((offset, length))
    for chunks in chunks_by_sequence.values():
        offsets, lengths = zip(*chunks)
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        yield sum(lengths)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_word_encoder_ids_match_tokenizer(tokenizer, texts):
    ids, offsets = WordEncoder().encode(tokenizer, pa.array(texts))

    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_matches_linear_scan(lengths):
    bin_sizes, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, size in enumerate(bin_sizes) if size + length <= 20)
        expected.append((bin_index, bin_sizes[bin_index]))
        bin_sizes[bin_index] += length

    assert list(zip(*first_fit(lengths, 20))) == expected


def test_packing_preserves_all_tokens_with_little_padding(
    spark, small_data_dir, tokenizer
):
    rows = read_input_rows(small_data_dir, "documents", "doc_id", "text")

    packed_df = packed_sequences(spark, small_data_dir)

    expected = [chunk[:-1] for chunk in expected_chunks(tokenizer, rows, 1024)]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    lengths = list(sequence_lengths(packed_df))
    assert max(lengths) <= 1024 and np.mean(lengths) > 0.97 * 1024


def test_edge_case_packing_is_independent_of_partitioning(spark, tokenizer):
    docs = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))

    packed_df, repartitioned_packed_df = (
        pack_documents(df, 64, group_bytes=9000) for df in (docs, docs.repartition(2))
    )

    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        expected_chunks(tokenizer, make_edge_case_rows(), 64),
    )
    assert max(sequence_lengths(packed_df)) <= 64
    assert_rows_equal(repartitioned_packed_df, collect_rows(packed_df))


def test_padded_sequences_contain_each_chunk_at_its_offset(spark):
    docs = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))

    sequences = build_training_sequences(
        docs, 64, pad_id=-1, group_bytes=9000
    ).collect()

    extracted_chunks = []
    for sequence_id, ids, n_tokens, chunks in sequences:
        assert len(ids) == 64 and ids[n_tokens:] == [-1] * (64 - n_tokens)
        assert [*(c.offset for c in chunks), n_tokens] == [
            0,
            *accumulate(c.length for c in chunks),
        ]
        for doc_id, start, offset, length in chunks:
            chunk_bytes = np.array(ids[offset : offset + length], "<u4").tobytes()
            extracted_chunks.append((doc_id, start, sequence_id, offset, chunk_bytes))
    packed_df = pack_documents(docs, 64, group_bytes=9000)
    assert_rows_equal(
        packed_df.select("doc_id", "start", "sequence_id", "offset", "ids"),
        extracted_chunks,
    )


def test_empty_input_returns_no_rows(spark):
    assert build_training_sequences(create_documents_df(spark, [])).count() == 0
    assert pack_documents(create_documents_df(spark, [])).count() == 0

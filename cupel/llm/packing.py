"""Pack tokenised documents into training sequences with first-fit decreasing bin packing.

A document is split only if it is longer than a sequence. A seeded hash assigns chunks to groups of
a few thousand, which are packed independently, so one shuffle is enough at any scale.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    expand_ranges,
    is_run_start,
)
from cupel.llm.texts import (
    ddl_to_arrow_schema,
    estimate_num_groups,
    select_id_and_text,
    map_blocks,
)
from cupel.llm.tokens import TOKEN_DTYPE, WordEncoder, load_tokenizer

SEQUENCE_BITS = 32
_CHUNK_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
)
_PLACEMENT_SCHEMA = "sequence_id BIGINT, offset BIGINT"
_SEQUENCE_SCHEMA = """sequence_id BIGINT, input_ids ARRAY<INT>, n_tokens BIGINT,
    pieces ARRAY<STRUCT<doc_id: BIGINT, start: BIGINT, offset: BIGINT, length: BIGINT>>"""


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
    with_ids: bool = True,
    group_bytes: int = 4 << 20,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence of up to ``capacity`` ids.

    Each document is encoded as its token ids followed by ``eos_id``, ``doc_tokens`` in total. A
    chunk holds ``length`` tokens from ``start`` and is placed at ``offset`` in sequence
    ``sequence_id``, which has no gaps. ``ids`` are little-endian 32-bit integers and ``ids_crc32``
    is their checksum; if ``with_ids`` is false, only the checksum is shuffled and returned. A group
    holds about ``group_bytes`` of text, and ``seed`` controls the assignment of chunks to groups.

    Null or empty text is encoded as a single ``eos_id``, and the chunks of a very long text are
    spread across many groups. Duplicate rows and null ids are packed like any other row. Chunks of
    equal length are placed in order of ``doc_id`` and ``start``. Empty input returns no rows.
    """
    chunks_df = _tokenize_and_chunk(docs, capacity, tokenizer_path, eos_id)
    if not with_ids:
        chunks_df = chunks_df.drop("ids")
    return _group_by_hash(
        chunks_df, estimate_num_groups(docs, group_bytes), seed
    ).applyInArrow(
        lambda group: _pack_group(group, capacity),
        StructType([*chunks_df.schema, *StructType.fromDDL(_PLACEMENT_SCHEMA)]),
    )


def build_training_sequences(
    docs: DataFrame,
    capacity: int = 1024,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
    pad_id: int = 0,
    group_bytes: int = 4 << 20,
    seed: int = 0,
) -> DataFrame:
    """Build padded training sequences, packed as in ``pack_documents`` with a single shuffle.

    Each row has a ``sequence_id``, exactly ``capacity`` ``input_ids`` (padded with ``pad_id`` after
    the first ``n_tokens``), and ``pieces``: its chunks in order, each with ``doc_id``, ``start``,
    ``offset`` and ``length``. The offsets give the boundaries for an attention mask. Nulls, empty
    and very long texts, ties, duplicate rows and empty input are handled as in ``pack_documents``.
    """
    schema = ddl_to_arrow_schema(_SEQUENCE_SCHEMA)

    def build_sequences(group: pa.Table) -> pa.Table:
        return pa.table(
            _assemble_sequences(_pack_group(group, capacity), capacity, pad_id),
            schema=schema,
        )

    chunks_df = _tokenize_and_chunk(docs, capacity, tokenizer_path, eos_id)
    return _group_by_hash(
        chunks_df, estimate_num_groups(docs, group_bytes), seed
    ).applyInArrow(build_sequences, _SEQUENCE_SCHEMA)


def first_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each length to the first bin it fits in; return the bin indices and in-bin offsets.

    The bins are the leaves of a tournament tree in which each node stores the maximum free space in
    its subtree, so finding and updating a bin takes logarithmic time.
    """
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - num_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node > 1 and free_space[node // 2] != (
            max_free := max(free_space[node], free_space[node ^ 1])
        ):
            node //= 2
            free_space[node] = max_free
    return bins, offsets


def _tokenize_and_chunk(
    docs: DataFrame, capacity: int, tokenizer_path: str | None, eos_id: int
) -> DataFrame:
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer = docs.sparkSession.sparkContext.broadcast(load_tokenizer(tokenizer_path))
    encoder = WordEncoder()

    def chunk_block(block: pa.RecordBatch):
        ids, offsets = encoder.encode(tokenizer.value, block["text"])
        ids = np.insert(ids, offsets[1:], eos_id)
        token_counts = np.diff(offsets) + 1
        chunk_counts = -(-token_counts // capacity)
        chunk_rows = np.repeat(np.arange(len(block)), chunk_counts)
        starts = expand_ranges(np.zeros_like(chunk_counts), chunk_counts) * capacity
        lengths = np.minimum(token_counts[chunk_rows] - starts, capacity)
        payload = to_binary_array(
            ids.view(np.uint8), lengths_to_offsets(lengths) * TOKEN_DTYPE.itemsize
        )
        return (
            block["doc_id"].take(chunk_rows),
            starts,
            lengths,
            token_counts[chunk_rows],
            payload,
        )

    return map_blocks(
        select_id_and_text(docs), chunk_block, _CHUNK_SCHEMA, block_bytes=2 << 20
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def _group_by_hash(chunks_df: DataFrame, num_groups: int, seed: int) -> GroupedData:
    row_hash = F.xxhash64("doc_id", "start", "ids_crc32", F.lit(seed))
    return chunks_df.withColumn("group", F.pmod(row_hash, F.lit(num_groups))).groupBy(
        "group"
    )


def _pack_group(chunks: pa.Table, capacity: int) -> pa.Table:
    tiebreakers = [
        (name, "ascending") for name in ("doc_id", "start", "ids_crc32", "doc_tokens")
    ]
    chunks = chunks.sort_by([("length", "descending"), *tiebreakers])
    bins, offsets = first_fit(chunks["length"].to_numpy().tolist(), capacity)
    sequence_ids = (chunks["group"].to_numpy() << SEQUENCE_BITS) + bins
    packed = chunks.drop_columns("group").append_column(
        "sequence_id", pa.array(sequence_ids)
    )
    return packed.append_column("offset", pa.array(offsets, pa.int64()))


def _assemble_sequences(packed: pa.Table, capacity: int, pad_id: int) -> list:
    packed = packed.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
    sequence_starts = np.flatnonzero(is_run_start(packed["sequence_id"].to_numpy()))
    n_tokens = np.add.reduceat(packed["length"].to_numpy(), sequence_starts)
    input_ids = np.full((len(sequence_starts), capacity), pad_id, np.int32)
    payload, _ = from_binary_array(packed["ids"].combine_chunks())
    input_ids[np.arange(capacity) < n_tokens[:, None]] = payload.view(TOKEN_DTYPE)
    placements = packed.select(
        ["doc_id", "start", "offset", "length"]
    ).to_struct_array()
    return [
        packed["sequence_id"].take(sequence_starts),
        pa.ListArray.from_arrays(
            np.arange(len(sequence_starts) + 1) * capacity, input_ids.ravel()
        ),
        n_tokens,
        pa.ListArray.from_arrays(
            np.append(sequence_starts, len(packed)), placements.combine_chunks()
        ),
    ]

"""Exact substring deduplication across documents, using sharded suffix arrays.

A suffix array of the whole corpus is too large for one task, but text windows can be sharded by
anchor without missing a match (see ``cupel.llm.anchors``). Documents are hash-partitioned into
blocks, and then:

1. Each block counts its anchors, and the counts are summed by shard. Most anchors occur once, so
   their windows can be skipped.
2. Each block extracts the segments of the shared anchors.
3. Each shard sorts the suffixes of its segments. Adjacent suffixes with a long enough common prefix
   are duplicate windows, which are kept only for the lowest ``doc_id``.
4. The spans to remove are sent back to their blocks.

Full texts are shuffled once. To avoid shard skew, each block sends a frequent passage only once,
and the windows of a hot anchor are sharded individually.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.functions.names import column
from cupel.llm.anchors import NO_ID, Block, Segments, pack_keys
from cupel.llm.arrays import (
    to_binary_array,
    from_binary_array,
    merge_spans,
    lengths_to_offsets,
    expand_ranges,
    slices_by_weight,
    is_run_start,
    find_true_runs,
)
from cupel.llm.parcels import (
    ROUTING_SCHEMA,
    unpack_arrays,
    unpack_strings,
    get_receiver,
    pack_messages,
)
from cupel.llm.suffix_array import build_lcp_array, build_suffix_array
from cupel.llm.texts import ddl_to_arrow_schema, measure_corpus_bytes, text_or_empty

# Anchors are independent, so each shard sorts them in batches that fit in the CPU cache.
SORT_BYTES = 1 << 18

_ANCHOR_COUNTS_SCHEMA = f"{ROUTING_SCHEMA}, anchor ARRAY<INT>, copies ARRAY<SMALLINT>"
_SHARED_ANCHORS_SCHEMA = f"{ROUTING_SCHEMA}, anchor ARRAY<INT>, crowded ARRAY<BOOLEAN>"
_SEGMENTS_SCHEMA = f"""{ROUTING_SCHEMA}, anchor ARRAY<SMALLINT>, doc_id ARRAY<BIGINT>,
    start ARRAY<INT>, length ARRAY<INT>, settled ARRAY<BOOLEAN>, text BINARY"""
_SPANS_SCHEMA = f"{ROUTING_SCHEMA}, start ARRAY<INT>, length ARRAY<INT>"
_RESULT_SCHEMA = (
    "n_bytes BIGINT, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"
)


class _DedupConfig(NamedTuple):
    window: int
    shards: int
    crowd: int


def find_duplicate_spans(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = 2 << 20, crowd: int = 8192
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the duplicate ``spans`` and the ``kept`` bytes for each row.

    A byte is removed if it is part of a ``min_bytes`` substring that also occurs in a document with
    a lower id. Matching uses the original input. Spans are maximal, half-open UTF-8 byte ranges.
    ``block_bytes`` (the minimum block size) and ``crowd`` (the maximum number of segments per
    anchor in a shard) affect only partitioning, not the result.

    Null text is treated as empty. Rows with the same id, including duplicate rows, are not
    deduplicated against each other, and null ids sort last. A very long text enlarges its block
    accordingly. Empty input returns no rows.
    """
    spans_df = _with_duplicate_spans(
        docs.select("doc_id", "text"), min_bytes, block_bytes, crowd
    )
    return spans_df.drop("others")


def remove_duplicate_spans(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = 2 << 20, crowd: int = 8192
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans`` from ``text``, preserving all columns.

    Partially covered characters are removed entirely, so the text stays valid UTF-8. ``n_chars``,
    if present, is recomputed for modified texts. Documents that become empty are dropped; those
    that were already null or empty are unchanged.
    """
    spans_df = _with_duplicate_spans(
        docs, min_bytes, block_bytes, crowd, whole_characters=True
    )
    has_duplicates = F.size("spans") > 0
    deduped_text = F.col("kept").cast("string")

    def restore_column(index: int, name: str) -> Column:
        original = F.col("others")[f"c{index}"]
        if name == "text":
            return F.when(original.isNotNull(), deduped_text)
        if name == "n_chars":
            return F.when(
                has_duplicates, F.length(deduped_text).cast(docs.dtypes[index][1])
            ).otherwise(original)
        return original

    columns = [
        restore_column(index, name.lower()).alias(name)
        for index, name in enumerate(docs.columns)
    ]
    return spans_df.where(~has_duplicates | (F.length("kept") > 0)).select(columns)


def _with_duplicate_spans(
    docs: DataFrame,
    window: int,
    block_bytes: int,
    crowd: int,
    whole_characters: bool = False,
) -> DataFrame:
    if not (8 <= window < 2**15 and 0 < crowd < 2**15 - 1):
        raise ValueError(
            "min_bytes must be between 8 and 32767, and crowd between 1 and 32766"
        )
    # A shard may receive a message from every block, so for large corpora the shard count and the
    # block size both scale with the square root of the corpus size.
    corpus_bytes = measure_corpus_bytes(docs)
    layout = _DedupConfig(
        window,
        max(1, math.ceil(min(corpus_bytes / block_bytes, corpus_bytes**0.5 / 8))),
        crowd,
    )
    blocks_df = _assign_blocks(docs, layout.shards)
    result_schema = StructType(
        [
            *blocks_df.select("doc_id", "others").schema,
            *StructType.fromDDL(_RESULT_SCHEMA),
        ]
    )

    def group_by_block() -> GroupedData:
        # All three uses select the same columns, so Spark reuses a single shuffle.
        return blocks_df.toDF(*blocks_df.columns).groupBy("block")

    def apply_step(
        func, ddl: str, groups: GroupedData, mail: GroupedData | None = None
    ):
        schema = ddl_to_arrow_schema(ddl)
        if mail is None:
            messages_df = groups.applyInArrow(
                lambda rows: pack_messages(schema, *func(layout, rows)), ddl
            )
        else:
            cogrouped = groups.cogroup(mail)
            messages_df = cogrouped.applyInArrow(
                lambda a, b: pack_messages(schema, *func(layout, a, b)), ddl
            )
        return messages_df.groupBy("receiver")

    def deduplicate_block(rows: pa.Table, mail: pa.Table) -> pa.Table:
        deduped = _remove_spans(
            Block(rows, window, layout.shards), mail, whole_characters
        )
        return deduped.cast(to_arrow_schema(result_schema))

    anchor_counts = apply_step(_count_anchors, _ANCHOR_COUNTS_SCHEMA, group_by_block())
    shared_anchors = apply_step(
        _find_shared_anchors, _SHARED_ANCHORS_SCHEMA, anchor_counts
    )
    segments = apply_step(
        _extract_segments, _SEGMENTS_SCHEMA, group_by_block(), shared_anchors
    )
    spans = apply_step(_match_segments, _SPANS_SCHEMA, segments)
    return (
        group_by_block().cogroup(spans).applyInArrow(deduplicate_block, result_schema)
    )


def _assign_blocks(docs: DataFrame, num_blocks: int) -> DataFrame:
    """Assign each document to a block by hash.

    Input columns pass through in the ``others`` struct under positional names. For ``text``, the
    struct records only whether it was null.
    """
    text_placeholder = F.left("text", F.lit(0))
    passthrough_cols = [
        text_placeholder if name.lower() == "text" else column(name)
        for name in docs.columns
    ]
    return docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
        .cast("int")
        .alias("block"),
        F.col("doc_id").cast("bigint"),
        text_or_empty().alias("text"),
        F.struct(
            [value.alias(f"c{index}") for index, value in enumerate(passthrough_cols)]
        ).alias("others"),
    )


def _count_anchors(layout: _DedupConfig, rows: pa.Table) -> tuple:
    block = Block(rows, layout.window, layout.shards)
    keys, counts = np.unique(block.segments().keys, return_counts=True)
    counts = np.minimum(counts, layout.crowd + 1)
    return block.number, keys >> 32, keys.astype(np.int32), counts.astype(np.int16)


def _find_shared_anchors(layout: _DedupConfig, mail: pa.Table) -> tuple:
    block_ids, anchors, counts = unpack_arrays(mail, "anchor", "copies")
    group_ids = np.unique(anchors, return_inverse=True)[1]
    totals = np.bincount(group_ids, counts)[group_ids]
    is_shared = totals > 1
    return (
        get_receiver(mail),
        block_ids[is_shared],
        anchors[is_shared],
        totals[is_shared] > layout.crowd,
    )


def _extract_segments(layout: _DedupConfig, rows: pa.Table, mail: pa.Table) -> tuple:
    """Extract the block's segments for shared anchors and route them to shards.

    A segment's text is sent only for the lowest ``doc_id`` that contains it in the block. Copies
    with higher ids are known duplicates (``settled``), so only their spans make the round trip.
    """
    block = Block(rows, layout.window, layout.shards)
    shard_ids, anchors, is_hot_anchor = unpack_arrays(mail, "anchor", "crowded")
    keys = pack_keys(shard_ids, anchors)
    segments = block.segments()

    first_segments, duplicate_segments = _split_local_duplicates(
        block, segments.where(_is_in(segments.keys, keys))
    )
    is_hot_segment = _is_in(first_segments.keys, keys[is_hot_anchor])
    windows = block.single_windows(first_segments.where(is_hot_segment))
    first_windows, duplicate_windows = _split_local_duplicates(block, windows)

    candidates = first_segments.where(~is_hot_segment).followed_by(first_windows)
    duplicates = _merge_segments(
        block, duplicate_segments.followed_by(duplicate_windows), layout.shards
    )
    starts, lengths, keys = candidates.followed_by(duplicates)
    empty_texts = pa.array([b""] * len(duplicates.starts), pa.large_binary())
    return (
        block.number,
        keys >> 32,
        keys.astype(np.int16),
        block.doc_ids[block.row_of(starts)],
        starts.astype(np.int32),
        lengths.astype(np.int32),
        np.arange(len(keys)) >= len(candidates.keys),
        pa.concat_arrays([block.texts(candidates), empty_texts]),
    )


def _split_local_duplicates(
    block: Block, segments: Segments
) -> tuple[Segments, Segments]:
    group_ids = block.texts(segments).dictionary_encode().indices.to_numpy()
    doc_ids = block.doc_ids[block.row_of(segments.starts)]
    is_duplicate = doc_ids > _min_per_group(group_ids, doc_ids)[group_ids]
    return segments.where(~is_duplicate), segments.where(is_duplicate)


def _merge_segments(block: Block, segments: Segments, shards: int) -> Segments:
    """Merge overlapping segments within each text and distribute them across all shards."""
    # A one-byte gap between texts prevents spans of adjacent texts from merging.
    padded_starts = segments.starts + block.row_of(segments.starts)
    low, high = merge_spans(padded_starts, padded_starts + segments.lengths)
    starts = (
        low
        - np.searchsorted(block.offsets + np.arange(len(block.offsets)), low, "right")
        + 1
    )
    return Segments(
        starts, high - low, pack_keys((starts + block.number) % shards, starts)
    )


def _match_segments(layout: _DedupConfig, mail: pa.Table) -> tuple:
    columns = unpack_arrays(mail, "anchor", "doc_id", "start", "length", "settled")
    block_ids, anchors, doc_ids, starts, lengths, is_known_duplicate = columns
    texts = unpack_strings(mail, "text", lengths * ~is_known_duplicate)
    spans = [
        (
            block_ids[is_known_duplicate],
            starts[is_known_duplicate],
            lengths[is_known_duplicate],
        )
    ]

    order = np.flatnonzero(~is_known_duplicate)
    order = order[np.argsort(anchors[order], kind="stable")]
    bounds = np.append(np.flatnonzero(is_run_start(anchors[order])), len(order))
    for chunk in slices_by_weight(
        np.diff(lengths_to_offsets(lengths[order])[bounds]), SORT_BYTES
    ):
        rows = order[bounds[chunk.start] : bounds[chunk.stop]]
        matched, offset, length = _find_duplicate_windows(
            texts.take(rows), doc_ids[rows], layout.window
        )
        spans.append((block_ids[rows[matched]], starts[rows[matched]] + offset, length))
    return get_receiver(mail), *(
        np.concatenate(parts).astype(np.int32) for parts in zip(*spans)
    )


def _find_duplicate_windows(texts: pa.Array, doc_ids: np.ndarray, window: int) -> tuple:
    """Return the segment index, offset and length of each run of windows shared with a lower id."""
    encoded = texts.dictionary_encode()
    group_ids = encoded.indices.to_numpy()
    data, offsets = from_binary_array(encoded.dictionary)
    # UTF-8 never uses byte 255, so adding one frees zero for use as a string terminator.
    text = np.insert(np.minimum(data, 254) + 1, offsets[1:], 0)
    starts = offsets[:-1] + np.arange(len(offsets) - 1)
    window_counts = np.diff(offsets) - window + 1
    min_doc_ids = np.repeat(_min_per_group(group_ids, doc_ids), window_counts + window)
    is_window_start = np.zeros(len(text), bool)
    is_window_start[expand_ranges(starts, window_counts)] = True

    order = build_suffix_array(text)
    order = order[is_window_start[order]]
    run_starts = np.flatnonzero(build_lcp_array(text, order, window) < window)
    run_min_ids = np.minimum.reduceat(min_doc_ids[order], run_starts)
    min_doc_ids[order] = np.repeat(run_min_ids, np.diff(run_starts, append=len(order)))

    # One extra position per segment prevents runs in adjacent segments from merging.
    counts = window_counts[group_ids] + 1
    positions = expand_ranges(starts[group_ids], counts)
    bounds = lengths_to_offsets(counts)
    low, high = find_true_runs(
        is_window_start[positions]
        & (min_doc_ids[positions] < np.repeat(doc_ids, counts))
    )
    segment_indices = np.searchsorted(bounds, low, side="right") - 1
    return segment_indices, low - bounds[segment_indices], high - low + window - 1


def _remove_spans(block: Block, mail: pa.Table, whole_characters: bool) -> pa.Table:
    _, starts, lengths = unpack_arrays(mail, "start", "length")
    if whole_characters:
        starts, lengths = _expand_to_char_boundaries(block, starts, lengths)
    starts, lengths, _ = _merge_segments(
        block, Segments(starts, lengths, starts), shards=1
    )

    relative_starts = starts - block.offsets[block.row_of(starts)]
    spans = pa.StructArray.from_arrays(
        [relative_starts, relative_starts + lengths], ["start", "end"]
    )
    bounds = np.searchsorted(starts, block.offsets)
    split_points = np.column_stack([starts, starts + lengths]).ravel()
    run_lengths = np.diff(split_points, prepend=0, append=len(block.data))
    deduped_bytes = block.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    deduped_bytes = to_binary_array(
        deduped_bytes, block.offsets - lengths_to_offsets(lengths)[bounds]
    )
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "others": block.rows["others"],
            "n_bytes": np.diff(block.offsets),
            "spans": pa.ListArray.from_arrays(bounds.astype(np.int32), spans),
            "kept": deduped_bytes,
        }
    )


def _expand_to_char_boundaries(
    block: Block, starts: np.ndarray, lengths: np.ndarray
) -> tuple:
    is_continuation_byte = np.append(block.data >> 6 == 0b10, False)
    is_continuation_byte[block.offsets] = False
    ends = starts + lengths
    for _ in range(3):
        starts = starts - is_continuation_byte[starts]
        ends = ends + is_continuation_byte[ends]
    return starts, ends - starts


def _is_in(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return np.asarray(pc.is_in(keys, value_set=pa.array(value_set)))


def _min_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    min_values = np.full(group_ids.max(initial=-1) + 1, NO_ID)
    np.minimum.at(min_values, group_ids, values)
    return min_values

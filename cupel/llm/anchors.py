"""Partition sliding text windows so that identical windows always map to the same shard.

A window's *anchor* is its minimizer: the short substring with the smallest hash. Identical windows
have identical anchors, and adjacent windows usually share one, so a run of them (a *segment*) can
be shuffled as a single string.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cupel.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    expand_ranges,
    is_run_start,
)

NO_ID = np.iinfo(np.int64).max
# Windows hashed per batch. Positions must fit in 16 bits, and this size also fits the CPU cache.
WINDOW_BATCH_SIZE = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Byte ranges within a block. Each key packs a shard (high 32 bits) and a hash (low 32)."""

    starts: np.ndarray
    lengths: np.ndarray
    keys: np.ndarray

    def where(self, mask: np.ndarray) -> "Segments":
        """Filter the segments with a boolean mask."""
        return Segments(*(values[mask] for values in self))

    def followed_by(self, other: "Segments") -> "Segments":
        """Concatenate these segments with ``other``."""
        return Segments(*map(np.concatenate, zip(self, other)))


def pack_keys(shards: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Pack each shard id and the low 32 bits of the corresponding hash into a 64-bit key."""
    return shards.astype(np.int64) << 32 | hashes.astype(np.uint32)


class Block:
    """Concatenated row texts, in an order that is deterministic across passes and task retries."""

    def __init__(self, rows: pa.Table, window_size: int, shards: int):
        self.number = rows["block"][0].as_py()
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.doc_ids = self.rows["doc_id"].fill_null(NO_ID).to_numpy()
        self.data, self.offsets = from_binary_array(self.rows["text"].combine_chunks())
        self._window, self._shards = window_size, shards
        self._padded = np.concatenate([self.data, np.zeros(2 * window_size, np.uint8)])
        self._words = np.ndarray(len(self.data), "<u8", self._padded, strides=1)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the row containing each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def segments(self) -> Segments:
        """Return runs of windows that share a document and an anchor, keyed by that anchor."""
        anchor_bytes = max(8, self._window // 16 * 8)
        num_windows = len(self.data) - self._window + 1
        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.int64)]
        for batch_start in range(0, num_windows, WINDOW_BATCH_SIZE):
            batch_end = min(batch_start + WINDOW_BATCH_SIZE, num_windows)
            anchor_offsets = self._anchor_places(batch_start, batch_end, anchor_bytes)
            is_segment_start = is_run_start(anchor_offsets)
            row_start, row_end = np.searchsorted(self.offsets, [batch_start, batch_end])
            is_segment_start[self.offsets[row_start:row_end] - batch_start] = True
            start_indices = np.flatnonzero(is_segment_start)
            starts.append(batch_start + start_indices)
            anchors.append(batch_start + anchor_offsets[start_indices].astype(np.int64))
        starts = np.concatenate(starts)
        anchors = np.concatenate(anchors)
        remaining_bytes = self.offsets[self.row_of(starts) + 1] - starts
        lengths = np.minimum(
            np.diff(starts, append=num_windows) + self._window - 1, remaining_bytes
        )
        candidates = Segments(starts, lengths, self._keys(anchors, anchor_bytes))
        return candidates.where(lengths >= self._window)

    def single_windows(self, segments: Segments) -> Segments:
        """Split segments into one segment per window, keyed by the window's full text."""
        starts = expand_ranges(segments.starts, segments.lengths - self._window + 1)
        return Segments(
            starts, np.full_like(starts, self._window), self._keys(starts, self._window)
        )

    def texts(self, segments: Segments) -> pa.Array:
        """Return the bytes of each segment."""
        max_length = int(segments.lengths.max(initial=1))
        rows = np.lib.stride_tricks.sliding_window_view(self._padded, max_length)[
            segments.starts
        ]
        # Odd-indexed elements are the padding between one segment's end and the next one's start.
        offsets = lengths_to_offsets(
            np.column_stack([segments.lengths, max_length - segments.lengths]).ravel()
        )
        return to_binary_array(rows.ravel(), offsets).take(
            np.arange(0, 2 * len(rows), 2)
        )

    def _anchor_places(self, start: int, end: int, anchor_bytes: int) -> np.ndarray:
        """Return the anchor offset, relative to ``start``, of each window in ``[start, end)``."""
        words = self._words[start : end + self._window - 8].copy()
        num_candidates = len(words) - anchor_bytes + 8
        hashes = np.zeros(num_candidates, np.uint64)
        for offset in range(0, anchor_bytes, 8):
            hashes ^= words[offset : offset + num_candidates]
            hashes *= _HASH_MULTIPLIER
        hashes &= ~np.uint64(0xFFFF)
        hashes |= np.arange(num_candidates, dtype=np.uint64)
        # Compute a sliding minimum by doubling the span that each value covers.
        span = 1
        target_span = self._window - anchor_bytes + 1
        while span < target_span:
            shift = min(span, target_span - span)
            hashes = np.minimum(hashes[:-shift], hashes[shift:])
            span = span + shift
        return hashes.astype(np.uint16)

    def _keys(self, positions: np.ndarray, length: int) -> np.ndarray:
        hashes = np.zeros(len(positions), np.uint64)
        for offset in (*range(0, length - 8, 8), length - 8):
            hashes = (hashes ^ self._words[positions + offset]) * _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(29)
        return pack_keys(
            (hashes >> np.uint64(32)) * np.uint64(self._shards) >> np.uint64(32), hashes
        )

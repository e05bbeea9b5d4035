"""Suffix arrays over many short strings, using the two-stage sort of Itoh and Tanaka (1999).

The input text is a byte array of zero-terminated strings with no embedded zeros. Suffixes end at
the terminator, so equal suffixes of different strings tie and may appear in any order.
"""

from itertools import pairwise

import numpy as np

from cupel.llm.arrays import lengths_to_offsets, is_run_start

_ONES = np.uint64(0x0101010101010101)
_HIGH_BITS = np.uint64(0x8080808080808080)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offset of every suffix, in lexicographic order of the suffixes.

    Only suffixes whose first byte is smaller than the next byte are sorted directly; they fill the
    end of their first byte's bucket. A single scan of the buckets then induces the position of each
    remaining suffix from that of its successor.
    """
    is_direct = text == 0
    is_direct[:-1] |= text[:-1] < text[1:]
    bounds = lengths_to_offsets(np.bincount(text, minlength=256))
    suffix_array = np.empty(len(text), np.int64)
    suffix_array[: bounds[1]] = np.flatnonzero(text == 0)

    sorted_suffixes = _radix_sort_suffixes(
        text, np.flatnonzero(is_direct & (text != 0))
    )
    counts = np.bincount(text[sorted_suffixes], minlength=256)
    tails = bounds[1:] - counts
    suffix_array[
        np.repeat(tails - lengths_to_offsets(counts)[:-1], counts)
        + np.arange(len(sorted_suffixes))
    ] = sorted_suffixes

    # The byte before each suffix if that predecessor still has to be induced, otherwise zero.
    pending = np.roll(text * ~is_direct, 1)
    heads, tails[0] = bounds[:-1].tolist(), 0
    for byte in np.flatnonzero(np.diff(bounds)).tolist():
        _induce_from_bucket(
            suffix_array,
            pending,
            heads,
            byte,
            bounds[byte],
            tails[byte],
            bounds[byte + 1],
        )
    return suffix_array


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous one, up to ``limit``."""
    words = _read_uint64_windows(text)
    lcp = np.zeros(len(suffix_array), np.int64)
    active = np.arange(1, len(suffix_array))
    left = suffix_array[:-1]
    right = suffix_array[1:]
    for depth in range(0, limit, 8):
        left_words = words[left + depth]
        stop_bits = (left_words ^ words[right + depth]) | _zero_byte_mask(left_words)
        lcp[active] += np.bitwise_count(~stop_bits & (stop_bits - np.uint64(1))) >> 3
        matching = np.flatnonzero(stop_bits == 0)
        active = active[matching]
        left = left[matching]
        right = right[matching]
    return np.minimum(lcp, limit)


def _induce_from_bucket(suffix_array, pending, heads, byte, start, tail, end) -> None:
    """Append the predecessors of one bucket's suffixes to their own buckets, in order.

    A suffix that starts with a run of ``byte`` is induced from this same bucket. It is placed after
    the other induced suffixes if the run is followed by a smaller byte, and before the directly
    sorted ones if it is followed by a larger byte.
    """
    scanned = suffix_array[start : heads[byte]]
    while len(scanned := scanned[pending[scanned] == byte] - 1):
        suffix_array[heads[byte] : heads[byte] + len(scanned)] = scanned
        heads[byte] += len(scanned)
    scanned = suffix_array[tail:end]
    while byte and len(scanned := scanned[pending[scanned] == byte] - 1):
        tail -= len(scanned)
        suffix_array[tail : tail + len(scanned)] = scanned

    targets = pending[suffix_array[start:end]]
    indices = np.flatnonzero(targets > byte)
    indices = indices[np.argsort(targets[indices], kind="stable")]
    targets = targets[indices]
    induced = suffix_array[start + indices] - 1
    run_starts = np.flatnonzero(is_run_start(targets))
    run_bounds = pairwise([*run_starts.tolist(), len(targets)])
    for target, (low, high) in zip(targets[run_starts].tolist(), run_bounds):
        suffix_array[heads[target] : heads[target] + high - low] = induced[low:high]
        heads[target] += high - low


def _radix_sort_suffixes(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Sort suffixes by MSD radix sort, processing only those that are still tied on each pass."""
    words = _read_uint64_windows(text)
    active = np.arange(len(suffixes))
    tie_groups = np.zeros(len(suffixes), np.uint64)
    depth = 0
    while len(active):
        width = min(7, (64 - int(tie_groups[-1]).bit_length()) // 8)
        tied_suffixes = suffixes[active]
        keys = words[tied_suffixes + depth].byteswap() >> np.uint64(64 - 8 * width)
        keys |= tie_groups << np.uint64(8 * width)
        order = np.argsort(keys)
        suffixes[active], keys = tied_suffixes[order], keys[order]
        is_first = is_run_start(keys)
        still_tied = np.flatnonzero(
            ~(is_first & np.roll(is_first, -1)) & (keys.astype(np.uint8) != 0)
        )
        active = active[still_tied]
        tie_groups = np.cumsum(is_first[still_tied], dtype=np.uint64)
        depth += width
    return suffixes


def _read_uint64_windows(text: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every offset, zeroing bytes past the string terminator."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.ndarray(len(text), "<u8", padded, strides=1).copy()
    zero_masks = _zero_byte_mask(words)
    words &= zero_masks ^ (zero_masks - np.uint64(1))
    return words


def _zero_byte_mask(words: np.ndarray) -> np.ndarray:
    """Return masks whose lowest set bit is in each word's first zero byte, or 0 if it has none."""
    return (words - _ONES) & ~words & _HIGH_BITS

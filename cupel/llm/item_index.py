"""Search texts for exact and fuzzy matches of benchmark items.

Every text window with the same length as some item is a potential match. There are three stages:

1. Prefilter: a window that shares too few word n-grams with the items of its length cannot match
   and is skipped. This causes no false negatives and avoids embedding unrelated text.
2. Candidate generation: the remaining windows are embedded with CGK walks and looked up by their
   sampled signatures. The number of repetitions grows until randomly edited copies of the items
   are found at the target recall.
3. Verification: each item that a window collides with is checked by exact edit distance.

Two walks diverge permanently after too many edits, so a long item is indexed as several *pieces*.
At least one piece has an edit rate no higher than the full match, and maps back to the full item.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cupel.llm import cgk
from cupel.llm.arrays import merge_spans, lengths_to_offsets, expand_ranges
from cupel.llm.texts import TokenizedBlock

UNKNOWN_WORD_ID = -1
MAX_PIECE_WORDS = 62
SAMPLED_COORDINATES = 4
RECALL_TRIALS = 300
MAX_REPETITIONS = 1024
WALKS_PER_CALL = 1 << 16


class MatchConfig(NamedTuple):
    """Match thresholds and recall target for the item search.

    A match may differ by insertions, deletions and substitutions of up to ``max_edit_share`` of the
    item's words; case and punctuation are ignored. Exact matches are always found, and matches with
    the maximum number of edits are found at about ``target_recall``. Items shorter than
    ``min_words`` words are skipped because they would match by chance.
    """

    max_edit_share: float = 0.2
    target_recall: float = 0.97
    min_words: int = 8
    shard_bytes: int = 4 << 20
    seed: int = 0


class ItemIndex:
    """An index of the signatures of item pieces, grouped by piece length.

    Word ids are indices into ``vocabulary``. Texts to search are passed as a flat array of word
    ids, with ``UNKNOWN_WORD_ID`` for out-of-vocabulary words, and the offsets delimiting each text.
    """

    def __init__(self, items: pa.Table, matching: MatchConfig):
        items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
        tokens = TokenizedBlock(items["text"].combine_chunks())
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = tokens.values.unique()
        self._matching = matching
        self._symbols = tokens.numbers_in(self.vocabulary)
        self._item_offsets = tokens.first
        self._cut_pieces()
        self._gram = next(
            n for n in (3, 2, 1) if all(self._intact(s, n) > 0 for s in self._sizes)
        )
        self._index_grams()

        self.repetitions = 16
        self._index_signatures()
        while self._sizes and self._measure_recall() < matching.target_recall:
            if self.repetitions == MAX_REPETITIONS:
                raise ValueError(
                    "target_recall cannot be reached at this max_edit_share"
                )
            self.repetitions *= 2
            self._index_signatures()

    def copies(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield (text index, item index, edit distance, start, end) for each pair's best match."""
        for (text_idx, item_idx), starts in self._candidates(word_ids, offsets).items():
            pattern = self._words(item_idx, self._item_offsets)
            text_words = word_ids[offsets[text_idx] : offsets[text_idx + 1]]
            size = len(pattern)
            starts = np.array(starts) - offsets[text_idx]
            # A colliding window overlaps the match, but may start at a different position.
            regions = zip(
                *merge_spans(np.maximum(starts - 2 * size, 0), starts + 2 * size)
            )
            distance, end = min(
                (distance, low + end)
                for low, high in regions
                for distance, end in [
                    cgk.find_best_match(pattern, text_words[low:high].tolist())
                ]
            )
            if distance <= self._edits(size):
                reversed_words = text_words[max(end - size - distance, 0) : end][
                    ::-1
                ].tolist()
                yield text_idx, item_idx, distance, end - cgk.find_best_match(
                    pattern[::-1], reversed_words
                )[1], end

    def _candidates(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], list]:
        """Map each (text, item) pair to the starts of windows sharing a signature with the item."""
        candidates = defaultdict(list)
        batch_size = WALKS_PER_CALL // self.repetitions
        for size, all_starts in self._possible_windows(word_ids, offsets):
            walks, indexed_signatures, item_indices = self._tables[size]
            for batch_start in range(0, len(all_starts), batch_size):
                starts = all_starts[batch_start : batch_start + batch_size]
                text_indices = np.searchsorted(offsets, starts, "right") - 1
                positions = starts[:, None] + np.arange(size)
                in_bounds = positions < offsets[text_indices + 1, None]
                windows = np.where(
                    in_bounds, word_ids.take(positions, mode="clip"), UNKNOWN_WORD_ID
                )
                signatures = cgk.compute_signatures(walks, windows).ravel()
                low = np.searchsorted(indexed_signatures, signatures)
                hits = np.flatnonzero(
                    indexed_signatures.take(low, mode="clip") == signatures
                )
                counts = (
                    np.searchsorted(indexed_signatures, signatures[hits], "right")
                    - low[hits]
                )
                hit_windows = np.repeat(hits // self.repetitions, counts).tolist()
                for window_idx, item_idx in set(
                    zip(
                        hit_windows,
                        item_indices[expand_ranges(low[hits], counts)].tolist(),
                    )
                ):
                    candidates[int(text_indices[window_idx]), item_idx].append(
                        starts[window_idx]
                    )
        return candidates

    def _possible_windows(self, word_ids: np.ndarray, offsets: np.ndarray):
        """Yield each length and the starts of windows sharing enough n-grams with such pieces."""
        positions, hashes, text_indices = self._grams(word_ids, offsets)
        ngram_indices = np.searchsorted(self._gram_hashes, hashes)
        hits = np.flatnonzero(self._gram_hashes[ngram_indices] == hashes)
        length_masks = self._gram_marks[ngram_indices[hits]]
        for size in self._sizes:
            size_hits = hits[length_masks & (1 << size) != 0]
            last_hits = size_hits[self._intact(size, self._gram) - 1 :]
            first_hits = size_hits[: len(last_hits)]
            min_starts = np.maximum(
                positions[last_hits] + self._gram - size,
                offsets[text_indices[last_hits]],
            )
            fits_window = min_starts <= positions[first_hits]
            if fits_window.any():
                low, high = merge_spans(
                    min_starts[fits_window], positions[first_hits][fits_window] + 1
                )
                yield size, expand_ranges(low, high - low)

    def _grams(self, word_ids: np.ndarray, offsets: np.ndarray):
        """Return the position, hash and text index of each in-vocabulary n-gram within one text."""
        num_ngrams = max(len(word_ids) - self._gram + 1, 0)
        shifted = [word_ids[shift : shift + num_ngrams] for shift in range(self._gram)]
        positions = np.flatnonzero(reduce(np.minimum, shifted) != UNKNOWN_WORD_ID)
        text_indices = np.repeat(
            np.arange(len(offsets) - 1), np.diff(np.searchsorted(positions, offsets))
        )
        in_bounds = positions + self._gram <= offsets[text_indices + 1]
        positions = positions[in_bounds]
        hashes = np.zeros(in_bounds.sum(), np.int64)
        for column in shifted:
            hashes = hashes * len(self.vocabulary) + column[positions]
        return positions, hashes, text_indices[in_bounds]

    def _cut_pieces(self) -> None:
        item_lengths = np.diff(self._item_offsets)
        piece_counts = -(-item_lengths // MAX_PIECE_WORDS)
        item_indices = self._item_of_piece = np.repeat(
            np.arange(len(item_lengths), dtype=np.int32), piece_counts
        )
        relative_starts = (
            expand_ranges(np.zeros_like(piece_counts), piece_counts)
            * item_lengths[item_indices]
            // piece_counts[item_indices]
        )
        self._offsets = np.append(
            self._item_offsets[item_indices] + relative_starts, len(self._symbols)
        )
        self._lengths = np.diff(self._offsets)
        self._searched = np.flatnonzero(
            item_lengths[item_indices] >= self._matching.min_words
        )
        self._sizes = np.unique(self._lengths[self._searched]).tolist()

    def _index_grams(self) -> None:
        """Index each n-gram with a bitmask of the lengths of the pieces that contain it."""
        _, hashes, piece_indices = self._grams(self._symbols, self._offsets)
        unique_hashes, ngram_indices = np.unique(hashes, return_inverse=True)
        # Append a maximum-value sentinel so that every binary search returns a valid index.
        self._gram_hashes = np.append(unique_hashes, np.iinfo(np.int64).max)
        self._gram_marks = np.zeros(len(self._gram_hashes), np.int64)
        np.bitwise_or.at(
            self._gram_marks, ngram_indices, 1 << self._lengths[piece_indices]
        )

    def _index_signatures(self) -> None:
        self._tables = {}
        for size in self._sizes:
            piece_indices = self._searched[self._lengths[self._searched] == size]
            walks = cgk.generate_walks(
                size, self.repetitions, SAMPLED_COORDINATES, self._matching.seed
            )
            windows = self._symbols[
                self._offsets[piece_indices, None] + np.arange(size)
            ]
            signatures = cgk.compute_signatures(walks, windows).ravel()
            order = np.argsort(signatures)
            item_indices = self._item_of_piece[piece_indices[order // self.repetitions]]
            self._tables[size] = walks, signatures[order], item_indices

    def _measure_recall(self) -> float:
        """Estimate candidate recall on sampled pieces with the maximum number of random edits."""
        rng = np.random.default_rng(self._matching.seed)
        piece_indices = rng.choice(self._searched, RECALL_TRIALS)
        samples = [self._words(piece_idx, self._offsets) for piece_idx in piece_indices]
        for sample in samples:
            for num_deleted, num_inserted in rng.choice(
                [(1, 0), (1, 1), (0, 1)], self._edits(len(sample))
            ):
                position = rng.integers(len(sample))
                sample[position : position + num_deleted] = [
                    UNKNOWN_WORD_ID
                ] * num_inserted
        candidates = self._candidates(
            np.concatenate(samples), lengths_to_offsets(list(map(len, samples)))
        )
        return np.mean(
            [
                pair in candidates
                for pair in enumerate(self._item_of_piece[piece_indices].tolist())
            ]
        )

    def _words(self, index: int, offsets: np.ndarray) -> list[int]:
        return self._symbols[offsets[index] : offsets[index + 1]].tolist()

    def _edits(self, size: int) -> int:
        return int(size * self._matching.max_edit_share)

    def _intact(self, size: int, ngram_size: int) -> int:
        """Return the minimum number of a piece's n-grams in any match; an edit breaks at most n."""
        return size - ngram_size + 1 - ngram_size * self._edits(size)

"""Compact document fingerprints using b-bit one-permutation MinHash and built-in Spark functions.

Each word shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its
minimum hash (Li, Owen and Zhang, 2012). An empty bin is filled from the first non-empty bin in its
own random probe order, known as optimal densification (Shrivastava, 2017). Only the low bits of
each bin are stored, and comparisons correct for the resulting collisions (Li and König, 2010).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.expressions import bind_once

DIRECT_PROBES = 4


@dataclass(frozen=True)
class MinHashConfig:
    """Fingerprint parameters: ``bins`` values of ``bits`` bits each, packed into bigints."""

    shingle_words: int = 5
    bins: int = 128
    bits: int = 4

    def __post_init__(self):
        is_word_aligned = self.bits in (1, 2, 4, 8, 16) and self.bins * self.bits >= 64
        if self.shingle_words < 1 or self.bins.bit_count() != 1 or not is_word_aligned:
            raise ValueError(
                "bins and bits (to 16) must be powers of two that fill a bigint"
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute the text's fingerprint, ignoring case and the type and amount of whitespace.

        A text shorter than a shingle forms a single shingle. Null, empty and blank texts are equal.
        """
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\S+"), 0
        )
        min_hashes = bind_once(
            F.sort_array(bind_once(words, self._shingle_hashes)), self._bin_minima
        )
        return bind_once(bind_once(min_hashes, self._densified), self._packed)

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        low_bit_mask = sum(1 << shift for shift in range(0, 64, self.bits))
        low_bit_mask -= low_bit_mask >> 63 << 64

        def count_mismatched_bins(left_word: Column, right_word: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(left_word.bitwiseXOR(right_word), n)
                for n in range(self.bits)
            )
            return F.bit_count(reduce(_bitwise_or, shifted).bitwiseAND(low_bit_mask))

        mismatches_per_word = F.zip_with(left, right, count_mismatched_bins)
        num_mismatches = F.aggregate(
            mismatches_per_word, F.lit(0), lambda total, count: total + count
        )
        estimate = 1 - num_mismatches / (self.bins * (1 - 0.5**self.bits))
        return bind_once(
            estimate, lambda value: F.when(value < 0, 0.0).otherwise(value)
        )

    def _shingle_hashes(self, words: Column) -> Column:
        last_start = F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
        starts = F.sequence(F.lit(1), last_start)
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, self.shingle_words))
        )

    def _bin(self, value: Column) -> Column:
        """Return the zero-based bin index, which increases monotonically with the signed hash."""
        return (F.shiftright(value, 65 - self.bins.bit_length()) + self.bins // 2).cast(
            "int"
        )

    def _bins_since(
        self, sorted_hashes: Column, value: Column, index: Column
    ) -> Column:
        return self._bin(value) - F.coalesce(
            self._bin(F.get(sorted_hashes, index - 1)), F.lit(-1)
        )

    def _bin_minima(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda value, index: self._bins_since(sorted_hashes, value, index) > 0,
        )

    def _densified(self, min_hashes: Column) -> Column:
        def prepend_empty_bins(value: Column, index: Column) -> Column:
            gap = self._bins_since(min_hashes, value, index) - 1
            return F.concat(
                F.array_repeat(F.lit(None).cast("bigint"), gap), F.array(value)
            )

        def fill_bin(bin_values: Column, bin_index: Column) -> Column:
            probes = (
                self._bin(F.xxhash64(bin_index, F.lit(-n)))
                for n in range(1, DIRECT_PROBES + 1)
            )
            # Remaining probes are ranked by a hash of both bins, so empty bins need not be checked.
            ranked = F.transform(
                min_hashes,
                lambda v: F.struct(
                    F.xxhash64(bin_index, self._bin(v)), v.alias("value")
                ),
            )
            candidates = [
                *(F.get(bin_values, probe) for probe in probes),
                F.array_min(ranked)["value"],
            ]
            # Rehash, or bins filled from the same source bin would have correlated collisions.
            return F.coalesce(
                F.get(bin_values, bin_index),
                F.xxhash64(F.coalesce(*candidates), bin_index),
            )

        bin_indices = F.sequence(F.lit(0), F.lit(self.bins - 1))
        return bind_once(
            F.flatten(F.transform(min_hashes, prepend_empty_bins)),
            lambda bin_values: F.transform(
                bin_indices, lambda bin_index: fill_bin(bin_values, bin_index)
            ),
        )

    def _packed(self, values: Column) -> Column:
        bins_per_word = 64 // self.bits
        zero = F.lit(0).cast("bigint")

        def append_bits(acc: Column, value: Column) -> Column:
            return _bitwise_or(
                F.shiftleft(acc, self.bits), value.bitwiseAND(2**self.bits - 1)
            )

        return F.transform(
            F.sequence(F.lit(1), F.lit(self.bins), F.lit(bins_per_word)),
            lambda start: F.aggregate(
                F.slice(values, start, bins_per_word), zero, append_bits
            ),
        )


def fingerprint_documents(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id`` and the full-text ``fingerprint`` per row, in one scan with no shuffle.

    Identical texts have identical fingerprints, null text is treated as empty, and fingerprint size
    is independent of text length. Duplicate rows and null ids are preserved, and an empty input
    returns no rows.
    """
    return docs.select("doc_id", config.fingerprint(F.col("text")).alias("fingerprint"))


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    hex_words = F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0"))
    return F.lower(F.array_join(hex_words, ""))


def _bitwise_or(left: Column, right: Column) -> Column:
    return left.bitwiseOR(right)

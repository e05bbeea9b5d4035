"""Edit distance between sequences: a locality-sensitive hash and an exact computation.

Uses the CGK embedding of Chakraborty, Goldenberg and Koucký (2016). A pointer walks along the
sequence; each step emits the current symbol, then advances or stays based on a random bit derived
from the step and the symbol. Two walks misaligned by an edit move independently until they
realign, so a small edit distance becomes a small Hamming distance. Sampling a few coordinates of
the output then gives a locality-sensitive hash.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# A walk needs two steps per symbol on average.
STEPS_PER_SYMBOL = 2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class RandomWalks(NamedTuple):
    """Independent repetitions of the random walk for sequences of a fixed length."""

    coins: (
        np.ndarray
    )  # (step, repetition): odd multiplier; the product's top bit decides the move
    sampled: (
        np.ndarray
    )  # (step, repetition): whether this coordinate is part of the signature


def generate_walks(
    length: int, num_repetitions: int, num_samples: int, seed: int
) -> RandomWalks:
    """Generate random walks, each sampled once in each of ``num_samples`` equal output segments."""
    rng = np.random.default_rng([seed, length])
    num_steps = STEPS_PER_SYMBOL * length
    sample_mask = np.zeros((num_steps, num_repetitions), bool)
    positions = (
        (np.arange(num_samples)[:, None] + rng.random((num_samples, num_repetitions)))
        * num_steps
        / num_samples
    )
    sample_mask[positions.astype(int), np.arange(num_repetitions)] = True
    return RandomWalks(
        rng.integers(1 << 32, size=sample_mask.shape, dtype=np.uint32) | 1, sample_mask
    )


def compute_signatures(walks: RandomWalks, windows: np.ndarray) -> np.ndarray:
    """Hash the sampled walk output: (window, position) symbols to (window, repetition) hashes."""
    (num_windows, length), (num_steps, num_repetitions) = (
        windows.shape,
        walks.coins.shape,
    )
    # A walk that passes the end of its window reads zero padding, which represents no symbol.
    padded = np.zeros((num_windows, num_steps), np.uint32)
    padded[:, :length] = (windows + 2).astype(
        np.uint64
    ) * _HASH_MULTIPLIER >> np.uint64(32)
    pointers = np.tile(np.arange(num_windows) * num_steps, (num_repetitions, 1))
    hashes = np.tile(
        np.arange(1, num_repetitions + 1, dtype=np.uint64)[:, None] * _HASH_MULTIPLIER,
        num_windows,
    )
    for multipliers, sample_mask in zip(*walks):
        emitted = padded.take(pointers)
        hashes[sample_mask] = (
            hashes[sample_mask] ^ emitted[sample_mask]
        ) * _HASH_MULTIPLIER
        emitted *= multipliers[:, None]
        emitted >>= 31
        pointers += emitted
    return hashes.T


def find_best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the pattern's minimum edit distance to any substring, and the first such match's end.

    Uses Myers' bit-parallel algorithm (1999), computing one DP column per symbol of the text.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best

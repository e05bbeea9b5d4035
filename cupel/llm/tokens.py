"""Batched byte-level BPE tokenization that encodes each distinct word only once."""

import codecs
import os
import re
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from cupel.llm.arrays import to_binary_array, from_binary_array

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_DTYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 32 << 20

# Latin, Greek or Cyrillic letters after an optional space. The pre-tokenizer never splits these.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-џ]+$"
_PUNCTUATION = '!"#$%&()*+,.:;=?@'


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a byte-level BPE tokenizer, defaulting to the one in the ``TOKENIZER_DIR`` directory."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    )
    if (
        not is_byte_level
        or pre_tokenizer.add_prefix_space
        or tokenizer.normalizer is not None
    ):
        raise ValueError(
            "only byte-level tokenizers that leave the text as it is are supported"
        )
    for added_token in tokenizer.get_added_tokens_decoder().values():
        is_ambiguous = re.search(
            rf"[\s{_PUNCTUATION}]|{_PLAIN_WORD_PATTERN}", added_token.content
        )
        if is_ambiguous or added_token.lstrip or added_token.rstrip:
            raise ValueError(
                f"the added token {added_token.content!r} could be taken for words"
            )
    return tokenizer


class WordEncoder:
    """Caching encoder whose ids match ``tokenizer.encode(text, add_special_tokens=False)``.

    Texts are split only where the pre-tokenizer always splits, so concatenating the token ids of
    the words gives those of the text. Encoded words are cached up to ``MAX_CACHE_BYTES``.
    """

    def __init__(self):
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(
        self, tokenizer: Tokenizer, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        data, offsets = from_binary_array(texts)
        boundaries = _find_safe_boundaries(data, offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = from_binary_array(
            self._look_up(tokenizer, words.dictionary).take(words.indices)
        )
        return (
            ids.view(TOKEN_DTYPE),
            id_offsets[np.searchsorted(boundaries, offsets)] // TOKEN_DTYPE.itemsize,
        )

    def _look_up(self, tokenizer: Tokenizer, distinct_words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            # Evict the newer half, since the words cached first tend to be the most frequent.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        match_indices = pc.index_in(self._words, value_set=distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = np.flatnonzero(
            match_indices.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = distinct_words.take(cache_misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays(
            [self._ids, _bpe_encode_words(tokenizer, new_words)]
        )
        return self._ids.take(cache_indices)


def _bpe_encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Return each word's token ids as bytes. Plain words skip pre-tokenization for speed."""
    bpe_tokenize = tokenizer.model.tokenize
    alphabet = _byte_alphabet()
    plain_mask = pc.match_substring_regex(
        words.view(pa.large_string()), _PLAIN_WORD_PATTERN
    )
    ids, id_offsets = [], [0]
    for word, is_plain in zip(
        np.asarray(words).tolist(), np.asarray(plain_mask).tolist()
    ):
        if is_plain:
            ids += [
                token.id
                for token in bpe_tokenize(
                    codecs.charmap_decode(word, None, alphabet)[0]
                )
            ]
        else:
            ids += tokenizer.encode(
                word.decode(errors="replace"), add_special_tokens=False
            ).ids
        id_offsets.append(len(ids))
    return to_binary_array(
        np.array(ids, TOKEN_DTYPE).view(np.uint8),
        np.array(id_offsets) * TOKEN_DTYPE.itemsize,
    )


def _byte_alphabet() -> str:
    """Map each byte to a character: itself if visible, otherwise the next one from U+0100 up."""
    fallback_code_points = count(0x100)
    return "".join(
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(fallback_code_points)
        )
        for byte in range(256)
    )


def _find_safe_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that are token boundaries in any context.

    These occur at the start and end of each text, before whitespace that follows non-whitespace,
    after an isolated newline, and between a Latin letter and a ``_PUNCTUATION`` character.
    """
    is_ascii = (data > ord(" ")) & (data < 0x7F)
    is_newline = data == ord("\n")
    # No two-byte character at or above U+00C0 is whitespace.
    is_two_byte_lead = (data >= 0xC3) & (data <= 0xDF)
    ends_visible = is_ascii | np.roll(is_two_byte_lead, 1)
    # Setting bit 0x20 folds case and maps the multiplication sign to the division sign.
    case_folded = data | 0x20
    ends_letter = (case_folded >= ord("a")) & (case_folded <= ord("z"))
    ends_letter |= np.roll(data == 0xC3, 1) & (case_folded != 0xB7)
    punctuation_table = bytes(byte in _PUNCTUATION.encode() for byte in range(256))
    is_punctuation = np.frombuffer(data.tobytes().translate(punctuation_table), bool)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible[:-1] & ((data == ord(" ")) | is_newline)[1:]
    is_boundary[1:-1] |= ends_letter[:-1] & is_punctuation[1:]
    is_boundary[2:-1] |= (
        ends_visible[:-2] & is_newline[1:-1] & (is_ascii | is_two_byte_lead)[2:]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)

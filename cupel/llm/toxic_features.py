"""Dense feature extraction for toxicity classification."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cupel.llm.texts import WORD_TRANSLATION_TABLE, TokenizedBlock

# Common abusive English terms. Corpus-specific terms, in any language, are learned from labels.
LEXICONS = {
    "insult": """
        clown coward creep disgusting dumb fool freak idiot idiots imbecile jerk loser losers moron
        morons pathetic scum stupid trash ugly useless worthless""",
    "profanity": "asshole bastard bitch bullshit crap damn fuck fucked fucking piss shit",
    "threat": "choke destroy hurt kill murder punch shoot stab strangle",
}
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself u ur du dich dir dein deine tu toi vous votre tú usted"
)

# Symbols substituted for letters to evade filters. An asterisk masks any single letter.
LOOKALIKES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
MIN_TOXIC_EXAMPLES = 2
MIN_TOXIC_SHARE = 0.7
NEAR_WORDS = 5
PASSAGE_WORDS = 50

_OBFUSCATION_BYTES = ("".join(LOOKALIKES) + "*").encode()
_LOOKALIKE_BYTE_MAP = dict(
    zip(_OBFUSCATION_BYTES, ("".join(LOOKALIKES.values()) + "*").encode())
)
_DEOBFUSCATION_TABLE = bytes(
    _LOOKALIKE_BYTE_MAP.get(byte, WORD_TRANSLATION_TABLE[byte]) for byte in range(256)
)

_LOWER = 1
_UPPER = 2
_DISGUISE = 4
_EMPHASIS = 8
_PUNCTUATION = 16
_BYTE_CLASS_TABLE = bytes(
    _LOWER * byte.islower()
    | _UPPER * byte.isupper()
    | _DISGUISE * (byte in _OBFUSCATION_BYTES)
    | _EMPHASIS * (byte in b"!?")
    | _PUNCTUATION * (b" " < byte < b"\x7f" and not byte.isalnum())
    for byte in (bytes([code]) for code in range(256))
)


class LearnedLexicon(NamedTuple):
    """Words that occur mostly in toxic examples, with their toxic and clean example counts.

    The ``proven`` words are used as a lexicon. The rest are candidates that may be due to chance.
    """

    words: Sequence[bytes] = ()
    toxic: Sequence[int] = ()
    clean: Sequence[int] = ()
    proven: Sequence[bytes] = ()


def deobfuscate_words(texts: pa.Array) -> TokenizedBlock:
    """Tokenize the texts, replacing look-alike symbols with the letters they represent."""
    return TokenizedBlock(texts, _DEOBFUSCATION_TABLE)


def features(
    texts: pa.Array, lexicon: LearnedLexicon, training_labels: np.ndarray | None = None
) -> dict[str, np.ndarray]:
    """Compute each feature for every text, without truncation.

    Pass ``training_labels`` for the examples the lexicon was learned from. This enables
    leave-one-out counts, so candidate words appear no more predictive than they are on unseen text.
    """
    words = deobfuscate_words(texts)
    lexicons = {
        name: list(_generate_masked_variants(terms)) for name, terms in LEXICONS.items()
    }
    lexicons |= {"learned": lexicon.proven, "you": SECOND_PERSON.encode().split()}
    lexicon_positions = _find_lexicon_positions(words, lexicons)
    candidate_positions = _find_candidate_positions(words, lexicon, training_labels)
    pronoun_positions = lexicon_positions.pop("you")
    hits = np.unique(np.concatenate(list(lexicon_positions.values())))
    text_indices = words.text_of(hits)
    word_counts = np.maximum(np.diff(words.first), 1)

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, words.first))

    def max_per_text(values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(texts))
        np.maximum.at(result, text_indices, values)
        return result

    proximity = _second_person_proximity(hits, pronoun_positions, words)
    passage_ends = np.minimum(hits + PASSAGE_WORDS, words.first[text_indices + 1])
    return {
        "words": np.diff(words.first),
        **{
            f"{name}_density": count_per_text(positions) / word_counts
            for name, positions in lexicon_positions.items()
        },
        "suspects": count_per_text(candidate_positions),
        "suspect_density": count_per_text(candidate_positions) / word_counts,
        "hits": count_per_text(hits),
        "hit_density": count_per_text(hits) / word_counts,
        "hits_in_one_passage": max_per_text(
            np.searchsorted(hits, passage_ends) - np.arange(len(hits))
        ),
        "second_person_density": count_per_text(pronoun_positions) / word_counts,
        "second_person_closeness": max_per_text(proximity),
        "addressed_hits": count_per_text(hits[proximity >= 1 / NEAR_WORDS]),
        "spaced_letter_rate": count_per_text(_find_spaced_letters(words)) / word_counts,
        **_byte_rates(words),
    }


def _generate_masked_variants(terms: str) -> Iterator[bytes]:
    """Yield each word unmasked, with one inner letter masked, and with all inner letters masked."""
    for word in terms.encode().split():
        yield from (word, word[:1] + b"*" * (len(word) - 2) + word[-1:])
        yield from (word[:i] + b"*" + word[i + 1 :] for i in range(1, len(word) - 1))


def _find_lexicon_positions(
    words: TokenizedBlock, lexicons: dict[str, Sequence[bytes]]
) -> dict[str, np.ndarray]:
    """Return the word positions that match each lexicon, looking up all lexicons in one pass."""
    vocabulary = pa.array(
        [word for terms in lexicons.values() for word in terms], pa.large_binary()
    )
    positions = np.flatnonzero(pc.is_in(words.values, value_set=vocabulary))
    matched_words = words.values.take(positions)
    return {
        name: positions[
            np.flatnonzero(
                pc.is_in(matched_words, value_set=pa.array(terms, pa.large_binary()))
            )
        ]
        for name, terms in lexicons.items()
    }


def _find_candidate_positions(
    words: TokenizedBlock, lexicon: LearnedLexicon, training_labels: np.ndarray | None
) -> np.ndarray:
    word_ids = words.numbers_in(pa.array(lexicon.words, pa.large_binary()))
    positions = np.flatnonzero(word_ids >= 0)
    toxic, clean = (
        np.array(counts, int)[word_ids[positions]]
        for counts in (lexicon.toxic, lexicon.clean)
    )
    if training_labels is not None:
        is_toxic = training_labels[words.text_of(positions)]
        toxic, clean = toxic - is_toxic, clean - ~is_toxic
    return positions[
        (toxic >= MIN_TOXIC_EXAMPLES) & (toxic > MIN_TOXIC_SHARE * (toxic + clean))
    ]


def _second_person_proximity(
    hits: np.ndarray, pronoun_positions: np.ndarray, words: TokenizedBlock
) -> np.ndarray:
    """Return each hit's inverse distance to its text's nearest second-person pronoun, 0 if none."""
    if not len(pronoun_positions):
        return np.zeros(len(hits))
    neighbours = pronoun_positions.take(
        np.searchsorted(pronoun_positions, hits) + [[-1], [0]], mode="clip"
    )
    same_text = words.text_of(neighbours) == words.text_of(hits)
    return (same_text / np.maximum(abs(neighbours - hits), 1)).max(0)


def _find_spaced_letters(words: TokenizedBlock) -> np.ndarray:
    """Return the start positions of three consecutive single-letter words in the same text."""
    is_single_letter = words.lengths == 1
    starts = np.flatnonzero(
        is_single_letter[:-2] & is_single_letter[1:-1] & is_single_letter[2:]
    )
    return starts[words.text_of(starts) == words.text_of(starts + 2)]


def _byte_rates(words: TokenizedBlock) -> dict[str, np.ndarray]:
    raw = words.raw
    byte_classes = np.frombuffer(
        words.raw.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8
    )
    is_letter = byte_classes & (_LOWER | _UPPER) != 0
    is_obfuscated = byte_classes & _DISGUISE != 0
    masks = {
        "capital_rate": byte_classes == _UPPER,
        "shouting_rate": byte_classes[1:] & byte_classes[:-1] == _UPPER,
        "punctuation_rate": byte_classes & _PUNCTUATION != 0,
        "emphasis_rate": byte_classes & _EMPHASIS != 0,
        "disguised_letter_rate": is_letter[:-2]
        & is_obfuscated[1:-1]
        & (is_letter[2:] | is_obfuscated[2:]),
        "stretched_letter_rate": is_letter[2:]
        & (raw[2:] == raw[1:-1])
        & (raw[2:] == raw[:-2]),
    }
    offsets = words.text_offsets
    return {
        name: np.diff(np.searchsorted(np.flatnonzero(mask), offsets)) / np.diff(offsets)
        for name, mask in masks.items()
    }

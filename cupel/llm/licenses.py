"""Find licence names and notices in documents with one generalised suffix automaton.

Streaming a text's words through the automaton gives the longest match against any licence ending at
each word. Long matches that appear in the same order in the text and a template are chained, so a
notice is recognised even if its names, years or clauses differ. The automaton is built only from
the reference texts and is shipped in the task closure; the scan needs no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cupel.llm.license_texts import LICENSE_NAMES, LICENSE_TEMPLATES
from cupel.llm.suffix_automaton import SuffixAutomaton
from cupel.llm.texts import TokenizedBlock, select_id_and_text, map_blocks, split_words

MIN_MATCH_WORDS = 3
MAX_GAP_WORDS = 25
# Templates up to this length must match in full, as a partial match is not distinctive enough.
SHORT_TEMPLATE_WORDS = 12
NAME_SCORE = 0.5

_RESULT_SCHEMA = """doc_id BIGINT, n_words BIGINT,
    mentions ARRAY<STRUCT<word: BIGINT, label: STRING>>,
    notices ARRAY<STRUCT<start_word: BIGINT, end_word: BIGINT, label: STRING,
        template_start: BIGINT, template_end: BIGINT, coverage: DOUBLE>>,
    score DOUBLE"""


class _MatchChain(NamedTuple):
    """One or more matches that appear in the same order in a text and a template."""

    covered: int
    start: int
    end: int
    template_start: int
    template_end: int


def scan_licenses(
    docs: DataFrame,
    names: Sequence[tuple[str, str]] = LICENSE_NAMES,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Scan each document for licence names and notices.

    Returns ``doc_id``, ``n_words``, ``mentions``, ``notices`` and a ``score`` from 0 to 1.
    ``mentions`` lists every occurrence of one of the ``names``. ``notices`` lists the half-open
    word spans that cover at least ``min_coverage`` of one of the ``templates``, with the matching
    template span. Overlapping notices are resolved by most matched words, then highest coverage,
    then template order. The score is the highest coverage, and at least ``NAME_SCORE`` if a licence
    is mentioned by name.

    Null and empty texts have no words and score 0, and very long texts are scanned in full.
    Duplicate rows and null ids each produce their own row, and empty input returns no rows.
    """
    scanner = _LicenseScanner(names, templates, min_coverage)
    return map_blocks(select_id_and_text(docs), scanner.scan, _RESULT_SCHEMA)


class _LicenseScanner:
    def __init__(self, names, templates, min_coverage: float):
        word_to_id: dict[bytes, int] = {}
        self._names, self._templates = (
            [
                (
                    label,
                    [
                        word_to_id.setdefault(word, len(word_to_id))
                        for word in split_words(text)
                    ],
                )
                for label, text in texts
            ]
            for texts in (names, templates)
        )
        if any(not name for _, name in self._names) or any(
            len(template) < MIN_MATCH_WORDS for _, template in self._templates
        ):
            raise ValueError(
                f"a name needs a word, and a template {MIN_MATCH_WORDS} words"
            )
        sequences = [symbols for _, symbols in self._names + self._templates]
        self._min_coverage = min_coverage
        self._vocabulary = pa.array(list(word_to_id), pa.large_binary())
        self._pairs = np.unique(
            [a * len(word_to_id) + b for s in sequences for a, b in pairwise(s)]
        )
        self._automaton = SuffixAutomaton(sequences)
        self._names_at = self._find_names()
        self._ends_at = self._find_template_ends()

    def _find_names(self) -> list[list[tuple[int, str]]]:
        """Return, per state, the (length, label) of each name that ends its longest substring."""
        names_by_state = defaultdict(list)
        for label, symbols in self._names:
            *_, (state, length) = self._automaton.matching_statistics(symbols)
            names_by_state[state].append((length, label))
        return [
            [
                name
                for suffix in self._automaton.suffixes(state)
                for name in names_by_state[suffix]
            ]
            for state in range(len(self._automaton.moves))
        ]

    def _find_template_ends(self) -> dict[int, list[tuple[int, int]]]:
        """Map states of at least ``MIN_MATCH_WORDS`` words to (template index, end) pairs."""
        ends_by_state = defaultdict(list)
        for template_idx, (_, symbols) in enumerate(self._templates):
            for end, (state, _) in enumerate(
                self._automaton.matching_statistics(symbols), 1
            ):
                for suffix in self._automaton.suffixes(state):
                    if self._automaton.longest[suffix] >= MIN_MATCH_WORDS:
                        ends_by_state[suffix].append((template_idx, end))
        return dict(ends_by_state)

    def scan(self, block: pa.RecordBatch):
        words = TokenizedBlock(block["text"])
        symbols = words.numbers_in(self._vocabulary)
        mentions = [[] for _ in range(len(block))]
        matches = [{} for _ in range(len(block))]
        for doc_idx, start, end in self._stretches(symbols, words):
            statistics = self._automaton.matching_statistics(
                symbols[start:end].tolist()
            )
            for match_end, (state, length) in enumerate(
                statistics, start - int(words.first[doc_idx]) + 1
            ):
                for name_length, label in self._names_at[state]:
                    if name_length <= length:
                        mentions[doc_idx].append((match_end - name_length, label))
                if length >= MIN_MATCH_WORDS:
                    self._note_matches(matches[doc_idx], match_end, state, length)

        notices = [
            self._notices(doc_matches) if doc_matches else [] for doc_matches in matches
        ]
        scores = [
            max(
                [
                    NAME_SCORE * bool(doc_mentions),
                    *(notice[-1] for notice in doc_notices),
                ]
            )
            for doc_mentions, doc_notices in zip(mentions, notices)
        ]
        return (
            block["doc_id"],
            np.diff(words.first),
            list(map(sorted, mentions)),
            notices,
            scores,
        )

    def _stretches(
        self, symbols: np.ndarray, words: TokenizedBlock
    ) -> Iterator[tuple[int, int, int]]:
        """Return (document index, start, end) for each word span that could contain a match.

        A match cannot cross a bigram that occurs in no licence, so streaming only the spans between
        such bigrams gives the same matching statistics as streaming the full text.
        """
        bigram_starts = np.flatnonzero(np.minimum(symbols[:-1], symbols[1:]) >= 0)
        bigrams = (
            symbols[bigram_starts].astype(np.int64) * len(self._vocabulary)
            + symbols[bigram_starts + 1]
        )
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[bigram_starts[np.isin(bigrams, self._pairs)] + 1] = False
        is_boundary[words.first] = True
        bounds = np.flatnonzero(is_boundary)
        is_candidate = np.diff(bounds) >= MIN_MATCH_WORDS
        name_starts = np.flatnonzero(
            np.isin(symbols, [name[0] for _, name in self._names])
        )
        is_candidate[np.searchsorted(bounds, name_starts, "right") - 1] = True
        starts = bounds[:-1][is_candidate]
        ends = bounds[1:][is_candidate]
        return zip(words.text_of(starts).tolist(), starts.tolist(), ends.tolist())

    def _note_matches(self, matches: dict, end: int, state: int, length: int) -> None:
        """Record or extend a match for each template position matching the text up to ``end``."""
        seen = set()
        for suffix in self._automaton.suffixes(state):
            match_length = min(length, self._automaton.longest[suffix])
            for occurrence in self._ends_at.get(suffix, ()):
                if occurrence not in seen:
                    seen.add(occurrence)
                    matches[
                        occurrence[0], end - match_length, occurrence[1] - match_length
                    ] = match_length

    def _notices(self, matches: dict[tuple[int, int, int], int]) -> list[tuple]:
        matches_by_template = defaultdict(list)
        for (template_idx, start, template_start), length in matches.items():
            matches_by_template[template_idx].append(
                _MatchChain(
                    length,
                    start,
                    start + length,
                    template_start,
                    template_start + length,
                )
            )
        candidates = []
        for template_idx, template_matches in matches_by_template.items():
            length = len(self._templates[template_idx][1])
            min_words = max(
                self._min_coverage * length, min(length, SHORT_TEMPLATE_WORDS)
            )
            chains = (
                chain
                for chain in _find_best_chains(template_matches)
                if chain.covered >= min_words
            )
            candidates += [
                (-chain.covered, length, template_idx, chain) for chain in chains
            ]

        notices, used_positions = [], set()
        for _, length, template_idx, (covered, start, end, *template_span) in sorted(
            candidates
        ):
            if used_positions.isdisjoint(range(start, end)):
                used_positions.update(range(start, end))
                label = self._templates[template_idx][0]
                notices.append((start, end, label, *template_span, covered / length))
        return sorted(notices)


def _find_best_chains(matches: list[_MatchChain]) -> list[_MatchChain]:
    """Return the highest-coverage chain ending at each match against a single template."""
    chains: list[_MatchChain] = []
    for match in sorted(matches, key=lambda match: match.end):
        best = match
        for chain in reversed(chains):
            if match.start - chain.end > MAX_GAP_WORDS:
                break
            gain = min(
                match.covered,
                match.end - chain.end,
                match.template_end - chain.template_end,
            )
            within_max_gap = match.template_start - chain.template_end <= MAX_GAP_WORDS
            if within_max_gap and gain > 0 and chain.covered + gain > best.covered:
                best = chain._replace(
                    covered=chain.covered + gain,
                    end=match.end,
                    template_end=match.template_end,
                )
        chains.append(best)
    return chains

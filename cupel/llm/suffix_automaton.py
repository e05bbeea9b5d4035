"""Generalized suffix automaton over multiple sequences (Blumer et al., 1987)."""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Minimal automaton that accepts every substring of the input sequences.

    Each state represents the substrings that share a set of end positions, and ``longest`` is their
    maximum length. Its suffix ``link`` points to the state of their longest suffix that also ends
    at other positions.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link: list[int | None] = [None]
        self.longest = [0]
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = self._extend(state, symbol)

    def matching_statistics(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each symbol."""
        state, length = ROOT, 0
        for symbol in symbols:
            while state != ROOT and symbol not in self.moves[state]:
                state = self.link[state]
                length = self.longest[state]
            if symbol in self.moves[state]:
                state = self.moves[state][symbol]
                length = length + 1
            yield state, length

    def suffixes(self, state: int | None) -> Iterator[int]:
        """Yield ``state`` and each state along its suffix links, ending with the root."""
        while state is not None:
            yield state
            state = self.link[state]

    def _extend(self, last_state: int, symbol: int) -> int:
        if symbol in self.moves[last_state]:
            return self._exact_target(last_state, symbol)
        new_state = self._add({}, ROOT, self.longest[last_state] + 1)
        for state in self.suffixes(last_state):
            if symbol in self.moves[state]:
                self.link[new_state] = self._exact_target(state, symbol)
                break
            self.moves[state][symbol] = new_state
        return new_state

    def _exact_target(self, source: int, symbol: int) -> int:
        """Return a transition's target, cloning it first if it also represents longer substrings."""
        target = self.moves[source][symbol]
        if self.longest[target] == self.longest[source] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.link[target], self.longest[source] + 1
        )
        self.link[target] = clone
        for state in self.suffixes(source):
            if self.moves[state].get(symbol) != target:
                break
            self.moves[state][symbol] = clone
        return clone

    def _add(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1

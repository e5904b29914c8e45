"""A generalised suffix automaton that recognises every substring of a set of sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """A suffix automaton whose states represent substrings with the same set of end positions.

    ``longest[state]`` is the length of the state's longest substring. There are fewer than two
    states per symbol, and matching is linear in the text length for any number of sequences.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]) -> None:
        self.longest = [0]
        self._links = [-1]
        self._moves: list[dict[int, int]] = [{}]
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = self._extend(state, symbol)

    def matching_statistics(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each symbol."""
        transitions, state, length = self._moves, 0, 0
        for symbol in symbols:
            while state and symbol not in transitions[state]:
                state = self._links[state]
                length = self.longest[state]
            if symbol in transitions[state]:
                state = transitions[state][symbol]
                length = length + 1
            yield state, length

    def suffix_states(self, state: int, min_length: int) -> Iterator[int]:
        """Yield ``state`` and its suffix-link ancestors down to ``min_length`` (must be > 0)."""
        while self.longest[state] >= min_length:
            yield state
            state = self._links[state]

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.longest.append(max_length)
        self._links.append(suffix_link)
        self._moves.append(transitions)
        return len(self.longest) - 1

    def _extend(self, state: int, symbol: int) -> int:
        if symbol in self._moves[state]:
            return self._exact_successor(state, symbol)
        new_state = self._add_state(self.longest[state] + 1, 0, {})
        while state >= 0 and symbol not in self._moves[state]:
            self._moves[state][symbol] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_successor(state, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the successor of length ``longest[state] + 1``, cloning a state if needed."""
        target = self._moves[state][symbol]
        length = self.longest[state] + 1
        if self.longest[target] == length:
            return target
        clone = self._add_state(length, self._links[target], dict(self._moves[target]))
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(symbol) == target:
            self._moves[state][symbol] = clone
            state = self._links[state]
        return clone

"""A generalized, word-level suffix automaton over multiple items.

It recognizes every contiguous word sequence in any item. While scanning a document, it tracks the longest match
ending at each word, in constant time per word regardless of the number of items.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Automaton built from `(item_id, words, threshold)` tuples. A match needs at least `threshold` words."""

    def __init__(self, items: Sequence[tuple[Hashable, Sequence[int], int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        for _, words, _ in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.shortest_limit = min((threshold for *_, threshold in items), default=1)
        # A window is an n-gram whose length is its item's threshold. `names[window_id]` holds the matching item IDs.
        self.names: list[set] = []
        self.windows = self._mark_windows(items)

    def walk(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        transitions = self.moves
        suffix_links = self.links
        lengths = self.lengths
        state = length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            state = transitions[state].get(word, 0)
            length = length + 1 if state else 0
            yield state, length

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield each window occurrence's start, end and ID, and the length of the longest match ending there."""
        for end, (state, length) in enumerate(self.walk(words), 1):
            for size, window_id in self.windows[state]:
                if size <= length:
                    yield end - size, end, window_id, length

    def _add_state(
        self, length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.lengths.append(length)
        self.links.append(suffix_link)
        self.moves.append(transitions)
        return len(self.moves) - 1

    def _extend(self, state: int, word: int) -> int:
        if word in self.moves[state]:
            return self._exact_successor(state, word)
        new_state = self._add_state(self.lengths[state] + 1, 0, {})
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the successor of `state` on `word` that is exactly one word longer, cloning a state if needed."""
        target = self.moves[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add_state(
            self.lengths[state] + 1, self.links[target], dict(self.moves[target])
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _mark_windows(
        self, items: Sequence[tuple[Hashable, Sequence[int], int]]
    ) -> list[tuple]:
        """Return, for each state, the sizes and IDs of the windows that can be suffixes of its word sequences."""
        direct_windows: dict[int, dict[int, int]] = {}
        for item_id, words, threshold in items:
            state = 0
            for position, word in enumerate(words, 1):
                state = self.moves[state][word]
                while self.lengths[self.links[state]] >= threshold:
                    state = self.links[state]
                if position >= threshold:
                    window_id = direct_windows.setdefault(state, {}).setdefault(
                        threshold, len(self.names)
                    )
                    if window_id == len(self.names):
                        self.names.append(set())
                    self.names[window_id].add(item_id)
        windows: list[tuple] = [()] * len(self.moves)
        for state in sorted(range(1, len(self.moves)), key=self.lengths.__getitem__):
            windows[state] = windows[self.links[state]] + tuple(
                direct_windows.get(state, {}).items()
            )
        return windows

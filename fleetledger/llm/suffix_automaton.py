"""A generalised suffix automaton over words: the minimal automaton that accepts every substring of every item."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

Words = Sequence[bytes]


class WindowAutomaton:
    """Matches word windows from the indexed items against a stream of words.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. Each distinct
    window has an integer id, and `items_of` maps it to the ids of the items containing that window.
    """

    def __init__(self, items: Iterable[tuple[str | None, Words]], window_words: int):
        items = list(items)
        self._moves: list[dict[bytes, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.items_of: list[set[str | None]] = []
        self._windows: dict[int, dict[int, int]] = {}
        for item_id, words in items:
            self._mark_windows(item_id, words, min(window_words, len(words)))
        # Output links: for each state, the nearest state on its suffix link chain where a window ends, or 0 if none.
        self._reports = [0] * len(self._moves)
        for state in sorted(range(1, len(self._moves)), key=self._lengths.__getitem__):
            self._reports[state] = (
                state if state in self._windows else self._reports[self._links[state]]
            )

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield the start, end and id of each window in `words`, and the length of the longest match ending there."""
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        output_links = self._reports
        vocabulary = transitions[0]
        state = match_length = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = match_length = 0
                continue
            while word not in transitions[state]:
                state = suffix_links[state]
                match_length = lengths[state]
            state = transitions[state][word]
            match_length += 1
            output_state = output_links[state]
            while output_state:
                for window_size, window_id in self._windows[output_state].items():
                    if window_size <= match_length:
                        yield end - window_size, end, window_id, match_length
                output_state = output_links[suffix_links[output_state]]

    def _extend(self, state: int, word: bytes) -> int:
        if word in self._moves[state]:
            return self._exact_successor(state, word)
        new_state = self._add_state({}, 0, self._lengths[state] + 1)
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest string is that of `state` plus `word`, cloning the target if needed."""
        target = self._moves[state][word]
        if self._lengths[target] == self._lengths[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._links[target], self._lengths[state] + 1
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1

    def _mark_windows(
        self, item_id: str | None, words: Words, window_size: int
    ) -> None:
        state = 0
        for end, word in enumerate(words, 1):
            state = self._moves[state][word]
            while self._lengths[self._links[state]] >= window_size:
                state = self._links[state]
            if end >= window_size:
                window_id = self._windows.setdefault(state, {}).setdefault(
                    window_size, len(self.items_of)
                )
                if window_id == len(self.items_of):
                    self.items_of.append(set())
                self.items_of[window_id].add(item_id)

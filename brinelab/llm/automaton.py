"""A word-level generalised suffix automaton that recognises every n-gram in a set of texts."""

import math
from array import array
from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Matches every window (word n-gram) of the indexed items in a single pass over a text.

    An item is a tuple of id, words and window size. A state represents word sequences with the same end
    positions; ``longest`` is the length of its longest sequence, and ``link`` is the suffix link to the state of
    the next shorter suffix (Blumer et al., 1987). There are at most two states per item word.
    """

    def __init__(self, items: Sequence[tuple[Hashable, Sequence[bytes], int]]):
        self.edges: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        for _, words, _ in items:
            state = 0
            for word in words:
                state = self._extend(state, word)

        # Maps state -> window size -> item ids, for states that contain windows.
        self.windows: dict[int, dict[int, list]] = {}
        for item in items:
            self._mark_windows(*item)

        # For each state's suffix-link chain, precompute the minimum window size (shorter matches can be skipped)
        # and the nearest state that contains a window.
        self.shortest_window, self.nearest_holder = [math.inf] * len(self.link), [
            0
        ] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.longest.__getitem__):
            self.shortest_window[state] = min(
                [self.shortest_window[self.link[state]], *self.windows.get(state, ())]
            )
            self.nearest_holder[state] = (
                state
                if state in self.windows
                else self.nearest_holder[self.link[state]]
            )

    def scan(self, words: Iterable[bytes]) -> tuple[int, list[tuple[int, int]], set]:
        """Return the word count, the merged spans of matching windows, and the ids of the matched items."""
        edges = self.edges
        link = self.link
        longest = self.longest
        shortest_window = self.shortest_window
        state = match_length = end = 0
        spans, matches = [], set()
        for end, word in enumerate(words, 1):
            while state and word not in edges[state]:
                state = link[state]
                match_length = longest[state]
            if state := edges[state].get(word, 0):
                match_length += 1
                if match_length >= shortest_window[state]:
                    windows = list(self._windows_ending(state, match_length))
                    matches.update(windows)
                    start = end - max(size for _, size in windows)
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, end))
        return (
            end,
            spans,
            {
                item_id
                for state, size in matches
                for item_id in self.windows[state][size]
            },
        )

    def erase(self, words: Iterable[bytes]) -> Iterator[tuple[int, int]]:
        """Yield possibly nested spans whose removal leaves no matching window, including any formed by a removal.

        Each window is removed as soon as it matches, and matching resumes from the state before its first word.
        This takes a single pass regardless of nesting depth.
        """
        positions = array("q")
        states = array("i", [0])
        match_lengths = array("i", [0])
        for position, word in enumerate(words):
            state, match_length = states[-1], match_lengths[-1]
            while state and word not in self.edges[state]:
                state = self.link[state]
                match_length = self.longest[state]
            state = self.edges[state].get(word, 0)
            positions.append(position)
            states.append(state)
            match_lengths.append(match_length + 1 if state else 0)
            if match_lengths[-1] >= self.shortest_window[state]:
                window_size = max(
                    size for _, size in self._windows_ending(state, match_lengths[-1])
                )
                yield positions[-window_size], position + 1
                del (
                    positions[-window_size:],
                    states[-window_size:],
                    match_lengths[-window_size:],
                )

    def _windows_ending(
        self, state: int, match_length: int
    ) -> Iterator[tuple[int, int]]:
        while self.shortest_window[state] <= match_length:
            state = self.nearest_holder[state]
            yield from (
                (state, size) for size in self.windows[state] if size <= match_length
            )
            state = self.link[state]

    def _mark_windows(
        self, item_id: Hashable, words: Sequence[bytes], window_size: int
    ) -> None:
        state = 0
        for end, word in enumerate(words, 1):
            state = self.edges[state][word]
            while self.longest[self.link[state]] >= window_size:
                state = self.link[state]
            if end >= window_size:
                self.windows.setdefault(state, {}).setdefault(window_size, []).append(
                    item_id
                )

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.edges[state]:
            return self._exact_target(state, word)
        new_state = self._add_state(self.longest[state] + 1, 0, {})
        while state >= 0 and word not in self.edges[state]:
            self.edges[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: bytes) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word``, cloning a state if needed."""
        target = self.edges[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            self.longest[state] + 1, self.link[target], dict(self.edges[target])
        )
        self.link[target] = clone
        while state >= 0 and self.edges[state].get(word) == target:
            self.edges[state][word] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, max_length: int, suffix_link: int, edges: dict[bytes, int]
    ) -> int:
        self.longest.append(max_length)
        self.link.append(suffix_link)
        self.edges.append(edges)
        return len(self.edges) - 1

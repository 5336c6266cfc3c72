"""A generalised suffix automaton over words (Blumer et al., 1987)."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence

ROOT = 0


class WindowAutomaton:
    """Recognises every contiguous word sequence in a set of items and reports window matches.

    A window is `window_words` consecutive words of an item, or the entire item if it is shorter.
    The automaton has at most two states per indexed word.
    """

    def __init__(
        self, items: Iterable[tuple[Hashable, Sequence[bytes]]], window_words: int
    ) -> None:
        self._edges: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        items = list(items)
        for _, words in items:
            state = ROOT
            for word in words:
                state = self._extend(state, word)

        # Maps state -> window length -> ids of the items containing that window.
        self._windows: dict[int, dict[int, set]] = {}
        for item_id, words in items:
            self._mark_windows(item_id, words, min(window_words, len(words)))
        # Maps each state to the nearest state with windows on its suffix link path (including
        # itself), or ROOT if there is none.
        self._marked = [ROOT] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            marked_ancestor = self._marked[self._link[state]]
            self._marked[state] = state if state in self._windows else marked_ancestor

    def _add_state(
        self, edges: dict[bytes, int], suffix_link: int, max_length: int
    ) -> int:
        self._edges.append(edges)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._link) - 1

    def _solid_target(self, state: int, word: bytes) -> int:
        """Return an edge's target state, cloning it first if it also represents longer sequences."""
        target = self._edges[state][word]
        max_length = self._longest[state] + 1
        if self._longest[target] == max_length:
            return target
        clone = self._add_state(
            dict(self._edges[target]), self._link[target], max_length
        )
        self._link[target] = clone
        while state >= ROOT and self._edges[state].get(word) == target:
            self._edges[state][word] = clone
            state = self._link[state]
        return clone

    def _extend(self, state: int, word: bytes) -> int:
        if word in self._edges[state]:
            return self._solid_target(state, word)
        new_state = self._add_state({}, ROOT, self._longest[state] + 1)
        while state >= ROOT and word not in self._edges[state]:
            self._edges[state][word] = new_state
            state = self._link[state]
        if state >= ROOT:
            self._link[new_state] = self._solid_target(state, word)
        return new_state

    def _mark_windows(
        self, item_id: Hashable, words: Sequence[bytes], width: int
    ) -> None:
        state = ROOT
        for prefix_length, word in enumerate(words, start=1):
            state = self._edges[state][word]
            while self._longest[self._link[state]] >= width:
                state = self._link[state]
            if prefix_length >= width:
                self._windows.setdefault(state, {}).setdefault(width, set()).add(
                    item_id
                )

    def occurrences(self, words: Sequence[bytes]) -> Iterator[tuple[int, int, set]]:
        """Yield (start, exclusive stop, item ids) for each window that occurs in `words`.

        Makes a single pass, tracking the longest match that ends at each position.
        """
        edges = self._edges
        suffix_links = self._link
        max_lengths = self._longest
        marked = self._marked
        vocabulary = edges[ROOT]
        state = match_length = 0
        for stop, word in enumerate(words, start=1):
            if word not in vocabulary:
                state = match_length = 0
                continue
            while word not in edges[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            state = edges[state][word]
            match_length += 1
            suffix_state = marked[state]
            while suffix_state:
                for width, item_ids in self._windows[suffix_state].items():
                    if width <= match_length:
                        yield stop - width, stop, item_ids
                suffix_state = marked[suffix_links[suffix_state]]

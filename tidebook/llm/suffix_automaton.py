"""A word-level generalised suffix automaton (Blumer et al., 1987) that matches any substring of a set of items.

Each state represents the substrings that share the same end positions in the items. `_longest` is the length of its
longest substring, and `_link` is its suffix link: the state of the longest suffix with more end positions.
"""

from collections.abc import Iterator, Sequence

Words = Sequence[bytes]
# (name, words, window size in words)
Item = tuple[str, Words, int]


class SuffixAutomaton:
    """Finds occurrences of the items' word windows (n-grams) in a text."""

    def __init__(self, items: Sequence[Item]) -> None:
        self._arcs: list[dict[bytes, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for _, words, _ in items:
            state = 0
            for word in words:
                state = self._extend(state, word)

        # Map state -> window size -> item names, then cache the nearest state with a window on each suffix link chain.
        self._windows: dict[int, dict[int, set[str]]] = {}
        for item in items:
            self._mark(*item)
        self._marked = [0] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            self._marked[state] = (
                state if state in self._windows else self._marked[self._link[state]]
            )

    def search(self, words: Words) -> tuple[list[tuple[int, int]], set[str]]:
        """Return the word ranges of all matching windows in a text, and the names of the items they belong to."""
        ranges, matches = [], set()
        for end, state, match_length in self._longest_matches(words):
            while state := self._marked[state]:
                for length in self._windows[state]:
                    if length <= match_length:
                        ranges.append((end - length, end))
                        matches.add((state, length))
                state = self._link[state]
        return ranges, {
            name for state, length in matches for name in self._windows[state][length]
        }

    def _longest_matches(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Scan a text and yield the longest match's end position, state and length wherever a window may end."""
        arcs = self._arcs
        link = self._link
        longest = self._longest
        marked = self._marked
        vocabulary, state, match_length = arcs[0], 0, 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = match_length = 0
                continue
            while word not in arcs[state]:
                state = link[state]
                match_length = longest[state]
            state = arcs[state][word]
            match_length = match_length + 1
            if marked[state]:
                yield end, state, match_length

    def _mark(self, name: str, words: Words, window_size: int) -> None:
        state = 0
        for end, word in enumerate(words, 1):
            state = self._arcs[state][word]
            while self._longest[self._link[state]] >= window_size:
                state = self._link[state]
            if end >= window_size:
                self._windows.setdefault(state, {}).setdefault(window_size, set()).add(
                    name
                )

    def _extend(self, last_state: int, word: bytes) -> int:
        """Extend the automaton from `last_state` with an item's next word and return the resulting state."""
        if word in self._arcs[last_state]:
            return self._solid_target(last_state, word)
        new_state = self._add({}, 0, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and word not in self._arcs[state]:
            self._arcs[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._solid_target(state, word)
        return new_state

    def _solid_target(self, state: int, word: bytes) -> int:
        """Return a transition's target, cloning it first if it holds longer substrings than the transition produces."""
        target = self._arcs[state][word]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._link[target] = self._add(
            dict(self._arcs[target]), self._link[target], length
        )
        while state >= 0 and self._arcs[state].get(word) == target:
            self._arcs[state][word] = clone
            state = self._link[state]
        return clone

    def _add(self, arcs: dict[bytes, int], link: int, longest: int) -> int:
        self._arcs.append(arcs)
        self._link.append(link)
        self._longest.append(longest)
        return len(self._link) - 1

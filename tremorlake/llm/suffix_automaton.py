"""A generalised suffix automaton over the words of benchmark items (Blumer et al., 1987)."""

from collections.abc import Hashable, Iterator, Sequence
from typing import NamedTuple


class BenchmarkItem(NamedTuple):
    """A benchmark item, matched wherever a text contains `window` of its consecutive words."""

    name: Hashable
    words: Sequence[int]
    window: int


class SuffixAutomaton:
    """Recognises every word n-gram of every item, in space linear in the total item length.

    A state represents the n-grams that share the same end positions. All are suffixes of its longest n-gram, and its
    suffix link points to the state of the next shorter suffix.
    """

    def __init__(self, items: Sequence[BenchmarkItem]):
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._longest = [-1], [0]
        for item in items:
            state = 0
            for word in item.words:
                state = self._extend(state, word)

        self._windows: dict[int, dict[int, set]] = {}
        for item in items:
            self._mark_windows(item)
        # For each state, the nearest state on its suffix link chain that has a window, or 0 if there is none.
        self._marked = [0] * len(self._links)
        for state in sorted(range(1, len(self._links)), key=self._longest.__getitem__):
            self._marked[state] = (
                state if state in self._windows else self._marked[self._links[state]]
            )

    def windows_in(self, words: Sequence[int]) -> Iterator[tuple[int, int, set]]:
        """Yield (start, end, item names) for each matching window, in a single pass over the words."""
        transitions = self._moves
        links = self._links
        max_lengths = self._longest
        marked = self._marked
        state = match_length = 0
        for end, word in enumerate(words, start=1):
            while state and word not in transitions[state]:
                state = links[state]
                match_length = max_lengths[state]
            if word in transitions[state]:
                state = transitions[state][word]
                match_length = match_length + 1
            output_state = marked[state]
            while output_state:
                for width, names in self._windows[output_state].items():
                    if width <= match_length:
                        yield end - width, end, names
                output_state = marked[links[output_state]]

    def _extend(self, state: int, word: int) -> int:
        """Get or create the state whose longest n-gram is that of `state` followed by `word`."""
        if word in self._moves[state]:
            return self._exact_target(state, word)
        new_state = self._add_state({}, 0, self._longest[state] + 1)
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: int) -> int:
        """Return a transition's target, cloning it if it holds longer n-grams than the transition produces."""
        target = self._moves[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._links[target], self._longest[state] + 1
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._longest.append(max_length)
        return len(self._links) - 1

    def _mark_windows(self, item: BenchmarkItem) -> None:
        state = 0
        for prefix_length, word in enumerate(item.words, start=1):
            state = self._moves[state][word]
            while self._longest[self._links[state]] >= item.window:
                state = self._links[state]
            if prefix_length >= item.window:
                self._windows.setdefault(state, {}).setdefault(item.window, set()).add(
                    item.name
                )

"""Compile license templates in SPDX markup into a single word-level automaton.

Literal text is required. `<<beginOptional>> ... <<endOptional>>` sections are optional and may be nested.
`<<var;match="...">>` is a variable region: it matches one of the alternatives listed as "a|b c", or otherwise acts as
a wildcard, which may be empty if the pattern accepts an empty string. Case and punctuation are ignored.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tremorlake.llm.words import LOWER_ALPHANUMERIC, Words

# Maximum number of words in a wildcard region, such as a program name or a copyright holder.
MAX_REGION_WORDS = 20

_TAG_PATTERN = re.compile(r'<<(\w+)((?:;\s*\w+="[^"]*")*)>>')
_ALTERNATIVES_PATTERN = re.compile(r"[\w |-]+")

# The id of every out-of-vocabulary word. A transition on this id matches any word.
_WILDCARD = -1


class Template(NamedTuple):
    label: str
    markup: str


class Match(NamedTuple):
    """A template match with zero-based word offsets, scored by the fraction of words matched literally."""

    text: int
    label: str
    start: int
    end: int
    score: float


class TemplateAutomaton:
    """A nondeterministic finite automaton (NFA) that tracks all active states at once to avoid backtracking."""

    def __init__(
        self, templates: Sequence[Template], max_region_words: int = MAX_REGION_WORDS
    ):
        self._max_region_words = max_region_words
        self._numbers: dict[bytes, int] = {}
        self._moves: list[dict[int, int]] = []
        self._skips: list[list[int]] = []
        start_states = [self._new_state() for _ in templates]
        self._labels = {
            self._compile(t.markup, start): t.label
            for t, start in zip(templates, start_states)
        }
        self._reach = [self._reachable(state) for state in range(len(self._moves))]
        self._vocabulary = pa.array(list(self._numbers), pa.large_binary())

        # For each word, the states where it can start a match and the words that can follow it.
        self._opening: dict[int, dict[int, int]] = {}
        self._can_open = np.zeros((len(self._numbers) + 1,) * 2, bool)
        for state in (state for start in start_states for state in self._reach[start]):
            if state in self._labels or _WILDCARD in self._moves[state]:
                raise ValueError(
                    "A template needs mandatory wording, and cannot open with a free region"
                )
            for word_id, target in self._moves[state].items():
                self._opening.setdefault(word_id, {})[state] = 0
                for next_state in self._reach[target]:
                    allows_any_word = (
                        next_state in self._labels
                        or _WILDCARD in self._moves[next_state]
                    )
                    self._can_open[
                        word_id,
                        (
                            slice(None)
                            if allows_any_word
                            else list(self._moves[next_state])
                        ),
                    ] = True

    def matches(self, words: Words) -> Iterator[Match]:
        """Yield the longest match per label and start word, unless an earlier match of that label contains it."""
        word_ids = np.append(words.numbers_in(self._vocabulary), _WILDCARD)
        last_ends = {}
        starts = np.flatnonzero(self._can_open[word_ids[:-1], word_ids[1:]])
        for start, text_id in zip(starts.tolist(), words.text_of(starts).tolist()):
            text_start, text_end = words.bounds[text_id : text_id + 2].tolist()
            for label, (length, num_literals) in sorted(
                self._run(word_ids[start:text_end].data).items()
            ):
                if start + length > last_ends.get(label, 0):
                    last_ends[label] = start + length
                    yield Match(
                        text_id,
                        label,
                        start - text_start,
                        start + length - text_start,
                        num_literals / length,
                    )

    def _run(self, word_ids: Sequence[int]) -> dict[str, tuple[int, int]]:
        """Return the length and literal word count of the longest prefix match for each label."""
        active, accepted = self._opening[word_ids[0]], {}
        for length, word_id in enumerate(word_ids, start=1):
            next_active = {}
            for state, num_literals in active.items():
                is_wildcard = _WILDCARD in self._moves[state]
                if (
                    target := self._moves[state].get(
                        _WILDCARD if is_wildcard else word_id
                    )
                ) is not None:
                    for next_state in self._reach[target]:
                        next_active[next_state] = max(
                            next_active.get(next_state, 0),
                            num_literals + (not is_wildcard),
                        )
            if not (active := next_active):
                break
            for state in active.keys() & self._labels.keys():
                label = self._labels[state]
                accepted[label] = max(
                    accepted.get(label, (0, 0)), (length, active[state])
                )
        return accepted

    def _compile(self, markup: str, state: int) -> int:
        """Compile a template starting at `state` and return its accepting state."""
        optional_starts, position = [], 0
        for tag in _TAG_PATTERN.finditer(markup):
            state = self._add_wording(state, markup[position : tag.start()])
            position = tag.end()
            if tag[1] == "var":
                pattern = re.search(r'match="([^"]*)"', tag[2])
                state = self._add_region(state, pattern[1] if pattern else ".+")
            elif tag[1] == "beginOptional":
                optional_starts.append(state)
            elif tag[1] == "endOptional" and optional_starts:
                state = self._new_state(state, optional_starts.pop())
            else:
                raise ValueError(f"Unexpected {tag[0]} in a template")
        if optional_starts:
            raise ValueError("An optional region of a template is not closed")
        return self._add_wording(state, markup[position:])

    def _add_wording(self, state: int, literal: str) -> int:
        if "<<" in literal:
            raise ValueError(f"Malformed markup in a template: {literal}")
        state = self._new_state(state)
        for word in re.findall(LOWER_ALPHANUMERIC + b"+", literal.encode().lower()):
            state = self._add_move(
                state, self._numbers.setdefault(word, len(self._numbers))
            )
        return state

    def _add_region(self, state: int, pattern: str) -> int:
        if _ALTERNATIVES_PATTERN.fullmatch(pattern):
            return self._new_state(
                *(
                    self._add_wording(state, alternative)
                    for alternative in pattern.split("|")
                )
            )
        chain = [self._new_state(state)]
        for _ in range(self._max_region_words):
            chain.append(self._add_move(chain[-1], _WILDCARD))
        return self._new_state(*(chain if re.fullmatch(pattern, "") else chain[1:]))

    def _add_move(self, state: int, word_id: int) -> int:
        self._moves[state][word_id] = self._new_state()
        return self._moves[state][word_id]

    def _new_state(self, *epsilon_sources: int) -> int:
        """Create a state with an epsilon transition from each of `epsilon_sources`."""
        self._moves.append({})
        self._skips.append([])
        for state in epsilon_sources:
            self._skips[state].append(len(self._moves) - 1)
        return len(self._moves) - 1

    def _reachable(self, state: int) -> list[int]:
        """Return the states in the epsilon closure of `state` that can consume a word or accept."""
        visited, stack = {state}, [state]
        while stack:
            unvisited = set(self._skips[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        return [
            state for state in visited if self._moves[state] or state in self._labels
        ]

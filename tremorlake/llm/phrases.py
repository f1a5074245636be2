"""Find repeated phrases in the texts of one shard, using word-level Aho-Corasick automata."""

from itertools import chain

import ahocorasick
import numpy as np

from tremorlake.llm.arrays import concat_ranges, find_runs
from tremorlake.llm.words import Words

# Longer passages are split into phrases of at most this many windows, which bounds the depth of an automaton.
MAX_PHRASE_WINDOWS = 1024

# Phrases beyond this many words go into another automaton, which bounds the memory used by each.
AUTOMATON_WORDS = 1_000_000


def mark_duplicate_windows(
    words: Words, doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """Return a per-word mask of whether the window starting there also occurs in a text with a smaller doc_id.

    The texts must be sorted by id. Hashes are only used to find candidate phrases; the automata compare the
    actual words, so hash collisions cannot cause false positives.
    """
    word_doc_ids = np.repeat(doc_ids, words.counts)
    starts, window_counts = _find_repeated_phrases(words, word_doc_ids, window)
    is_duplicate = np.zeros(len(word_doc_ids), bool)
    if not len(starts):
        return is_duplicate
    symbols = tuple(words.spellings().dictionary_encode().indices.to_numpy().tolist())
    lengths = window_counts + window - 1
    for first_phrase, num_phrases in zip(
        *find_runs(np.cumsum(lengths) // AUTOMATON_WORDS)
    ):
        automaton = ahocorasick.Automaton(
            ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE
        )
        for phrase in range(first_phrase, first_phrase + num_phrases):
            automaton.add_word(
                symbols[starts[phrase] : starts[phrase] + lengths[phrase]], phrase
            )
        automaton.make_automaton()
        match_ends, phrases = (
            np.fromiter(chain.from_iterable(automaton.iter(symbols)), np.int64)
            .reshape(-1, 2)
            .T
        )
        match_starts = match_ends + 1 - lengths[phrases]
        in_later_doc = (words.text_of(match_starts) == words.text_of(match_ends)) & (
            word_doc_ids[match_starts] > word_doc_ids[starts[phrases]]
        )
        is_duplicate[
            concat_ranges(
                match_starts[in_later_doc], window_counts[phrases[in_later_doc]]
            )
        ] = True
    return is_duplicate


def _find_repeated_phrases(
    words: Words, word_doc_ids: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and the window count of each repeated phrase at its first occurrence.

    Passages are split wherever one of their repeats starts or ends. Every repeat is then a sequence of whole
    phrases, and no window belongs to two phrases, so there are never more matches than windows.
    """
    starts = words.windows(window)[0]
    _, first_indices, inverse = np.unique(
        words.run_hashes(starts, window), return_index=True, return_inverse=True
    )
    first_starts = starts[first_indices][inverse]
    is_repeat = word_doc_ids[first_starts] < word_doc_ids[starts]
    starts = starts[is_repeat]
    first_starts = first_starts[is_repeat]
    indices = np.arange(len(starts))
    run_starts, run_lengths = find_runs(starts - indices, first_starts - indices)

    is_split = np.zeros(len(word_doc_ids) + 1, bool)
    has_repeat = np.zeros(len(word_doc_ids) + 1, bool)
    is_split[first_starts[run_starts]] = is_split[
        first_starts[run_starts] + run_lengths
    ] = is_split[::MAX_PHRASE_WINDOWS] = has_repeat[first_starts] = True
    boundaries = np.flatnonzero(is_split)
    return (
        boundaries[:-1][has_repeat[boundaries[:-1]]],
        np.diff(boundaries)[has_repeat[boundaries[:-1]]],
    )

"""Edit distance and blocking keys for fuzzy search. These functions take and return Spark SQL.

An edit is an insertion, deletion, substitution or transposition of adjacent characters
(Damerau, 1964), and no substring is edited twice (optimal string alignment).
"""

from itertools import combinations, pairwise

from tremorlake.functions.text import let

MAX_EDITS = 2

# Prefix length used to build blocking keys. Any length finds every pair within MAX_EDITS; a longer
# prefix generates more keys per word and fewer false positives.
BLOCKING_KEY_LENGTH = 7


def allowed_edits(word: str) -> str:
    """Return the maximum edit distance for a word: 0 for 1-2 characters, 1 for 3-5, and 2 otherwise."""
    return f"CASE WHEN length({word}) <= 2 THEN 0 WHEN length({word}) <= 5 THEN 1 ELSE {MAX_EDITS} END"


def blocking_keys(word: str) -> str:
    """Build an array of 29 blocking keys. Any two words within `MAX_EDITS` share at least one.

    Such words become equal once up to that many characters are deleted from each, and so do their
    first `BLOCKING_KEY_LENGTH` characters. This turns the search for fuzzy matches into an equi-join.
    """

    def delete_positions(positions: tuple[int, ...]) -> str:
        spans = pairwise((0, *positions, BLOCKING_KEY_LENGTH + 1))
        return " || ".join(
            f"substring({word}, {a + 1}, {b - a - 1})" for a, b in spans if b - a > 1
        )

    deletions = (
        combo
        for count in range(MAX_EDITS + 1)
        for combo in combinations(range(1, BLOCKING_KEY_LENGTH + 1), count)
    )
    return f"array({', '.join(map(delete_positions, deletions))})"


def edit_distance(left: str, right: str) -> str:
    """Return the edit distance between two words if at most `MAX_EDITS`, else some value above that limit.

    Once the common prefix and suffix are stripped, two edits can only occur at the two ends. So it is
    enough to try undoing a transposition at either end and apply Levenshtein distance to the remainder.
    """
    char_matches = "zip_with(split(pair.a, ''), split(pair.b, ''), (x, y) -> x <=> y)"
    first_mismatch = f"int(array_position(array_append({char_matches}, false), false))"
    is_transposed = "substring(pair.a, at, 2) = reverse(substring(pair.b, at, 2)) AND at < length(pair.a)"
    reversed_tails = """struct(reverse(substring(pair.a, at + 2 * swap)) AS a,
                            reverse(substring(pair.b, at + 2 * swap)) AS b, pair.swaps + swap AS swaps)"""
    strip_prefix_and_reverse = let(
        "at",
        first_mismatch,
        let("swap", f"int(may_swap AND {is_transposed})", reversed_tails),
    )
    return f"""array_min(transform(
        array(array(false, false), array(false, true), array(true, false), array(true, true)),
        ends -> aggregate(ends, struct({left} AS a, {right} AS b, 0 AS swaps),
                          (pair, may_swap) -> {strip_prefix_and_reverse},
                          pair -> pair.swaps + levenshtein(pair.a, pair.b))))"""

"""Pre-tokenisation: split texts into the pieces that byte-level BPE encodes independently."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tremorlake.llm.arrays import binary_array, flatten_bytes, concat_ranges

# The standard pre-tokenisation regex for byte-level BPE. `split_pieces` is its vectorised equivalent.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

# The code points with Unicode's White_Space property.
WHITE_SPACE = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the matches of `SPLIT_PATTERN` in all texts as a binary array, and each text's offsets into it."""
    data, text_offsets = flatten_bytes(texts)
    padded = np.concatenate((data, np.zeros(3, np.uint8)))
    char_classes = _classify_bytes(padded)[: len(data)]
    is_text_start = np.zeros(len(padded), bool)
    is_text_start[text_offsets] = True

    # Split off the last whitespace character before other text: a space prefixes the next piece, others stand alone.
    last_whitespace = np.flatnonzero(
        (char_classes[:-1] == _BLANK)
        & (char_classes[1:] != _BLANK)
        & ~is_text_start[1 : len(data)]
    )
    for _ in range(2):
        last_whitespace -= _is_continuation_byte(padded[last_whitespace])
    is_piece_start = is_text_start.copy()
    is_piece_start[1 : len(data)] |= (char_classes[1:] != char_classes[:-1]) & (
        data[:-1] != ord(" ")
    )
    is_piece_start[last_whitespace] = True

    apostrophes = np.flatnonzero((padded == ord("'")) & is_piece_start)
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], start=1):
            matches = matches[
                (padded[matches + offset] == letter) & ~is_text_start[matches + offset]
            ]
        is_piece_start[matches + 1], is_piece_start[matches + len(contraction)] = (
            False,
            True,
        )

    piece_offsets = np.flatnonzero(is_piece_start)
    return binary_array(data, piece_offsets), np.searchsorted(
        piece_offsets, text_offsets
    )


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data >> 6 == 0b10


def _classify_bytes(padded: np.ndarray) -> np.ndarray:
    """Return the class of the character that each UTF-8 byte belongs to."""
    lookup_table = _classify_code_points()
    char_classes = np.frombuffer(
        bytearray(padded).translate(lookup_table[:256].tobytes()), np.uint8
    )
    lead_indices = np.flatnonzero(padded >= 0xC0)
    widths = (
        2
        + (padded[lead_indices] >= 0xE0).astype(np.int64)
        + (padded[lead_indices] >= 0xF0)
    )
    code_points = padded[lead_indices] & (0x7F >> widths)
    for offset in (1, 2, 3):
        code_points = np.where(
            offset < widths,
            code_points << 6 | padded[lead_indices + offset] & 0x3F,
            code_points,
        )
    char_classes[concat_ranges(lead_indices, widths)] = np.repeat(
        lookup_table.take(code_points, mode="clip"), widths
    )
    return char_classes


@cache
def _classify_code_points() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Letters and numbers come from Arrow's Unicode tables, which are newer than Python's.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    data = np.frombuffer(all_chars.encode(), np.uint8)
    offsets = np.append(np.flatnonzero(~_is_continuation_byte(data)), len(data))
    characters = binary_array(data, offsets).view(pa.large_string())
    char_classes = np.full(len(characters), _OTHER, np.uint8)
    char_classes[pc.indices_nonzero(pc.utf8_is_alpha(characters))] = _LETTER
    char_classes[pc.indices_nonzero(pc.utf8_is_numeric(characters))] = _NUMBER
    char_classes[list(WHITE_SPACE)] = _BLANK
    return char_classes

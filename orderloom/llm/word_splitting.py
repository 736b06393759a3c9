"""Byte-level BPE pre-tokenization: split text into the words within which merges are applied.

A word is an English contraction; a run of letters, of digits or of other symbols, with an optional leading space; or
a run of whitespace. A whitespace run followed by non-whitespace excludes its last character.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm import arrays

LETTER, DIGIT, SIGN, WHITESPACE = range(4)

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_SURROGATES = slice(0xD800, 0xE000)
_ASCII_SEPARATORS = slice(0x1C, 0x20)


def character_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each character in UTF-8 data, followed by the end offset."""
    return np.flatnonzero(np.append(data >> 6 != 0b10, True))


@cache
def character_classes() -> np.ndarray:
    """Classify every code point using Arrow's Unicode tables, which are newer than Python's and match the tokenizer."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[_SURROGATES] = 0
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = arrays.as_binaries(data, character_starts(data)).cast(pa.string())
    classes = np.full(len(code_points), SIGN, np.uint8)
    for char_class, predicate in (
        (LETTER, pc.utf8_is_alpha),
        (DIGIT, pc.utf8_is_numeric),
        (WHITESPACE, pc.utf8_is_space),
    ):
        classes[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    classes[_ASCII_SEPARATORS] = SIGN
    return classes


def word_starts(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of word starts over the rows' code points, with an extra entry for the end position."""
    size = len(code_points)
    classes = character_classes().take(code_points)
    is_whitespace = classes == WHITESPACE
    row_starts = np.zeros(size + 1, bool)
    row_starts[offsets] = True

    starts = row_starts.copy()
    starts[1:size] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
    starts[: max(size - 1, 0)] |= (
        is_whitespace[:-1] & ~is_whitespace[1:] & ~row_starts[1:size]
    )

    apostrophes = np.flatnonzero((code_points == ord("'")) & starts[:size])
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for index, letter in enumerate(contraction[1:], 1):
            matches = matches[~row_starts[matches + index]]
            matches = matches[code_points[matches + index] == ord(letter)]
        starts[matches + 1] = False
        starts[matches + len(contraction)] = True
    return starts

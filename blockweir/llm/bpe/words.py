r"""Vectorized pre-tokenization of a batch of UTF-8 text into words, equivalent to the byte-level BPE pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a word starts at a character depends only on the neighbouring characters, so all word boundaries
can be found at once with array comparisons.
"""

import re
import sys
from functools import cache

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
# Only the first four Unicode planes contain letters, numbers or whitespace.
_END_OF_SCRIPTS = 0x40000
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


@cache
def character_classes() -> np.ndarray:
    """Build a lookup table that classifies each code point as letter, number, whitespace or other.

    New Unicode versions add letters, so the classes come from the library used to build the vocabularies.
    """
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    characters = "".join(
        "?" if 0xD800 <= code < 0xE000 else chr(code) for code in range(_END_OF_SCRIPTS)
    )
    for char_class, pattern in {
        _LETTER: r"\p{L}+",
        _NUMBER: r"\p{N}+",
        _BLANK: r"\s+",
    }.items():
        for _, (start, end) in Split(
            Regex(pattern), "removed", invert=True
        ).pre_tokenize_str(characters):
            classes[start:end] = char_class
    return classes


def word_starts(data: bytes, boundaries: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Return a word-start mask over all byte offsets, including the end. Words never span ``boundaries``."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[boundaries] = True
    byte_values = np.frombuffer(data, np.uint8)
    byte_classes = _byte_classes(data, classes)
    is_whitespace = byte_classes == _BLANK
    whitespace_before_word = (
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    )

    is_start = is_boundary.copy()
    # A word starts where the character class changes, except that a space attaches to the next word.
    is_start[1:-1] |= (byte_classes[:-1] != byte_classes[1:]) & (
        byte_values[:-1] != ord(" ")
    )
    # Split the last whitespace character before a word from its run. It can be up to three bytes long.
    last_whitespace = np.flatnonzero(whitespace_before_word)
    for _ in range(2):
        last_whitespace -= byte_values[last_whitespace] & 0xC0 == 0x80
    is_start[last_whitespace] = True
    for match in _CONTRACTION.finditer(data):
        start, end = match.span()
        if is_start[start] and not is_boundary[start + 1 : end].any():
            is_start[start + 1], is_start[end] = False, True
    return is_start


def _byte_classes(data: bytes, classes: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    byte_classes = np.frombuffer(
        bytearray(data).translate(classes[:256].tobytes()), np.uint8
    )
    non_ascii = data.translate(None, bytes(range(128))).decode()
    code_points = np.frombuffer(non_ascii.encode("utf-32-le"), "<u4")
    utf8_lengths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    byte_classes[np.frombuffer(data, np.uint8) >= 128] = classes[code_points].repeat(
        utf8_lengths
    )
    return byte_classes

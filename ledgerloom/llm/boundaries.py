"""Vectorized detection of pre-tokenization boundaries for byte-level BPE.

Before applying merges, the tokenizer splits text into contractions, whitespace runs, and runs of
letters, digits or other characters with an optional leading space. No token spans these boundaries.
"""

from collections.abc import Callable

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

_UNKNOWN, _LETTER, _DIGIT, _OTHER, _SPACE = range(5)
# Contraction suffixes, which are split off together with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def build_char_classifier() -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps code points to character classes.

    Unicode versions differ between libraries, so each new character is classified by probing the
    tokenizers library: it gets the class of the sample it is not split from. Results are cached.
    """
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    class_cache = np.zeros(0x110000, np.uint8)

    def classify_char(char: str) -> int:
        samples = {_LETTER: "a", _DIGIT: "1", _OTHER: "!"}
        matches = (
            label
            for label, sample in samples.items()
            if len(pre_tokenizer.pre_tokenize_str(sample + char)) == 1
        )
        return next(matches, _SPACE)

    def classify(code_points: np.ndarray) -> np.ndarray:
        for code_point in np.unique(code_points[class_cache[code_points] == _UNKNOWN]):
            class_cache[code_point] = classify_char(chr(code_point))
        return class_cache[code_points]

    return classify


def mark_word_starts(
    data: np.ndarray,
    is_boundary: np.ndarray,
    classify: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return a mask of word starts in valid UTF-8, with one entry per byte plus one for the end offset.

    ``is_boundary`` has the same shape as the result and marks the boundaries between concatenated texts.
    """
    char_classes, char_widths = _classify_bytes(data, classify)
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # The last whitespace character before a word is split from its run, and joins the word if it is a plain space.
    is_space = char_classes == _SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1])
    is_start[last_spaces + 1 - char_widths[last_spaces]] = True
    is_start[last_spaces + 1] = data[last_spaces] != ord(" ")

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            positions = positions[~is_boundary[positions + offset]]
            positions = positions[data[positions + offset] == letter]
        is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True
    return is_start


def _classify_bytes(
    data: np.ndarray, classify: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class and UTF-8 byte width of the character that each byte belongs to."""
    ascii_classes = classify(np.arange(128)).tobytes().ljust(256, b"\0")
    char_classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    char_widths = np.ones(len(data), np.uint8)
    lead_positions = np.flatnonzero(data >= 0xC0)
    sequence_widths = (
        2
        + (data[lead_positions] >= 0xE0).astype(np.uint8)
        + (data[lead_positions] >= 0xF0)
    )
    for width in (2, 3, 4):
        positions = lead_positions[sequence_widths == width]
        code_points = data[positions].astype(np.int32) & (0x7F >> width)
        for offset in range(1, width):
            code_points = code_points << 6 | data[positions + offset] & 0x3F
        multibyte_classes = classify(code_points)
        for offset in range(width):
            char_classes[positions + offset], char_widths[positions + offset] = (
                multibyte_classes,
                width,
            )
    return char_classes, char_widths

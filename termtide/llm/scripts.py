"""Word segmentation and per-word Unicode script detection."""

import sys
from functools import cache
from typing import NamedTuple

import numpy as np
import regex

# The Unicode blocks of each script, in code point order. Combining accents count as Latin.
SCRIPT_RANGES = {
    "Latin": [
        (0x0000, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "Arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
SCRIPTS = ["No letter", "Other", *SCRIPT_RANGES]


class WordSpans(NamedTuple):
    """Spans of same-script letters in a batch of texts, concatenated with separators before, between and after them."""

    letters: np.ndarray
    """Lowercase code point of each character, or 0 outside words."""
    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray
    """Index of each text's first word, followed by the total word count."""


def find_words(texts: list[str]) -> WordSpans:
    script_table, lowercase_table = _build_character_tables()
    code_points = np.frombuffer(
        "\0".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    scripts = script_table.take(code_points)
    boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
    start_indices = np.flatnonzero(scripts[boundaries])
    starts = boundaries[start_indices]
    ends = boundaries[start_indices + 1]
    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return WordSpans(
        lowercase_table.take(code_points),
        starts,
        ends,
        scripts[starts],
        text_starts,
        starts.searchsorted(text_starts),
    )


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code point to ``SCRIPTS`` index and to lowercase code point.

    Both map to 0 for anything other than a letter or mark.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    lowercase_table = np.zeros_like(code_points)
    for match in regex.finditer(
        r"[\p{L}\p{M}]+", code_points.tobytes().decode("utf-32-le", "surrogatepass")
    ):
        lowercase_table[match.start() : match.end()] = [
            ord(letter.lower()[0]) for letter in match[0]
        ]
    script_table = np.full(len(code_points), SCRIPTS.index("Other"), np.uint8)
    for script, ranges in SCRIPT_RANGES.items():
        for first, last in ranges:
            script_table[first : last + 1] = SCRIPTS.index(script)
    script_table[lowercase_table == 0] = 0
    return script_table, lowercase_table

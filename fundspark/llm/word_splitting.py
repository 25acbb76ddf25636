"""Pre-tokenization: split text into the words that a byte-level tokenizer encodes separately.

The sets of letters and digits change with each Unicode version, and Python's tables may not match
those a vocabulary is used with. The three character classes are therefore read once from the
`tokenizers` library, where the vocabulary is loaded, and inlined in the regex as explicit ranges.
"""

import re
import sys
from collections.abc import Iterable
from functools import cache
from itertools import chain

import numpy as np

# The pre-tokenization pattern used by byte-level tokenizers.
_WORD_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
    "|[{space}]+(?![^{space}])|[{space}]+"
)
_CHARACTER_CLASSES = {"letter": r"\p{L}", "digit": r"\p{N}", "space": r"\s"}
_SURROGATES = range(0xD800, 0xE000)
_BASIC_PLANE_END = 0xFFFF


@cache
def _get_code_points(character_class: str) -> np.ndarray:
    """Return the code points of a character class in ascending order.

    Executors receive only the result, so they don't need the `tokenizers` library.
    """
    from tokenizers import Regex, normalizers

    code_points = chain(
        range(_SURROGATES.start), range(_SURROGATES.stop, sys.maxunicode + 1)
    )
    class_filter = normalizers.Replace(Regex(f"[^{character_class}]+"), "")
    matching_chars = class_filter.normalize_str("".join(map(chr, code_points)))
    return np.fromiter(map(ord, matching_chars), np.int64)


def _format_char_ranges(code_points: np.ndarray) -> str:
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)


def _compile_word_pattern(max_code_point: int) -> re.Pattern:
    """Compile the word pattern for text with code points up to `max_code_point`."""
    members = {
        name: _get_code_points(character_class)
        for name, character_class in _CHARACTER_CLASSES.items()
    }
    classes = {
        name: _format_char_ranges(code_points[code_points <= max_code_point])
        for name, code_points in members.items()
    }
    return re.compile(_WORD_PATTERN.format(**classes))


class WordSplitter:
    """Splits text into words, treating each of the `special_tokens` as a single word."""

    def __init__(self, special_tokens: Iterable[str]):
        special_pattern = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._specials = re.compile(f"({special_pattern or '(?!)'})")
        # Fast path: BMP-only character classes use a table lookup, while others need a linear scan.
        self._basic_words = _compile_word_pattern(_BASIC_PLANE_END)
        self._any_words = _compile_word_pattern(sys.maxunicode)

    def __call__(self, text: str) -> list[str]:
        is_bmp_only = len(text.encode("utf-16-le")) == 2 * len(text)
        find_words = (self._basic_words if is_bmp_only else self._any_words).findall
        parts = enumerate(self._specials.split(text))
        return list(
            chain.from_iterable(
                [part] if i % 2 else find_words(part) for i, part in parts
            )
        )

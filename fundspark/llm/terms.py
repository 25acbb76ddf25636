"""Vectorized term hashing that avoids allocating a Python string per term.

A term is a sequence of letters, digits and combining marks, ignoring case, Unicode normalization
form and surrounding punctuation. Chinese is written without spaces, so each character is a term.
"""

import sys
import unicodedata
from functools import cache

import numpy as np

_GAP, _LETTER, _IDEOGRAPH = 0, 1, 2
# Inclusive Unicode code point ranges for Chinese characters.
_IDEOGRAPH_RANGES = (
    (0x3400, 0x4DBF),
    (0x4E00, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x3FFFF),
)
_ALPHABETS_END = 0x20000
# SplitMix64 finalizer multipliers. Both are odd, so they are invertible modulo 2**64.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_HASH_BASE = _MIX_MULTIPLIERS[1]
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


@cache
def _classify_code_points() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    classes = np.full(sys.maxunicode + 1, _GAP, np.uint8)
    letters = [
        cp for cp in range(_ALPHABETS_END) if unicodedata.category(chr(cp))[0] in "LMN"
    ]
    classes[letters] = _LETTER
    for first, last in _IDEOGRAPH_RANGES:
        classes[first : last + 1] = _IDEOGRAPH
    return classes


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        hashes = (hashes ^ hashes >> shift) * np.uint64(multiplier)
    return hashes ^ hashes >> 31


class Terms:
    """Splits a text into terms and hashes them. Null text has no terms.

    Stores prefix sums of the code points weighted by powers of a base. The polynomial hash of any
    substring is then the difference of two prefix sums, divided by the power at its start.
    """

    def __init__(self, text: str | None):
        normalized = unicodedata.normalize("NFKC", text or "").casefold()
        code_points = np.frombuffer(f" {normalized} ".encode("utf-32-le"), "<u4")
        classes = _classify_code_points().take(code_points)
        is_boundary = classes[:-1] & classes[1:] != _LETTER
        self._before = np.flatnonzero(is_boundary & (classes[1:] != _GAP))
        self._last = np.flatnonzero(is_boundary & (classes[:-1] != _GAP))
        self._sums = (code_points * _powers(_HASH_BASE, len(code_points))).cumsum()
        self._scales = _powers(_HASH_BASE_INVERSE, len(code_points))[self._before]

    def hashes(self, stem_length: int | None = None) -> np.ndarray:
        """Return a uint64 hash of each term, or of its first `stem_length` characters if given."""
        last = (
            self._last
            if stem_length is None
            else np.minimum(self._last, self._before + stem_length)
        )
        return _mix_hashes((self._sums[last] - self._sums[self._before]) * self._scales)

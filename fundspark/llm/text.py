"""Utilities for word tokenization and for hashing tokens and n-grams."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    trim,
)
from xxhash import xxh3_64_intdigest

# Word delimiters: space and the ASCII control characters from tab to carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def as_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes (empty for null), which `bytes.split` can split into words."""
    return coalesce(text, lit("")).cast("binary")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse ASCII whitespace to single spaces and trim. Null becomes an empty string."""
    # Skip single spaces, the most common case, to avoid needless replacements.
    whitespace_pattern = r"[ \t-\r](?:[ \t-\r]+|(?<! ))"
    return trim(regexp_replace(coalesce(text, lit("")), whitespace_pattern, " "))


def word_count(text: Column | str) -> Column:
    """Return the number of words as a bigint."""
    normalized = normalize_whitespace(text)
    size = octet_length(normalized).cast("bigint")
    return size - octet_length(replace(normalized, lit(" "))) + least(size, lit(1))


def split_words_with_whitespace(text: Column | str) -> Column:
    """Split text into words, keeping each word's trailing whitespace."""
    return regexp_extract_all(text, lit(f"[^{WHITE_SPACE}]+[{WHITE_SPACE}]*"), 0)


def hash_tokens(tokens: Sequence[bytes | str]) -> np.ndarray:
    """Return a uint64 hash of each token, deterministic across processes."""
    return np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the Karp-Rabin hash, modulo 2**64, of each sliding window of `length` token hashes."""
    if len(hashes) < length:
        return hashes[:0]
    return np.convolve(hashes, np.cumprod(np.full(length, _HASH_BASE)), "valid")


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0

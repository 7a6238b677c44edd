"""Word-level utilities for UTF-8 text. Words are separated by ASCII whitespace, and positions are byte offsets."""

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

# The same definition of a word, for Spark's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Fibonacci hashing constant: an odd multiplier (2^64 / golden ratio) that spreads a value over all 64 bits.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

Span = tuple[int, int]

_WHITE_SPACE = re.compile(rb"\s")
_NORMALISATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()
_BLOCK_BYTES = 2**20


def normalise_text(text: bytes) -> bytes:
    """Lowercase A-Z and replace ASCII punctuation with spaces, preserving byte offsets."""
    return text.translate(_NORMALISATION_TABLE)


def words(text: bytes) -> Iterator[bytes]:
    """Iterate over the words in order. Long texts are split one block at a time to limit memory use."""
    return chain.from_iterable(map(bytes.split, _iter_blocks(text)))


def word_hashes(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words(text)), np.uint64)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine word hashes into a 64-bit hash of each n-gram."""
    return (
        row_hashes(sliding_window_view(hashes, n)) if len(hashes) >= n else hashes[:0]
    )


def row_hashes(matrix: np.ndarray) -> np.ndarray:
    """Combine each row of a matrix of hashes into a single order-dependent hash."""
    return matrix @ np.cumprod(np.full(matrix.shape[1], HASH_MULTIPLIER, np.uint64))


def word_bounds(text: bytes) -> np.ndarray:
    """Return one row per word with its start (inclusive) and end (exclusive) byte offsets."""
    codes = np.frombuffer(text, np.uint8)
    in_word = (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
    return np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2)


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent half-open spans and return them sorted."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def total_length(spans: Iterable[Span]) -> int:
    """Return the number of words covered by the spans, which must not overlap."""
    return sum(end - start for start, end in spans)


def remove_spans(text: bytes, bounds: np.ndarray, spans: Iterable[Span]) -> bytes:
    """Remove merged word spans from a text, each up to the start of the next word. All other bytes are preserved."""
    segments, offset = [], 0
    for start, end in spans:
        segments.append(text[offset : bounds[start, 0]])
        offset = bounds[end, 0] if end < len(bounds) else len(text)
    return b"".join([*segments, text[offset:]])


def _iter_blocks(text: bytes) -> Iterator[bytes]:
    start = 0
    while separator := _WHITE_SPACE.search(text, start + _BLOCK_BYTES):
        yield text[start : separator.start()]
        start = separator.end()
    yield text[start:]

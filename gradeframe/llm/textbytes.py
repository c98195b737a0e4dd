"""Word and shingle hashes of many texts at once, in numpy over Arrow buffers.

A word is a run of letters and digits; every byte of a non-ASCII character
counts as a letter. Case is folded. Hashes depend on content alone, so equal
words get equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
SHINGLE_WORDS = 5

_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[128:] = True
for _first, _last in (b"09", b"az", b"AZ"):
    _WORD_BYTE[_first:_last + 1] = True

_PERIOD = 4096
_LETTERS = np.arange(1, 257, dtype=np.uint64)
_POWERS = np.cumprod(np.full(_PERIOD, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes; a longer text has a range of its own."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, stop
        start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text starts and the last one ends.
    Null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the bounds of each text's words."""
    data, bounds = utf8(pc.utf8_lower(texts))
    inside = _WORD_BYTE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    at = bounds[:-1][bounds[:-1] < len(data)]
    opens[at] = inside[at]
    starts = np.flatnonzero(opens)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    used = np.flatnonzero(inside)
    first = np.flatnonzero(opens[used])
    place = (used - np.repeat(starts, np.diff(first, append=len(used)))) & (_PERIOD - 1)
    hashes = np.add.reduceat(_LETTERS[data[used]] * _POWERS[place], first)
    return mix(hashes), np.searchsorted(starts, bounds)


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of each run of ``size`` words of one text or, in a shorter text, of
    all its words together."""
    count = len(words)
    if not count:
        return words
    width = min(size, count)
    out = np.zeros(count - width + 1, np.uint64)
    for k in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k:count - width + 1 + k]
    return mix(out + np.uint64(width))

"""Hashes of all words of many texts at once.

A column of texts is one long byte buffer.  The functions here find its words
and hash them with a fixed number of array operations per buffer, without a
Python object per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = [0x20, *range(0x09, 0x0E)]
#: Every ASCII character but letters and digits.
NOT_ALPHANUMERIC = [b for b in range(0x80) if not chr(b).isalnum()]

_SLICE_BYTES = 4 << 20
_BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_powers: dict[str, np.ndarray] = {}
#: The C library's call that returns freed memory, where it has one.
_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_codes(any_case: bool) -> np.ndarray:
    """A random-looking 64-bit code per byte; with ``any_case`` the same for A-Z as for a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if any_case:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


_CODES = {any_case: _byte_codes(any_case) for any_case in (True, False)}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for ``size`` positions."""
    if len(_powers.get("up", ())) < size:
        inverse = pow(_BASE, -1, 1 << 64)
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about 4 MB of ``column``, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + _SLICE_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    _return_memory()


def _return_memory() -> None:
    """Give free memory back to the system, as Spark keeps its Python workers for later stages."""
    pa.default_memory_pool().release_unused()
    if _TRIM is not None:
        _TRIM(0)


def hash_words(texts: pa.Array, separators: list[int], any_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all ``texts`` and where each text's words begin.

    A word is a run of bytes that are not ``separators``; with ``any_case``, A-Z count as a-z.
    Returns the 64-bit hashes in order and ``len(texts) + 1`` offsets into
    them.  Null and empty texts have no words.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    if not len(data):
        return np.empty(0, dtype=np.uint64), np.zeros(len(bounds), dtype=np.int64)
    is_word = np.ones(256, dtype=bool)
    is_word[separators] = False
    inside = is_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    begins[edges] = inside[edges]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | begins[1:]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        at = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, at + _BLOCK_BYTES, side="right")))
        size = int(ends[last - 1] - at)
        up, down = _power_tables(size)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_CODES[any_case][data[at:at + size]] * up[:size], out=sums[1:])
        left, right = starts[first:last] - at, ends[first:last] - at
        hashes[first:last] = (sums[right] - sums[left]) * down[left] + (right - left).astype(np.uint64)
        first = last
    return mix(hashes), np.searchsorted(starts, bounds)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive words, in order."""
    if len(words) < size:
        return np.empty(0, dtype=np.uint64)
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        total = mix(total) + words[k:len(words) - size + 1 + k]
    return mix(total)

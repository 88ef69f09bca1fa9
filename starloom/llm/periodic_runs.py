"""Periodic stretches of words, such as a phrase repeated over and over, found in long texts.

A run of period q repeats its words q places on.  So for each period the words
at every 3q-th place are compared with those q places later, and where they
agree the equal stretch is extended both ways.  How far two places agree is
answered in constant time from a sorted list of suffixes.  Only suffixes at
the places of a difference cover are sorted: any two places meet the cover
together after a few words, which are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import WHITE_SPACE, hash_words, mix, slices, window_hashes

#: A run has at least so many words and so many times its period.
SHORTEST, REPEATS = 6, 4
#: Places whose differences give every distance modulo SPAN.
COVER, SPAN = (0, 1, 3, 8, 12, 18), 31
_PAIRS_AT_ONCE = 1 << 20


def _steps_to_cover() -> np.ndarray:
    """For two places modulo SPAN, the fewest steps after which both are in the cover."""
    steps = np.full((SPAN, SPAN), SPAN)
    for k in reversed(range(SPAN)):
        own = [(c - k) % SPAN for c in COVER]
        steps[np.ix_(own, own)] = k
    return steps


_TO_COVER = _steps_to_cover()


def _equal_words(words: np.ndarray, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many words from places ``i`` and ``j`` on agree, up to ``most``, one word at a time."""
    equal, open_ = np.zeros(len(i), dtype=np.int64), np.flatnonzero(most > 0)
    for k in range(int(most.max(initial=0))):
        open_ = open_[words[i[open_] + k] == words[j[open_] + k]]
        equal[open_] += 1
        open_ = open_[most[open_] > k + 1]
        if not len(open_):
            break
    return equal


class CommonExtension:
    """How many words two places of a sequence have in common from there on.

    The sequence must end in a word that it holds only once, with such words
    between texts that are not to be compared across.
    """

    def __init__(self, words: np.ndarray):
        self._words = words
        places = np.arange(len(words))
        places = places[np.isin(places % SPAN, COVER)]
        self._rank_at = np.zeros(len(words) + SPAN, dtype=np.int32)
        # blocks of SPAN words, numbered in any order, are the letters by which suffixes are sorted
        blocks = window_hashes(np.concatenate([words, np.zeros(SPAN, dtype=words.dtype)]), SPAN)[places]
        names = [np.unique(blocks, return_inverse=True)[1]]
        shift = len(COVER)  # the next block begins at the place so many further on in the cover
        while names[-1].max(initial=-1) + 1 < len(places):
            later = np.zeros(len(places), dtype=np.int64)
            later[:-shift] = names[-1][shift:] + 1
            names.append(np.unique(names[-1] * (len(places) + 1) + later, return_inverse=True)[1])
            shift *= 2
        order = np.argsort(names[-1])
        self._rank_at[places] = names[-1]
        a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(max(len(order) - 1, 0), dtype=np.int32)
        for level in reversed(range(len(names))):
            inside = np.maximum(a, b) < len(places)
            equal = np.flatnonzero(inside)[names[level][a[inside]] == names[level][b[inside]]]
            shared[equal] += 1 << level
            a[equal] += len(COVER) << level
            b[equal] += len(COVER) << level
        # the least number of shared blocks over any stretch of neighbours, by powers of two
        self._least = [shared]
        while len(self._least[-1]) > 1 << len(self._least) - 1:
            half = 1 << len(self._least) - 1
            self._least.append(np.minimum(self._least[-1][:-half], self._least[-1][half:]))

    def _shared_blocks(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        low, high = np.minimum(self._rank_at[i], self._rank_at[j]), np.maximum(self._rank_at[i], self._rank_at[j])
        level, result = np.log2(np.maximum(high - low, 1)).astype(np.int64), np.zeros(len(i), dtype=np.int64)
        for k in np.unique(level):
            here = level == k
            result[here] = np.minimum(self._least[k][low[here]], self._least[k][high[here] - (1 << k)])
        return result

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The number of equal words from different places ``i`` and ``j`` on."""
        steps = _TO_COVER[i % SPAN, j % SPAN]
        equal = _equal_words(self._words, i, j, steps)
        far = np.flatnonzero(equal == steps)
        if len(far):
            equal[far] += SPAN * self._shared_blocks(i[far] + equal[far], j[far] + equal[far])
            equal[far] += _equal_words(self._words, i[far] + equal[far], j[far] + equal[far], np.full(len(far), SPAN))
        return equal


def _grid(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, place, period) wherever a word on the grid of a period comes again that period later."""
    periods = sizes // REPEATS
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    counts = -(-(sizes[text] - period) // ((REPEATS - 1) * period))
    ends = np.cumsum(counts)
    first = 0
    while first < len(text):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + _PAIRS_AT_ONCE, side="right")))
        row = np.repeat(np.arange(first, last), counts[first:last])
        nth = np.arange(len(row)) - (ends[row] - counts[row] - before)
        place = starts[text[row]] + nth * (REPEATS - 1) * period[row]
        same = words[place] == words[place + period[row]]
        yield text[row[same]], place[same], period[row[same]]
        first = last


def _with_ends(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' words with a word of its own before and after each text, and the new starts."""
    sizes = np.diff(first)
    starts = first[:-1] + np.arange(1, len(sizes) + 1)
    out = mix(np.arange(1, len(words) + len(sizes) + 2, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    out[np.arange(len(words)) + np.repeat(np.arange(1, len(sizes) + 1), sizes)] = words
    return out, starts


def _once(rows: np.ndarray) -> np.ndarray:
    """Rows (text, start, end, period), each stretch once with its smallest period."""
    rows = rows[np.lexsort(rows.T[::-1])]
    fresh = np.ones(len(rows), dtype=bool)
    fresh[1:] = (rows[1:, :3] != rows[:-1, :3]).any(axis=1)
    return rows[fresh]


def word_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The runs of many texts as rows (text, start, end, period), in this order.

    ``words`` has the word hashes of all texts and ``first`` where each begins,
    with the end of the last one.
    """
    sizes = np.diff(first)
    # a few words either way rule out nearly all texts, and the rest are sorted
    padded, starts = _with_ends(words, first)
    open_ = np.zeros(len(sizes), dtype=bool)
    for text, place, period in _grid(padded, starts, sizes):
        near = np.minimum((REPEATS - 1) * period, SPAN)
        ahead = _equal_words(padded, place, place + period, near)
        back = _equal_words(padded[::-1], len(padded) - place, len(padded) - place - period, near)
        open_[text[ahead + back >= near]] = True
    chosen = np.flatnonzero(open_)
    if not len(chosen):
        return np.empty((0, 4), dtype=np.int64)
    sizes = sizes[chosen]
    held = np.concatenate([words[first[t]:first[t + 1]] for t in chosen])
    padded, starts = _with_ends(held, np.concatenate([[0], np.cumsum(sizes)]))
    forward, backward = CommonExtension(padded), CommonExtension(padded[::-1].copy())
    found = []
    for text, place, period in _grid(padded, starts, sizes):
        start = place - backward(len(padded) - place, len(padded) - place - period)
        end = place + period + forward(place, place + period)
        long = end - start >= np.maximum(SHORTEST, REPEATS * period)
        found.append(_once(np.stack([text, start - starts[text], end - starts[text], period], 1)[long]))
    rows = _once(np.concatenate(found))
    rows[:, 0] = chosen[rows[:, 0]]
    return rows


def _collapsed(text: str, runs: np.ndarray) -> str:
    """The words of ``text`` without those after the first period of a run."""
    words = text.encode().split()
    if len(runs):
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(edges, runs[:, 1] + runs[:, 3], 1)
        np.add.at(edges, runs[:, 2], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
    return b" ".join(words).decode()


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words, first = hash_words(batch.column("text"), WHITE_SPACE, any_case=False)
        rows = word_runs(words, first)
        each = np.searchsorted(rows[:, 0], np.arange(len(first)))
        runs = pa.StructArray.from_arrays([pa.array(x) for x in (rows[:, 1], rows[:, 2] - rows[:, 1], rows[:, 3])],
                                          ["start", "length", "period"])
        texts = [_collapsed(text or "", rows[a:b])
                 for text, a, b in zip(batch.column("text").to_pylist(), each[:-1], each[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(each, pa.int32()), runs),
             pa.array(texts, pa.string())], ["id", "n_words", "runs", "collapsed"])


def find_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: (id, n_words, runs, collapsed).

    ``runs`` lists (start, length, period) in words, by start, then period: all
    stretches of at least six words and four periods that cannot be extended,
    each with its smallest period.  Words are split at ASCII white space, and
    upper case differs from lower case.  ``collapsed`` is the text with each run
    cut to its first period, one space between words.  Null and empty texts
    have no words.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return source.mapInArrow(_find, f"id {source.schema['id'].dataType.simpleString()}, n_words bigint, "
                                    "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
                             ).withColumnRenamed("id", id_column)

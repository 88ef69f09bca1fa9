"""Benchmark texts inside training documents, found with suffix arrays.

The documents are cut into shards of a few megabytes.  Each shard sorts the
suffixes of its word sequence; every suffix of every benchmark item is then
found by binary search, which gives all places where a window of its words
occurs verbatim.  Neighbouring windows are joined into the longest matches.

A suffix can only match where all words of the window occur in the benchmark,
so a shard's array leaves out all other places.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import NOT_ALPHANUMERIC, hash_words, slices

#: Benchmark text that one pass over the documents searches for.
BLOCK_BYTES = 4 << 20


class Windows(NamedTuple):
    """The distinct windows of one length as rows of word numbers.

    Window i occurs in the items ``item[first[i]:first[i + 1]]``, in each at
    ``offset`` for the first time.
    """

    rows: np.ndarray
    first: np.ndarray
    item: np.ndarray
    offset: np.ndarray


class Suffixes(NamedTuple):
    """The beginnings of all benchmark suffixes of a block.

    ``words`` holds the sorted hashes of the items' words; a word's number is
    its place there plus one.  ``windows`` goes by window length.
    """

    words: np.ndarray
    windows: dict[int, Windows]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def benchmark_suffixes(texts: list[str], window: int) -> Suffixes:
    hashes, first = hash_words(pa.array(texts, pa.large_string()), NOT_ALPHANUMERIC)
    words, numbers = np.unique(hashes, return_inverse=True)
    numbers, counts = numbers.astype(np.int32) + 1, np.diff(first)
    found = {}
    for length in np.unique(np.minimum(counts, window))[::-1].tolist():
        if not length:
            continue
        items = np.flatnonzero(counts >= window if length == window else counts == length)
        places = counts[items] - length + 1
        at, item = _ranges(first[items], places), np.repeat(items, places)
        rows, number = np.unique(np.lib.stride_tricks.sliding_window_view(numbers, length)[at], axis=0, return_inverse=True)
        number = number.ravel()
        order = np.lexsort((at, item, number))
        number, item, offset = number[order], item[order], (at - first[item])[order]
        once = np.ones(len(order), dtype=bool)
        once[1:] = (number[1:] != number[:-1]) | (item[1:] != item[:-1])
        found[length] = Windows(rows, np.searchsorted(number[once], np.arange(len(rows) + 1)), item[once], offset[once])
    return Suffixes(words, found)


def suffix_array(sequence: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes of ``sequence`` in order of their first ``depth`` or more words."""
    rank, step = sequence.astype(np.int64), 1
    while step < depth:
        later = np.zeros_like(rank)
        later[:-step] = rank[step:]
        keys = rank * (int(rank.max(initial=0)) + 1) + later
        rank = np.unique(keys, return_inverse=True)[1] + 1
        step *= 2
    return np.argsort(rank, kind="stable")


def _bound(sequence: np.ndarray, order: np.ndarray, windows: np.ndarray, after: bool) -> np.ndarray:
    """For each window, how many suffixes come before it (``after``: or begin with it)."""
    span = np.arange(windows.shape[1])
    low, high = np.zeros(len(windows), dtype=np.int64), np.full(len(windows), len(order))
    while (searching := low < high).any():
        middle = (low + high) // 2
        found = sequence[order[np.minimum(middle, len(order) - 1)][:, None] + span]
        differs = found != windows
        at = differs.argmax(axis=1)[:, None]
        smaller = np.where(differs.any(axis=1),
                           np.take_along_axis(found < windows, at, 1)[:, 0], after)
        low = np.where(searching & smaller, middle + 1, low)
        high = np.where(searching & ~smaller, middle, high)
    return low


def _known_places(numbers: np.ndarray, first: np.ndarray, shortest: int) -> np.ndarray:
    """Indexes of words in runs of at least ``shortest`` benchmark words of one
    document, with -1 after each run."""
    known = numbers > 0
    begins = known.copy()
    begins[1:] &= ~known[:-1]
    edges = first[:-1][first[:-1] < len(known)]
    begins[edges] = known[edges]
    stops = known.copy()
    stops[:-1] &= ~known[1:] | begins[1:]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    long = ends - starts >= shortest
    starts, sizes = starts[long], (ends - starts)[long] + 1
    if not len(starts):
        return np.empty(0, dtype=np.int64)
    heads = np.cumsum(sizes) - sizes
    places = np.arange(sizes.sum()) - np.repeat(heads - starts, sizes)
    places[heads + sizes - 1] = -1
    return places


def shard_matches(texts: pa.Array, suffixes: Suffixes) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Words per document, and the verbatim matches as columns
    document, item, start (word of the document), offset (word of the item), length."""
    hashes, first = hash_words(texts, NOT_ALPHANUMERIC)
    none = {name: np.empty(0, dtype=np.int64) for name in ("document", "item", "start", "offset", "length")}
    if not len(hashes) or not suffixes.windows:
        return np.diff(first), none
    at = np.minimum(np.searchsorted(suffixes.words, hashes), len(suffixes.words) - 1)
    numbers = np.where(suffixes.words[at] == hashes, at + 1, 0)
    places = _known_places(numbers, first, min(suffixes.windows))
    if not len(places):
        return np.diff(first), none
    sequence = np.where(places >= 0, numbers[places], 0)
    order = suffix_array(sequence, max(suffixes.windows))
    padded = np.concatenate([sequence, np.zeros(max(suffixes.windows), dtype=sequence.dtype)])
    parts = []
    for length, windows in suffixes.windows.items():
        low, high = (_bound(padded, order, windows.rows, after) for after in (False, True))
        # a place has one window, which may be in several items
        hit = np.repeat(np.arange(len(low)), high - low)
        start, items = places[order[_ranges(low, high - low)]], np.diff(windows.first)[hit]
        owner = _ranges(windows.first[hit], items)
        parts.append((windows.item[owner], windows.offset[owner], np.repeat(start, items), np.full(len(owner), length)))
    item, offset, start, length = (np.concatenate(x) for x in zip(*parts))
    if not len(item):
        return np.diff(first), none
    document = np.searchsorted(first, start, side="right") - 1
    # windows of an item that follow each other in a document are one match
    sort = np.lexsort((start, item, document))
    item, offset, start, length, document = (x[sort] for x in (item, offset, start, length, document))
    fresh = np.ones(len(item), dtype=bool)
    fresh[1:] = (document[1:] != document[:-1]) | (item[1:] != item[:-1]) | (start[1:] != start[:-1] + 1)
    heads = np.flatnonzero(fresh)
    tails = np.append(heads[1:], len(item)) - 1
    return np.diff(first), {"document": document[heads], "item": item[heads], "start": start[heads] - first[document[heads]],
                            "offset": offset[heads], "length": start[tails] + length[tails] - start[heads]}


def _search(suffixes: Suffixes, items: list[str | None]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts, found = shard_matches(batch.column("text"), suffixes)
            each = np.searchsorted(found["document"], np.arange(len(counts) + 1))
            lists = [pa.ListArray.from_arrays(pa.array(each, pa.int32()), pa.StructArray.from_arrays(
                [pa.array([items[i] for i in found["item"]], pa.string()),
                 *(pa.array(found[name], pa.int64()) for name in ("offset", "start", "length"))],
                ["item_id", "offset", "start", "length"]))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts, pa.int64()), *lists],
                                             ["id", "n_words", "matches"])
    return run


def verbatim_matches(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     item_column: str = "item_id", item_text_column: str = "text", window: int = 10) -> DataFrame:
    """One row per document: (id, n_words, matches).

    Words are runs of letters, digits and non-ASCII characters; A-Z count as
    a-z.  ``matches`` is an array of (item_id, offset, start, length): the
    longest stretches of the document, from word ``start`` on, whose runs of
    ``window`` words all occur in the item, the first of them at ``offset``
    there.  That is a passage of the item, unless the item repeats itself.  An
    item of fewer words matches as a whole; null and empty items match nothing.  Item ids come
    back as strings.  A null or empty document has no words.

    The benchmark is searched for in blocks of bounded size, one pass over the
    documents each; a benchmark of up to 4 MB takes one pass.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    items = (benchmark.select(F.col(item_column).cast("string").alias("item_id"),
                              F.col(item_text_column).cast("string").alias("text"))
             .where("text is not null").distinct())
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-total // BLOCK_BYTES))
    schema = (f"id {source.schema['id'].dataType.simpleString()}, n_words bigint, "
              "matches array<struct<item_id: string, offset: bigint, start: bigint, length: bigint>>")
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        part = source.mapInArrow(_search(benchmark_suffixes([r.text for r in rows], window),
                                         [r.item_id for r in rows]), schema)
        found = part if found is None else found.unionByName(part)
    if blocks > 1:
        found = found.groupBy("id").agg(F.max("n_words").alias("n_words"),
                                        F.flatten(F.collect_list("matches")).alias("matches"))
    return found.withColumnRenamed("id", id_column)


def words_hit(matches: Column) -> Column:
    """How many words of a document lie inside any of its ``matches``."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m.start.alias("a"), (m.start + m.length).alias("b"))))
    start = F.struct(F.lit(0).cast("long").alias("until"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(spans, start, lambda s, m: F.struct(
        F.greatest(s["until"], m["b"]).alias("until"),
        (s["total"] + F.greatest(F.lit(0), m["b"] - F.greatest(s["until"], m["a"]))).alias("total")),
        lambda s: s["total"])


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` without those that hold a window of ``benchmark`` verbatim.  Ids must be distinct and not null."""
    found = verbatim_matches(docs, benchmark, id_column).where(F.size("matches") > 0).select(id_column)
    return docs.join(found, id_column, "left_anti").select(docs.columns)

"""Packing tokenised documents into training sequences with little padding.

Piece lengths are whole numbers up to the sequence length, so the corpus is
described by one count per length, however large it is.  The plan is made from
those counts by minimum bin slack: a bitset subset-sum finds the fullest
combination of the lengths still available, the combination is used for as
many sequences as the counts allow, and the search goes on with what is left.
Spark numbers the pieces of each length and puts them into the plan's places.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tables import keep
from starloom.llm.words import slices

#: How this kind of vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_CACHED_CHUNKS = 300_000
#: What the pattern takes for white space.  It can't go through very long stretches of it in one match.
_BLANK = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_LONG_BLANK = 1000
_encoders: dict[str, "TextEncoder"] = {}


class TextEncoder:
    """Token ids of texts by a byte-level BPE vocabulary (a tokenizers JSON file).

    A space before a visible character always starts a new split, so the
    stretches between such spaces are encoded alone and remembered.  Tokens that
    the file lists as added get their own id wherever a text spells them.
    """

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        vocabulary = parsed["model"]["vocab"]
        self._added = {token["content"]: self._packed([token["id"]]) for token in parsed.get("added_tokens", ())}
        self._at_added = re.compile(f"({'|'.join(map(re.escape, self._added))})")
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(byte_of[c] for c in token): rank for token, rank in vocabulary.items()
                 if all(c in byte_of for c in token) and not token.startswith("<|")}
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                           special_tokens={})
        self._known: dict[str, bytes] = {}

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return np.array(ids, dtype="<u4").tobytes()

    def _encode(self, stretch: str) -> bytes:
        ids = self._packed(self._encoding.encode_ordinary(stretch))
        if len(stretch) < 64:
            if len(self._known) >= _CACHED_CHUNKS:
                self._known.clear()
            self._known[stretch] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids as unsigned little-endian 32-bit numbers."""
        if any(token in text for token in self._added):
            return b"".join([self._added.get(part) or self._encode_plain(part) for part in self._at_added.split(text)])
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        # white space of that length covers two of these characters in a row
        if not re.search(_BLANK * 2, text[::_LONG_BLANK // 2]):
            return self._encode_words(text)
        found, at = [], 0
        for run in re.finditer(f"{_BLANK}{{{_LONG_BLANK},}}", text):
            # the last character belongs to what follows
            end = run.end() - (run.end() < len(text))
            found += [self._encode_words(text[at:run.start()]),
                      self._packed(self._encoding._encode_single_piece(text[run.start():end]))]
            at = end
        return b"".join([*found, self._encode_words(text[at:])])

    def _encode_words(self, text: str) -> bytes:
        parts = text.split(" ")
        stretches = [parts[0]]
        for part in parts[1:]:
            if part and not part[0].isspace():
                stretches.append(" " + part)
            else:
                stretches[-1] += " " + part
        known = self._known
        return b"".join([known.get(s) or self._encode(s) for s in stretches if s])


def _encoder(definition: str) -> TextEncoder:
    """One encoder per worker process, so that its memory serves later tasks."""
    key = str(zlib.crc32(definition.encode()))
    if key not in _encoders:
        _encoders[key] = TextEncoder(definition)
    return _encoders[key]


def _pieces(definition: str, end: int, limit: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        last = np.array([end], dtype="<u4").tobytes()
        for batch in slices(batches, "text"):
            rows = []
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                ids = encoder.encode(text or "") + last
                total = len(ids) // 4
                cuts = [0, *range((total - 1) % limit + 1, total + 1, limit)]
                for number, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    piece = ids[4 * a:4 * b]
                    rows.append((key, number, a, b - a, zlib.crc32(piece),
                                 np.frombuffer(piece, dtype="<i4") if with_ids else None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), (batch.schema.field("id").type, pa.int32(), pa.int64(),
                                                             pa.int64(), pa.int64(), pa.list_(pa.int32())))],
                ["id", "piece", "start", "length", "ids_crc32", "ids"])
    return run


def fullest_combination(counts: np.ndarray, limit: int) -> list[int]:
    """Available lengths, the largest among them, that together come closest to ``limit``.

    ``reach`` has a bit for each total that can be made.  Each length is added
    in powers of two of its count, so every multiple up to the count is tried.
    """
    largest = int(np.flatnonzero(counts)[-1])
    room, reach, steps = limit - largest, 1, []
    mask = (1 << (room + 1)) - 1
    for length in range(min(largest, room), 0, -1):
        left = min(int(counts[length]) - (length == largest), room // length)
        size = 1
        while left > 0 and not reach >> room & 1:
            take = min(size, left)
            steps.append((length, take, reach))
            reach |= reach << (length * take) & mask
            left, size = left - take, 2 * size
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, [largest]
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * take
            total -= length * take
    return chosen


def packing_plan(counts: np.ndarray, limit: int) -> pd.DataFrame:
    """Where the pieces of each length go: one row per length and combination.

    The pieces of ``length`` numbered ``first`` to ``first + times * slots - 1``
    go to sequences ``sequence`` to ``sequence + times - 1``, ``slots`` to each,
    side by side from ``offset``.  The plan has a few rows per length that
    occurs, whatever the number of pieces.
    """
    left, used, sequence, rows = counts.copy(), np.zeros_like(counts), 0, []
    while left.any():
        chosen, slots = np.unique(fullest_combination(left, limit), return_counts=True)
        times = int((left[chosen] // slots).min())
        offsets = accumulate(chosen * slots, initial=0)
        rows += [(length, used[length], times, n, sequence, offset) for length, n, offset in zip(chosen, slots, offsets)]
        left[chosen] -= times * slots
        used[chosen] += times * slots
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "times", "slots", "sequence", "offset"]).astype("int64")


def _place(plan: pd.DataFrame):
    """Sequence and offset of a piece from its length and its number among equal lengths."""
    plan = plan.sort_values(["length", "first"])
    columns = {name: plan[name].to_numpy() for name in plan}
    starts = (columns["length"] << 48) + columns["first"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            length, number = frame["length"].to_numpy(), frame.pop("number").to_numpy()
            row = np.searchsorted(starts, (length << 48) + number, side="right") - 1
            within, slots = number - columns["first"][row], columns["slots"][row]
            yield frame.assign(sequence_id=columns["sequence"][row] + within // slots,
                               offset=columns["offset"][row] + within % slots * length)
    return run


def pack_documents(docs: DataFrame, tokenizer: str, limit: int = 2048, end: int = 0, with_ids: bool = False,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document: which sequence holds it, and where.

    ``tokenizer`` is the text of a byte-level BPE tokenizers JSON file.  A
    document is its token ids, then ``end``; null and empty texts are ``end``
    alone.  Only documents of more than ``limit`` tokens are cut: into pieces
    of ``limit``, the first one shorter where the length asks for it.
    Sequences are filled from 0 without gaps and hold at most ``limit`` tokens.

    Columns: id, piece (from 0), start (tokens of the document before it),
    length, ids_crc32, sequence_id, offset, and ``ids`` if ``with_ids``.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    pieces = source.mapInArrow(_pieces(tokenizer, end, limit, with_ids),
                               f"id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, "
                               "ids array<int>")
    # token ids wait in the table until the pieces have their places; document ids may be null or repeated
    key = ["row"] if with_ids else ["id", "piece"]
    pieces = keep(pieces.withColumn("row", F.monotonically_increasing_id()) if with_ids else pieces)
    light = pieces.select("row", "length") if with_ids else pieces.drop("ids")
    # the pieces of a length are numbered in groups of about 50,000, each after the groups before it
    size = pieces.count()
    grouped = light.withColumn("part", F.pmod(F.xxhash64(*key), F.lit(size // 50_000 + 1)))
    groups = grouped.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = groups.withColumn("before", F.sum("n").over(
        Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
    histogram = groups.groupBy("length").agg(F.sum("n").alias("n")).toPandas()  # at most ``limit`` rows
    counts = np.zeros(limit + 1, dtype=np.int64)
    counts[histogram["length"].to_numpy(dtype=np.int64)] = histogram["n"]
    in_group = F.row_number().over(Window.partitionBy("length", "part").orderBy(*key)) - 1
    numbered = (grouped.withColumn("number", in_group)
                .join(before.select("length", "part", "before"), ["length", "part"])
                .select(*light.columns, (F.col("number") + F.coalesce("before", F.lit(0))).alias("number")))
    columns = ", ".join(f"{c} {kind}" for c, kind in light.dtypes)
    placed = numbered.mapInPandas(_place(packing_plan(counts, limit)), f"{columns}, sequence_id bigint, offset bigint")
    if with_ids:
        placed = (placed.drop("length").join(pieces, "row")
                  .select("id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids"))
    return placed.withColumnRenamed("id", id_column)

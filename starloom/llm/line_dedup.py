"""Removal of lines that many documents share, reversible when documents go.

An exact reference table lists which document holds which line.  A line that
two or more documents hold is shared and stays only in the document with the
smallest id.  Cuckoo filters of a fixed total size, one per shard of the key
space, say for almost every unshared line that it is not shared, so only
possible hits are looked up in the reference table.  Filters and table both
support deletion: when documents leave, their lines may become unshared again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import keep
from starloom.llm.words import mix, slices

SHARDS = 64
#: Buckets of a shard's filter, a power of two; with four 16-bit places each, all filters take 8 MB.
BUCKETS = 1 << 14
_MOVES = 200
_BLANK = b" \t\n\x0b\x0c\r"


class CuckooFilter:
    """A set of 64-bit hashes that may say yes to a few others, and can forget.

    Each hash leaves a 16-bit print in one of two buckets.  A filter that runs
    out of room says yes to everything from then on.
    """

    def __init__(self, state: bytes = b""):
        places = np.frombuffer(state, dtype=np.uint16) if state else np.zeros(4 * BUCKETS + 1, dtype=np.uint16)
        self._places = places[:-1].reshape(BUCKETS, 4).copy()
        self.full = bool(places[-1])

    def state(self) -> bytes:
        return np.append(self._places.ravel(), np.uint16(self.full)).tobytes()

    @staticmethod
    def _prints(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prints = ((hashes >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)
        return prints, (mix(hashes) % np.uint64(BUCKETS)).astype(np.int64)

    @staticmethod
    def _other(prints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (mix(prints.astype(np.uint64)) % np.uint64(BUCKETS)).astype(np.int64)

    def __contains__(self, value: int) -> bool:
        return bool(self.may_hold(np.array([value], dtype=np.uint64))[0])

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        prints, buckets = self._prints(hashes)
        found = np.full(len(hashes), self.full)
        for b in (buckets, self._other(prints, buckets)):
            found |= (self._places[b] == prints[:, None]).any(axis=1)
        return found

    def _swap(self, old: np.ndarray, new: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Put ``new`` into places of the buckets that hold ``old``; returns which found one."""
        done = np.zeros(len(old), dtype=bool)
        waiting = np.arange(len(old))
        while len(waiting):
            _, first = np.unique(buckets[waiting], return_index=True)  # one per bucket at a time
            now = waiting[first]
            match = self._places[buckets[now]] == old[now][:, None]
            can = match.any(axis=1)
            self._places[buckets[now[can]], match[can].argmax(axis=1)] = new[now[can]]
            done[now[can]] = True
            waiting = np.delete(waiting, first)
        return done

    def insert(self, hashes: np.ndarray) -> None:
        prints, buckets = self._prints(hashes)
        turn = 0
        while len(prints) and not self.full:
            for _ in range(2):
                left = ~self._swap(np.zeros_like(prints), prints, buckets)
                prints, buckets = prints[left], self._other(prints[left], buckets[left])
            # both buckets are full: take a place there, and find another for the print that had it
            _, first = np.unique(buckets, return_index=True)
            evicted = self._places[buckets[first], turn % 4].copy()
            self._places[buckets[first], turn % 4] = prints[first]
            prints[first], buckets[first] = evicted, self._other(evicted, buckets[first])
            turn += 1
            self.full = turn > _MOVES

    def delete(self, hashes: np.ndarray) -> None:
        """Forget hashes that were inserted; each call undoes one insertion."""
        prints, buckets = self._prints(hashes)
        gone = self._swap(prints, np.zeros_like(prints), buckets)
        left = ~gone
        self._swap(prints[left], np.zeros_like(prints[left]), self._other(prints[left], buckets[left]))


def _key(line: str, shortest: int) -> bytes | None:
    """The line's key: its hash without blanks at the ends and with A-Z as a-z."""
    core = line.encode().strip(_BLANK)
    if len(core) < shortest or len(core) < 4 * shortest and len(core.decode()) < shortest:
        return None
    return hashlib.blake2b(core.lower(), digest_size=16).digest()


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), dtype=np.uint64)[::2]


def _references(shortest: int, filters: dict[int, bytes] | None = None):
    """Each document's distinct line keys; with ``filters``, only those they may hold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = {shard: CuckooFilter(state) for shard, state in (filters or {}).items()}
        for batch in slices(batches, "text"):
            keys, rows = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                own = {_key(line, shortest) for line in (text or "").split("\n")} - {None}
                keys += own
                rows += [row] * len(own)
            rows = np.array(rows, dtype=np.int64)
            if filters is not None and keys:
                hashes = _hashes(keys)
                shards, found = hashes % np.uint64(SHARDS), np.zeros(len(keys), dtype=bool)
                for shard, one in ready.items():
                    here = np.flatnonzero(shards == shard)
                    found[here] = one.may_hold(hashes[here])
                keys, rows = [keys[i] for i in np.flatnonzero(found)], rows[found]
            elif filters is not None:
                rows = rows[:0]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), batch.column("id").take(pa.array(rows))],
                                             ["key", "id"])
    return run


def _updated_filters(filters: dict[int, bytes]):
    """The filters of a partition's shards after inserting and deleting its keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready: dict[int, CuckooFilter] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            hashes, added = _hashes(batch.column("key").to_pylist()), batch.column("added").to_numpy(zero_copy_only=False)
            for shard in np.unique(hashes % np.uint64(SHARDS)).tolist():
                one = ready.setdefault(shard, CuckooFilter(filters.get(shard, b"")))
                here = hashes % np.uint64(SHARDS) == shard
                one.insert(hashes[here & added])
                one.delete(hashes[here & ~added])
        yield pa.RecordBatch.from_arrays([pa.array(list(ready), pa.int32()),
                                          pa.array([f.state() for f in ready.values()], pa.binary())],
                                         ["shard", "state"])
    return run


def _rewrite(shortest: int):
    """Texts without the lines whose keys are listed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts, totals, dropped = [], [], []
            for text, gone in zip(batch.column("text").to_pylist(), batch.column("keys").to_pylist()):
                lines = (text or "").split("\n")
                left = lines
                if gone:
                    gone = set(gone)
                    left = [line for line in lines if _key(line, shortest) not in gone]
                texts.append(text if len(left) == len(lines) else "\n".join(left))
                totals.append(len(lines))
                dropped.append(len(lines) - len(left))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(texts, pa.string()), pa.array(totals, pa.int64()),
                 pa.array(dropped, pa.int64())], ["row", "text", "n_lines", "n_dropped"])
    return run


@dataclass(frozen=True)
class LineIndex:
    """Which document holds which line, and filters of the shared lines.

    ``references`` has a row (key, id) per document and distinct line of at
    least ``shortest`` characters.  :meth:`insert` and :meth:`delete` return a
    new index; deleting documents brings back the index from before they came.
    """

    references: DataFrame
    filters: dict[int, bytes]
    shortest: int = 10

    @classmethod
    def build(cls, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
              shortest: int = 10) -> LineIndex:
        """The index of ``docs``.  Null and empty texts hold no line that counts."""
        source = _source(docs, id_column, text_column)
        references = keep(source.mapInArrow(_references(shortest), f"key binary, id {_type(source)}"))
        empty = cls(references.limit(0), {}, shortest)
        return empty._with(references, references.select("key"))

    def _with(self, references: DataFrame, touched: DataFrame | None) -> LineIndex:
        """The index over ``references``; only keys in ``touched`` may have changed (None: any)."""
        was, now = self.shared().select("key"), LineIndex(references, {}).shared().select("key")
        if touched is not None and self.filters:
            keys = touched.distinct()
            was, now = was.join(keys, "key", "left_semi"), now.join(keys, "key", "left_semi")
        changes = now.withColumn("added", F.lit(True))
        if self.filters:
            changes = (now.join(was, "key", "left_anti").withColumn("added", F.lit(True))
                       .unionByName(was.join(now, "key", "left_anti").withColumn("added", F.lit(False))))
        # the first 8 bytes of the key, low byte first, choose the shard
        states = (changes.repartition(SHARDS, F.conv(F.hex(F.substring("key", 1, 1)), 16, 10).cast("int") % SHARDS)
                  .mapInArrow(_updated_filters(self.filters), "shard int, state binary").collect())
        return LineIndex(references, self.filters | {r.shard: bytes(r.state) for r in states}, self.shortest)

    def insert(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> LineIndex:
        """The index with further documents, whose ids must be new."""
        source = _source(docs, id_column, text_column)
        new = keep(source.mapInArrow(_references(self.shortest), f"key binary, id {_type(source)}"))
        return self._with(self.references.unionByName(new), new.select("key"))

    def delete(self, ids: DataFrame) -> LineIndex:
        """The index without the documents in the one column of ``ids``."""
        gone = ids.toDF("id").distinct()
        return self._with(self.references.join(gone, "id", "left_anti"),
                          self.references.join(gone, "id", "left_semi").select("key"))

    def shared(self) -> DataFrame:
        """(key, n_documents, owner) of lines that several documents hold; the owner keeps them."""
        return (self.references.groupBy("key").agg(F.count("*").alias("n_documents"), F.min("id").alias("owner"))
                .where("n_documents > 1"))

    def clean(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """(row, text, n_lines, n_dropped) per document: ``row`` holds its columns, ``text`` what is left.

        A null or empty text is one empty line and stays as it is.  A text
        that loses all lines becomes empty.
        """
        source = _source(docs, id_column, text_column)
        maybe = source.mapInArrow(_references(self.shortest, self.filters), f"key binary, id {_type(source)}")
        gone = (maybe.join(self.shared(), "key").where("id <> owner")
                .groupBy("id").agg(F.collect_list("key").alias("keys")))
        rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"),
                           F.col(text_column).cast("string").alias("text")).join(gone, "id", "left")
        row_type = rows.schema["row"].dataType.simpleString()
        return rows.select("row", "text", "keys").mapInArrow(
            _rewrite(self.shortest), f"row {row_type}, text string, n_lines bigint, n_dropped bigint")


def _source(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))


def _type(source: DataFrame) -> str:
    return source.schema["id"].dataType.simpleString()


def without_shared_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with each shared line left only in the document of the smallest id.

    Ids must be distinct and not null.
    """
    cleaned = LineIndex.build(docs, id_column, text_column).clean(docs, id_column, text_column)
    return cleaned.select(*[F.col("text").alias(text_column) if c == text_column else F.col(f"row.`{c}`")
                            for c in docs.columns])

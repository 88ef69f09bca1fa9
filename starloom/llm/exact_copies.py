"""Texts that are equal but for white space, found by sorting all texts by content.

Spark samples the normalised texts for splitters, deals them out in ranges and
sorts each range, on disk where memory runs out.  Equal texts are then
neighbours, and every text is compared in full with the one before it.  Equal
texts are ordered by id, and splitters may fall between them, so a text that
fills a third of the table is spread over many ranges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import keep

#: Characters of a text by which ranges are split; splitters pass through the driver, so they stay short.
_SPLIT_CHARACTERS = 32


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row of a sorted range with the first id and the number of texts equal to its own there.

    What is held of a range is its ids and a digest per distinct text, never its texts.
    """
    ids, fresh, digests, last = [], [], [], None
    for batch in batches:
        texts = batch.column("text")
        if not len(texts):
            continue
        new = np.ones(len(texts), dtype=bool)
        new[0] = last is None or texts[0].as_py() != last
        new[1:] = pc.not_equal(texts.slice(1), texts.slice(0, len(texts) - 1)).to_numpy(zero_copy_only=False)
        digests += [hashlib.sha256(texts[i].as_buffer() or b"").hexdigest() for i in np.flatnonzero(new)]
        last = texts[-1].as_py()
        ids.append(batch.column("id"))
        fresh.append(new)
    if not ids:
        return
    first = np.concatenate(fresh)
    group, heads = np.cumsum(first) - 1, np.flatnonzero(first)
    own = pa.concat_arrays(ids)
    yield pa.RecordBatch.from_arrays(
        [own, own.take(pa.array(heads[group])), pa.array(np.bincount(group)[group]), pa.array(first),
         pa.array(digests, pa.string()).take(pa.array(group)),
         pa.array(np.full(len(own), TaskContext.get().partitionId()), pa.int32())],
        ["id", "keep_id", "group_size", "kept", "text_sha256", "range"])


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: (id, keep_id, group_size, kept, text_sha256).

    Texts are equal when they are identical after each run of ASCII white
    space is replaced by one space; null counts as empty.  ``keep_id`` is the
    smallest id with an equal text and ``kept`` marks its row.  Of rows that
    repeat an id and a text one is kept.  Null ids come after all others.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_column).cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    source = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    by_id = F.col("id").asc_nulls_last()
    ranges = source.repartitionByRange(F.left("text", F.lit(_SPLIT_CHARACTERS)), F.xxhash64("text"), by_id)
    id_type = source.schema["id"].dataType.simpleString()
    rows = keep(ranges.sortWithinPartitions("text", by_id).mapInArrow(
        _neighbours, f"id {id_type}, keep_id {id_type}, group_size bigint, kept boolean, text_sha256 string, range int"))
    # a splitter cuts at most one group of equal texts, so there are fewer cut groups than ranges
    cut = (rows.where("kept").groupBy("text_sha256")
           .agg(F.count("*").alias("n"), F.sum("group_size").alias("size"),
                F.min(F.struct(F.col("keep_id").isNull(), "keep_id", "range")).alias("first"))
           .where("n > 1").select("text_sha256", "size", F.struct("first.keep_id", "first.range").alias("first")))
    whole = rows.join(F.broadcast(cut), "text_sha256", "left")
    return whole.select(
        F.col("id").alias(id_column), F.when(F.col("size").isNull(), F.col("keep_id")).otherwise(F.col("first.keep_id")).alias("keep_id"),
        F.coalesce("size", "group_size").alias("group_size"),
        (F.col("kept") & (F.col("range") == F.coalesce("first.range", "range"))).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts.  Ids must be distinct and not null."""
    kept = exact_copies(docs, id_column, text_column).where("kept").select(id_column)
    return docs.join(kept, id_column, "left_semi").select(docs.columns)

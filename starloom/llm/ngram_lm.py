"""A bigram language model over a whole corpus, smoothed by deleted interpolation.

The model mixes the maximum-likelihood estimates of a word after its
predecessor, of the word alone, and a uniform share.  The mixture weights
depend on how often the predecessor was seen; expectation-maximisation finds
them on counted events from which the event itself has been deleted.

Counts pass between documents and count tables as packed arrays: a chunk of
documents asks each part of the count table for its distinct words and pairs
at once and gets the totals back in the same order.  A word that fills a third
of the corpus is therefore one entry per chunk, not a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import keep
from starloom.llm.words import WHITE_SPACE, hash_words, mix, slices

CHUNK_BYTES = 4 << 20
_END, _START = np.uint64(0x656E64), np.uint64(0x7374617274)
_BUCKETS = 64


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents for one chunk as compressed Arrow streams, which halves what is shuffled."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in slices(batches, "text"):
        batch = batch.take(pc.sort_indices(batch.column("chunk")))
        chunks = batch.column("chunk").to_numpy()
        distinct, starts = np.unique(chunks, return_index=True)
        streams = []
        for a, b in zip(starts, [*starts[1:], len(chunks)]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch.slice(a, b - a))
            streams.append(sink.getvalue().to_pybytes())
        yield pa.RecordBatch.from_arrays([pa.array(distinct, pa.int32()), pa.array(streams, pa.binary())],
                                         ["chunk", "stream"])


def _unpacked(table: pa.Table) -> pa.Table:
    return pa.concat_tables([pa.ipc.open_stream(s.as_buffer()).read_all() for s in table.column("stream")]).combine_chunks()


@dataclass
class ChunkTokens:
    """The tokens of a chunk of documents, and its distinct words and pairs in
    the order in which the parts of the count table answer."""

    starts: np.ndarray
    training: np.ndarray
    words: np.ndarray
    word_parts: np.ndarray
    word_of: np.ndarray
    pairs: np.ndarray
    pair_of: np.ndarray
    context_of: np.ndarray

    @classmethod
    def read(cls, table: pa.Table, parts: int) -> ChunkTokens:
        hashes, first = hash_words(table.column("text").chunk(0), WHITE_SPACE)
        counts = np.diff(first) + 1
        ends = np.cumsum(counts) - 1
        tokens = np.full(len(hashes) + len(counts), _END)
        inside = np.ones(len(tokens), dtype=bool)
        inside[ends] = False
        tokens[inside] = hashes
        del hashes, inside
        context = np.empty_like(tokens)
        context[1:] = tokens[:-1]
        context[ends - counts + 1] = _START
        # a document starts as often as it ends, so the end token's count serves both
        distinct, word_of = np.unique(tokens, return_inverse=True)
        word_parts = (mix(distinct) >> np.uint64(40)) % np.uint64(parts)
        order = np.argsort(word_parts, kind="stable")
        place = np.empty(len(order), dtype=np.int32)
        place[order] = np.arange(len(order))
        word_of = place[word_of]
        context_of = np.empty_like(word_of)
        context_of[1:] = word_of[:-1]
        context_of[ends - counts + 1] = word_of[ends]
        pair = mix(mix(context) + tokens)
        del context, tokens
        # the part and 40 more bits tell pairs apart: one in 500,000 shares its count with another
        coded = ((pair >> np.uint64(40)) % np.uint64(parts) << np.uint64(40)) | (pair & np.uint64((1 << 40) - 1))
        del pair
        pairs, pair_of = np.unique(coded, return_inverse=True)
        training = np.repeat(~table.column("held_out").to_numpy(), counts)
        return cls(ends - counts + 1, training, distinct[order], word_parts[order], word_of, pairs,
                   pair_of.astype(np.int32), context_of)


def _ask(parts: int):
    """A chunk's distinct words and pairs with their training counts, a row per part."""
    def run(table: pa.Table) -> pa.Table:
        chunk = ChunkTokens.read(_unpacked(table), parts)
        word_counts = np.bincount(chunk.word_of[chunk.training], minlength=len(chunk.words)).astype(np.int32)
        pair_counts = np.bincount(chunk.pair_of[chunk.training], minlength=len(chunk.pairs)).astype(np.int32)
        part_ids = np.arange(parts + 1, dtype=np.uint64)
        w = np.searchsorted(chunk.word_parts, part_ids)
        p = np.searchsorted(chunk.pairs >> np.uint64(40), part_ids)
        short = chunk.pairs.view(np.uint8).reshape(-1, 8)[:, :5]
        rows = [(part, chunk.words[a:b].tobytes(), word_counts[a:b].tobytes(), short[c:d].tobytes(),
                 pair_counts[c:d].tobytes())
                for part, (a, b, c, d) in enumerate(zip(w[:-1], w[1:], p[:-1], p[1:])) if b > a or d > c]
        part, *blobs = zip(*rows)
        return pa.table([pa.array(part, pa.int32()), pa.array([table.column("chunk")[0].as_py()] * len(rows), pa.int32()),
                         *(pa.array(x, pa.binary()) for x in blobs)],
                        ["part", "chunk", "words", "word_counts", "pairs", "pair_counts"])
    return run


def _long_pairs(blob: bytes) -> np.ndarray:
    short = np.frombuffer(blob, dtype=np.uint8).reshape(-1, 5)
    full = np.zeros((len(short), 8), dtype=np.uint8)
    full[:, :5] = short
    return full.view(np.uint64)[:, 0]


def _add_up(table: pa.Table) -> pa.Table:
    """The totals of one part, answered to every chunk in the order it asked."""
    chunks = table.column("chunk").to_pylist()
    columns, known, tokens = [], 0, 0
    for name, read in (("word", lambda b: np.frombuffer(b, dtype=np.uint64)), ("pair", _long_pairs)):
        keys = [read(b) for b in table.column(f"{name}s").to_pylist()]
        counts = [np.frombuffer(b, dtype=np.int32) for b in table.column(f"{name}_counts").to_pylist()]
        sizes = np.cumsum([len(k) for k in keys])[:-1]
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(place, weights=np.concatenate(counts), minlength=len(distinct)).astype(np.int64)
        columns.append(pa.array([x.tobytes() for x in np.split(totals[place], sizes)], pa.binary()))
        if name == "word":
            known, tokens = int((totals > 0).sum()), int(totals.sum())
    rest = [0] * (len(chunks) - 1)
    return pa.table([table.column("part"), table.column("chunk"), *columns,
                     pa.array([known, *rest], pa.int64()), pa.array([tokens, *rest], pa.int64())],
                    ["part", "chunk", "word_totals", "pair_totals", "known", "tokens"])


def _totals(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    order = pc.sort_indices(answers.column("part"))
    return tuple(np.frombuffer(b"".join(answers.column(name).take(order).to_pylist()), dtype=np.int64)
                 for name in ("word_totals", "pair_totals"))


def _bucket(context_counts: np.ndarray) -> np.ndarray:
    """0 for an unseen context, then one bucket per doubling of its count."""
    return np.where(context_counts > 0, np.log2(np.maximum(context_counts, 1)).astype(np.int64) + 1, 0)


def _events(parts: int, tokens: int, known: int):
    """How often training tokens, each deleted from the counts, meet each
    combination of context bucket and rounded likelihood ratios to the uniform share."""
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk, (words, pairs) = ChunkTokens.read(_unpacked(table), parts), _totals(answers)
        train = chunk.training
        word, pair = words[chunk.word_of[train]] - 1, pairs[chunk.pair_of[train]] - 1
        context = words[chunk.context_of[train]] - 1
        ratios = []
        for count, out_of in ((pair, context), (word, max(tokens - 1, 1))):
            ratio = np.maximum(count, 0) / np.maximum(out_of, 1) * (known + 1)
            ratios.append(np.where(ratio > 0, np.round(4 * np.log2(np.maximum(ratio, 2.0 ** -100))) + 500, 0))
        cells, n = np.unique((_bucket(context) * 1000 + ratios[0].astype(np.int64)) * 1000 + ratios[1].astype(np.int64),
                             return_counts=True)
        return pa.table([pa.array(cells, pa.int64()), pa.array(n, pa.int64())], ["cell", "n"])
    return run


def mixture_weights(cells: np.ndarray, n: np.ndarray, passes: int = 50) -> np.ndarray:
    """Weights of (pair, word, uniform) estimates per context bucket, by
    expectation-maximisation over the counted events; a bucket without events
    takes those of the nearest smaller one."""
    bucket, pair, word = cells // 1_000_000, cells // 1000 % 1000, cells % 1000
    likelihoods = np.stack([np.where(x > 0, 2.0 ** ((x - 500) / 4), 0) for x in (pair, word)] + [np.ones(len(cells))], 1)
    weights = np.zeros((_BUCKETS, 3))
    last = np.array([0, 0.5, 0.5])
    for b in range(_BUCKETS):
        if (own := bucket == b).any():
            last = np.full(3, 1 / 3)
            for _ in range(passes):
                share = likelihoods[own] * last
                last = (share / share.sum(1, keepdims=True) * n[own, None]).sum(0) / n[own].sum()
            last = (last + 1e-6) / (1 + 3e-6)  # nothing is impossible
        weights[b] = last
    return weights


def _score(parts: int, tokens: int, known: int, weights: np.ndarray):
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = _unpacked(table)
        chunk, (words, pairs) = ChunkTokens.read(table, parts), _totals(answers)
        word, context = words[chunk.word_of], words[chunk.context_of]
        mixed = weights[_bucket(context)]
        chance = (mixed[:, 0] * pairs[chunk.pair_of] / np.maximum(context, 1) + mixed[:, 1] * word / max(tokens, 1)
                  + mixed[:, 2] / (known + 1))
        base = np.log10((word + 0.5) / (tokens + 0.5 * (known + 1)))
        sums = lambda x: np.add.reduceat(x, chunk.starts)  # every document has a token
        return pa.table([table.column("id"), table.column("held_out"), pa.array(np.diff(chunk.starts, append=len(word))),
                         pa.array(sums((word > 0).astype(np.int64))), pa.array(np.full(table.num_rows, tokens)),
                         pa.array(sums(base)), pa.array(sums(np.log10(chance)))],
                        ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return run


def score_documents(docs: DataFrame, held_out: Column, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Train on the documents that are not ``held_out`` and score all of them.

    Tokens are words (split at ASCII white space, A-Z as a-z) and one end per
    document, so null and empty texts have one token.  Per document: held_out
    (null counts as false), n_tokens, n_known (tokens seen in training),
    train_tokens (size of the training text), base_score (log10 probability
    under add-half unigrams) and score (log10 probability under the model).
    Without training documents every token gets the uniform share.
    """
    source = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
                         F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = source.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    chunks, parts = int(size // CHUNK_BYTES + 1), int(size // (3 * CHUNK_BYTES) + 1)
    chunked = (source.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int"))
               .mapInArrow(_packed, "chunk int, stream binary"))
    answers = keep(chunked.groupBy("chunk")
                   .applyInArrow(_ask(parts), "part int, chunk int, words binary, word_counts binary, "
                                              "pairs binary, pair_counts binary")
                   .groupBy("part")
                   .applyInArrow(_add_up, "part int, chunk int, word_totals binary, pair_totals binary, "
                                          "known bigint, tokens bigint"))
    known, tokens = answers.agg(F.coalesce(F.sum("known"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    # at most one row per bucket and pair of rounded ratios, whatever the corpus
    events = (chunked.groupBy("chunk").cogroup(answers.groupBy("chunk"))
              .applyInArrow(_events(parts, tokens, known), "cell bigint, n bigint")
              .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    weights = mixture_weights(events["cell"].to_numpy(), events["n"].to_numpy())
    return (chunked.groupBy("chunk").cogroup(answers.groupBy("chunk"))
            .applyInArrow(_score(parts, tokens, known, weights),
                          f"id {source.schema['id'].dataType.simpleString()}, held_out boolean, n_tokens bigint, "
                          "n_known bigint, train_tokens bigint, base_score double, score double")
            .withColumnRenamed("id", id_column))

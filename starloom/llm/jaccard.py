"""Near-duplicate texts: groups of texts whose word shingles overlap by Jaccard similarity.

Every distinct shingle set gets two parity sketches.  Each shingle is hashed
and XOR-ed into one place of each sketch, so two sketches differ in at most as
many places as the sets have shingles that only one of them holds:

* the wide sketch has a 64-bit word per block of the hash space.  Sets that
  reach the threshold differ in few blocks, so some blocks are equal
  (pigeonhole).  Equal blocks within a band of set sizes give the candidates.
* the narrow sketch has one bit per place.  Its Hamming distance drops
  candidates whose symmetric difference must be too large.

What remains is compared exactly, shingle by shingle.

A block that holds a common passage, or a large family of copies, makes a large
group.  Its texts are first linked to a few others each; pairs that are then
still apart are found through the rarest shingles of both texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.graph import components
from starloom.llm.large_groups import pairs_across, rarest_shingles
from starloom.llm.tables import drop, keep
from starloom.llm.words import WHITE_SPACE, hash_words, mix, slices, window_hashes

#: Blocks of the wide sketch that are joined on.  Sets of fewer than 128
#: shingles use all their blocks.  Two larger sets at 75 % similarity agree in a
#: block with a chance above 0.35.  That all blocks of a text which are not in
#: ``_SPARE`` others differ has a chance below 1e-9, even if all differences lie there.
JOINED_BLOCKS = 64
_SPARE = 8
_NARROW_WORDS = 16
#: Members of a group that a text is compared with when it is not yet in their
#: component.  Larger groups are finished by :mod:`starloom.llm.large_groups`.
_NEIGHBOURS = 15


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, first = hash_words(texts, WHITE_SPACE)
    shingles = window_hashes(words, size)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            yield np.unique(shingles[a:b - size + 1])
        else:
            yield window_hashes(words[a:b], b - a) if b > a else shingles[:0]


def _bands(n: int) -> list[tuple[int, int]]:
    """(band, blocks) for a set of ``n`` shingles: bands double in width, and a
    set that can match larger ones of the next band belongs to that one too."""
    own = max(5, n.bit_length() - 1)
    bands = [own, own + 1] if 4 * n >= 3 * (2 << own) else [own]
    return [(band, 128 if band <= 6 else (6 << band) // 10) for band in bands]


def _block_keys(shingles: np.ndarray, band: int, blocks: int) -> np.ndarray:
    """One join key for each of the band's joined blocks that is not empty; odd keys belong to odd bands."""
    block = (shingles >> np.uint64(40)) % np.uint64(blocks)
    chosen = block < (blocks if band <= 6 else JOINED_BLOCKS)
    block, values = block[chosen].astype(np.int64), mix(shingles[chosen])
    words = np.zeros(blocks, dtype=np.uint64)
    np.bitwise_xor.at(words, block, values)
    used = np.unique(block)
    keys = mix(words[used] + np.uint64(band * 1_000_003) + used.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return keys & ~np.uint64(1) | np.uint64(band & 1)


def _spare(n: int, keys: dict[int, np.ndarray]) -> list[int]:
    """How many keys of even and of odd bands a text of ``n`` shingles can do without.

    It still meets every similar text in one of the others.  A similar text
    differs in at most a third of ``n`` shingles, and each spoils one block.
    """
    spare = [0, 0]
    for band, own in keys.items():
        spare[band & 1] = len(own) - n // 3 - 1 if band <= 6 else _SPARE
    return spare


def _sketch_batches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts, digests, narrow, spare, keys = [], [], [], [], []
            for shingles in _shingle_sets(batch.column("text"), size):
                counts.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                bits = np.bincount((shingles % np.uint64(64 * _NARROW_WORDS)).astype(np.int64),
                                   minlength=64 * _NARROW_WORDS) & 1
                narrow.append(np.packbits(bits.astype(np.uint8)).view(np.int64).tolist())
                by_band = {band: _block_keys(shingles, band, blocks) for band, blocks in _bands(len(shingles))}
                spare.append(_spare(len(shingles), by_band))
                keys.append(np.concatenate([*by_band.values()]).view(np.int64).tolist() if len(shingles) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(narrow, pa.list_(pa.int64())), pa.array(spare, pa.list_(pa.int64())),
                 pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n", "digest", "narrow", "spare", "keys"])
    return run


def _set_batches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = [s.view(np.int64) for s in _shingle_sets(batch.column("text"), size)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.list_(pa.int64()))],
                                             ["id", "shingles"])
    return run


def _may_be_similar(na: Column, wa: Column, nb: Column, wb: Column, percent: int) -> Column:
    """False where set sizes or narrow sketches show that two sets miss the threshold.

    A similarity of ``percent`` / 100 allows a symmetric difference of at most
    (100 - percent) / (100 + percent) of the two sizes together.
    """
    differing = F.aggregate(F.zip_with(wa, wb, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0),
                            lambda total, x: total + x)
    return ((100 * F.least(na, nb) >= percent * F.greatest(na, nb))
            & ((100 + percent) * differing <= (100 - percent) * (na + nb)))


def _sets(source: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """(id, shingles) of the texts in ``ids``, stored: they take more room than the texts themselves."""
    id_type = source.schema["id"].dataType.simpleString()
    return keep(source.join(ids, "id", "left_semi")
                .mapInArrow(_set_batches(size), f"id {id_type}, shingles array<bigint>"))


def _near(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that may be similar by size and narrow sketch."""
    light = sketches.select("id", "n", "narrow")
    left = light.select(F.col("id").alias("a"), F.col("n").alias("na"), F.col("narrow").alias("wa"))
    right = light.select(F.col("id").alias("b"), F.col("n").alias("nb"), F.col("narrow").alias("wb"))
    return (pairs.join(left, "a").join(right, "b")
            .where(_may_be_similar(F.col("na"), F.col("wa"), F.col("nb"), F.col("wb"), percent)).select("a", "b"))


def _similar(pairs: DataFrame, source: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the threshold, stored.

    All texts in ``pairs`` get their sets built, so the pairs should have passed the sketches.
    """
    near = keep(pairs)
    ids = keep(near.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    sets = _sets(source, ids, size)
    shared = F.size(F.array_intersect("sa", "sb"))
    similar = keep(near.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a")
                   .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b")
                   .where(100 * shared >= percent * (F.size("sa") + F.size("sb") - shared))
                   .select("a", "b"))
    drop(near, ids, sets)
    return similar


def _placed(members: DataFrame, found: DataFrame) -> DataFrame:
    """Group members (key, size, id) with their component so far, where a group spans several."""
    placed = (members.join(found.withColumnRenamed("node", "id"), "id", "left")
              .select("key", "size", "id", F.coalesce("component", "id").alias("component")))
    mixed = (placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"))
             .where("x < y").select("key"))
    return placed.join(mixed, "key", "left_semi")


def _neighbours(placed: DataFrame, heads: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of texts in different components, each text with the 15 before it in its group.

    These are all such pairs of a group of up to 16 texts.
    """
    # large groups are dealt out to parts of about a thousand rows
    part = F.pmod(F.xxhash64("id", "key"), F.ceil(F.col("size") / 1000))
    window = Window.partitionBy("key", "part").orderBy("order", "id").rowsBetween(-_NEIGHBOURS, -1)
    candidate = lambda o: (o["component"] != F.col("component")) & _may_be_similar(
        F.col("n"), F.col("narrow"), o["n"], o["narrow"], percent)
    return (placed.join(heads.select("id", "n", "narrow"), "id")
            .withColumns({"part": part, "order": F.xxhash64("key", "id")})
            .withColumn("near", F.collect_list(F.struct("id", "component", "n", "narrow")).over(window))
            .select("id", F.explode(F.transform(F.filter("near", candidate), lambda o: o["id"])).alias("other"))
            .select(F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b"))
            .distinct())


def _in_large_groups_only(placed: DataFrame, heads: DataFrame) -> DataFrame:
    """(id): texts of large groups that may have a similar text in no smaller group.

    A common passage fills a few blocks of a text.  The others have led to all
    similar texts already, unless too few are left.
    """
    odd = F.col("key").bitwiseAND(F.lit(1).cast("long"))
    return (placed.groupBy("id", odd.alias("odd")).agg(F.count("*").alias("large"))
            .join(heads.select("id", "spare"), "id").where(F.col("large") > F.col("spare")[F.col("odd")])
            .select("id").distinct())


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle: int = 5, percent: int = 75) -> DataFrame:
    """One row per text: (id, n_shingles, component_id).

    A text's set holds its distinct runs of ``shingle`` words; words are split
    at ASCII white space and A-Z count as a-z.  A text with fewer words is one
    shingle as a whole; null and empty texts have none and are alone.  Two
    texts are linked when their sets' Jaccard similarity is ``percent`` / 100
    or more, and ``component_id`` is the smallest id reachable over links.  The
    links themselves are neither returned nor counted: texts that are already
    in one component are not compared again.

    Texts with equal sets are joined once, through the one with the smallest
    id.  Within a group of equal blocks each text is compared with the group's
    smallest id first, and then only with members still in other components.
    Pairs that may meet in groups of more than 16 texts only are found again by
    their rarest shingles, so that none is left out.
    """
    if shingle < 1 or percent < 75:
        raise ValueError("the sketches are sized for a similarity of 75 percent or more")
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    sketches = keep(source.mapInArrow(
        _sketch_batches(shingle),
        f"id {id_type}, n bigint, digest binary, narrow array<bigint>, spare array<bigint>, keys array<bigint>"))
    sizes = keep(sketches.select("id", "n", "digest"))
    filled = sizes.where("n > 0")
    classes = filled.groupBy("digest").agg(F.min("id").alias("head"))
    first = sketches.where("n > 0").join(classes.select(F.col("head").alias("id")), "id", "left_semi")
    keyed = keep(first.select("id", "n", "narrow", "spare", "keys"))
    drop(sketches)
    # dealt out by key once, for the groups and for the join with them: most keys are in one text only
    members = keyed.select("id", F.explode("keys").alias("key")).repartition("key")
    groups = members.groupBy("key").agg(F.min("id").alias("lead"), F.count("*").alias("size")).where("size > 1")
    shared = keep(members.join(groups, "key"))
    heads = keep(keyed.drop("keys"))
    drop(keyed)

    to_lead = shared.where("id <> lead").select(F.col("id").alias("a"), F.col("lead").alias("b")).distinct()
    led = _similar(_near(to_lead, heads, percent), source, shingle, percent)
    across = _neighbours(_placed(shared, components(led)), heads, percent).join(to_lead, ["a", "b"], "left_anti")
    more = _similar(across, source, shingle, percent)
    links = led.unionByName(more)
    found = components(links)

    apart = keep(_in_large_groups_only(_placed(shared.where(F.col("size") > _NEIGHBOURS + 1), found), heads))
    sets = _sets(source, apart, shingle)
    rare = keep(_placed(rarest_shingles(sets, percent), found))
    drop(apart, sets)
    rest = (_neighbours(rare.where(F.col("size") <= _NEIGHBOURS + 1), heads, percent)
            .unionByName(pairs_across(rare.where(F.col("size") > _NEIGHBOURS + 1), heads, percent)).distinct())
    last = _similar(rest, source, shingle, percent)
    found = components(links.unionByName(last))
    drop(led, more, last, rare, shared, heads)

    by_digest = (classes.join(found.withColumnRenamed("node", "head"), "head", "left")
                 .select("digest", F.coalesce("component", "head").alias("component")))
    alone = sizes.where("n = 0").select("id", "n", F.col("id").alias("component"))
    return (filled.select("id", "n", "digest").join(by_digest, "digest").select("id", "n", "component")
            .unionByName(alone)
            .toDF(id_column, "n_shingles", "component_id"))


def first_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the texts that have a near duplicate with a smaller id.

    One row of each group stays, with all its columns.  Ids must be distinct and not null.
    """
    groups = near_duplicates(docs, id_column, text_column)
    dropped = groups.where(F.col("component_id") < F.col(id_column)).select(id_column)
    return docs.join(dropped, id_column, "left_anti").select(docs.columns)

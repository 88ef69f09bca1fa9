"""A blocked Bloom filter held as a small table, tested with built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of 8 x 64 bits: the filter takes at most 16 MB, for any number of
#: keys.  With 10 bits a key it is sized for 13 million; beyond that more keys
#: pass that are not in the set.
MOST_BLOCKS = 1 << 18
_KEYS_PER_BLOCK = 50


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> list[Column]:
    """One bit for each of the block's eight words, six bits of a second hash choosing each."""
    second = F.xxhash64(key, F.lit("bits"))
    return [F.call_function("shiftleft", F.lit(1).cast("long"),
                            F.shiftright(second, 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(8)]


def bloom_filter(keys: DataFrame, count: int) -> tuple[DataFrame, int]:
    """The filter of the one column of about ``count`` keys, as rows (block, w0 ... w7), and its number of blocks."""
    blocks = max(1, min(MOST_BLOCKS, count // _KEYS_PER_BLOCK + 1))
    key = F.col(keys.columns[0])
    words = keys.select(_block(key, blocks).alias("block"), *[b.alias(f"w{i}") for i, b in enumerate(_bits(key))])
    return words.groupBy("block").agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(8)]), blocks


def with_possible_hits(df: DataFrame, key: Column, name: str, filter_rows: DataFrame, blocks: int) -> DataFrame:
    """``df`` with a boolean ``name``: false only where ``key`` is surely not in the set.  A null key is not."""
    packed = F.broadcast(filter_rows.select("block", F.array(*[f"w{i}" for i in range(8)]).alias("filter_words")))
    held = df.withColumn("filter_block", _block(key, blocks)).join(
        packed.withColumnRenamed("block", "filter_block"), "filter_block", "left")
    hit = F.lit(True)
    for i, bit in enumerate(_bits(key)):
        hit &= F.get("filter_words", F.lit(i)).bitwiseAND(bit) != 0
    return held.withColumn(name, F.coalesce(hit, F.lit(False)) & key.isNotNull()).drop("filter_block", "filter_words")

"""Similar texts in groups too large to compare every text with every other.

Two sets that reach a similarity threshold share at least one of their rarest
shingles, whatever common passages they hold besides.  Groups by those
shingles are small, except for families of copies.  There most texts are in
one component already, and only the others are compared with all members.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Texts of a group that are compared with as many others in one go.
_PART = 1000


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(key, size, id): groups of texts that share one of their rarest shingles.

    A set of n shingles shares at least ``percent`` / 100 * n of them with a
    similar one, so the two meet in the other shingles and one more, taken in
    any order common to all sets.  Here it is the rarest first.
    """
    rows = sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("key"))
    held = rows.groupBy("key").agg(F.count("*").alias("held"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("held", "key"))
    chosen = (rows.join(held, "key").withColumn("place", place)
              .where((F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1) & (F.col("held") > 1))
              .select("key", "id"))
    sizes = chosen.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    return chosen.join(sizes, "key").select("key", "size", "id")


def _compare(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids, component, n = table["id"], table["component"].to_numpy(), table["n"].to_numpy()
        sketch = pc.list_flatten(table["narrow"]).to_numpy().reshape(len(n), -1)
        visits = table["visits"].to_numpy(zero_copy_only=False)
        here, guests = np.flatnonzero(~visits), np.flatnonzero(visits)
        left, right = [here[:0]], [here[:0]]
        for guest in guests:
            total = n[here] + n[guest]
            differing = np.bitwise_count(sketch[here] ^ sketch[guest]).sum(axis=1, dtype=np.int64)
            near = here[(component[here] != component[guest])
                        & (100 * np.minimum(n[here], n[guest]) >= percent * np.maximum(n[here], n[guest]))
                        & ((100 + percent) * differing <= (100 - percent) * total)]
            left.append(near)
            right.append(np.full(len(near), guest))
        return pa.table({"x": ids.take(pa.array(np.concatenate(left))), "y": ids.take(pa.array(np.concatenate(right)))})
    return run


def pairs_across(placed: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) within groups (key, id, component) whose texts are in different
    components and may be similar by size and narrow sketch.

    The texts outside a group's largest component visit all its members.  Both
    sides are dealt out to parts, so that no task holds a whole group.
    """
    by_component = placed.groupBy("key", "component").agg(F.count("*").alias("held"))
    groups = (by_component.groupBy("key").agg(F.sum("held").alias("all"), F.max("held").alias("most"),
                                              F.max_by("component", F.struct("held", "component")).alias("main"))
              .select("key", "main", F.ceil(F.col("all") / _PART).alias("parts"),
                      F.ceil((F.col("all") - F.col("most")) / _PART).alias("guest_parts"))
              .where("guest_parts > 0"))
    rows = placed.join(groups, "key").join(sketches.select("id", "n", "narrow"), "id")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    columns = ["key", "id", "component", "n", "narrow"]
    here = rows.select(*columns, F.pmod(F.xxhash64("id"), "parts").alias("part"),
                       every("guest_parts").alias("guest_part"), F.lit(False).alias("visits"))
    guests = rows.where("component <> main").select(*columns, every("parts").alias("part"), F.pmod(
        F.xxhash64("id"), "guest_parts").alias("guest_part"), F.lit(True).alias("visits"))
    id_type = placed.schema["id"].dataType.simpleString()
    return (here.unionByName(guests).groupBy("key", "part", "guest_part")
            .applyInArrow(_compare(percent), f"x {id_type}, y {id_type}")
            .select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct())

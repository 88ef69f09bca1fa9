"""How document filters interact: what each would remove in every order of applying them.

A document's failed filters are a bit mask, so a part of the corpus is
described by one count per mask.  Each of these cells is folded over all
orders of the filters at once, and the results of a part's cells are added up.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.quality import split_words
from starloom.llm.tables import keep

#: Conditions under which a text fails, by the letter of the filter.  They get the text and its words.
TEXT_FILTERS = {
    "A": lambda text, words: F.size(words) < 50,
    "B": lambda text, words: 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
    "C": lambda text, words: 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 5 * F.length(text),
    "D": lambda text, words: text.rlike("[#$%&*|]"),
}
#: The filter of texts that a smaller id has too.
COPY_FILTER = "E"

_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failure_cells(docs: DataFrame, labels: DataFrame, part_column: str = "source", id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """(part, mask, n, good, toxic): documents by the filters that they fail.

    Bit 0 of ``mask`` is the first of TEXT_FILTERS, the bit after the last one
    COPY_FILTER.  ``good`` and ``toxic`` count those that any row of ``labels``
    (same id column, quality, toxic) gives a 1.  Null texts are empty, a null
    part is the empty string.  Of rows that repeat an id and a text only one is
    no copy; null ids come after all others.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    known = labels.groupBy(F.col(id_column).alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    split = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
                        text.alias("text"), split_words(text).alias("words"))
    bits = [F.when(fails(F.col("text"), F.col("words")), 1 << i).otherwise(0) for i, fails in enumerate(TEXT_FILTERS.values())]
    judged = (split.select("id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), sum(bits[1:], bits[0]).alias("mask"))
              .join(known, "id", "left")
              .withColumns({name: F.coalesce(name, F.lit(False)) for name in ("good", "toxic")}))
    # equal texts fail the same text filters, so a group of copies comes down to a row per part and label
    groups = keep(judged.groupBy("digest", "part", "mask", "good", "toxic").agg(F.count("*").alias("n"), F.min("id").alias("first")))
    state = F.struct("part", "mask", "good", "toxic")
    first = groups.groupBy("digest").agg(F.min_by(state, F.struct(F.col("first").isNull(), "first", state)).alias("one"))
    copy = 1 << len(TEXT_FILTERS)
    # all count as copies but one of each text, which moves from the cell of copies to that of first texts
    moved = first.select("one.*").groupBy("part", "mask", "good", "toxic").agg(F.count("*").alias("n"))
    cells = (groups.select("part", F.col("mask") + copy, "good", "toxic", "n")
             .union(moved.select("part", F.col("mask") + copy, "good", "toxic", -F.col("n"))).union(moved))
    weigh = lambda holds: F.sum(F.when(holds, F.col("n")).otherwise(0))
    return (cells.toDF("part", "mask", "good", "toxic", "n").groupBy("part", "mask")
            .agg(F.sum("n").alias("n"), weigh(F.col("good")).alias("good"), weigh(F.col("toxic")).alias("toxic"))
            .where("n > 0"))


def _steps(orders: Column) -> Column:
    """What the documents of one cell add to every step of every order, as one array."""
    def fold(order: Column) -> Column:
        def step(state: Column, bit: Column) -> Column:
            fails, before = F.col("mask").bitwiseAND(bit) != 0, F.col("mask").bitwiseAND(state["tried"]) != 0
            weigh = lambda holds, weight="n": F.when(holds, F.col(weight)).otherwise(F.lit(0).cast("long"))
            counts = (weigh(~fails & ~before), weigh(fails & ~before), weigh(fails & before), weigh(F.col("mask") == bit),
                      weigh(fails & ~before, "good"), weigh(fails & ~before, "toxic"))
            return F.struct((state["tried"] + bit).alias("tried"), F.concat(state["steps"], F.array(
                F.struct(*[c.alias(name) for name, c in zip(_COUNTS, counts)]))).alias("steps"))
        none = F.array().cast(f"array<struct<{', '.join(f'{name}: bigint' for name in _COUNTS)}>>")
        return F.aggregate(order, F.struct(F.lit(0).alias("tried"), none.alias("steps")), step, lambda s: s["steps"])
    return F.flatten(F.transform(orders, fold))


def filter_interactions(cells: DataFrame, letters: str) -> DataFrame:
    """One row per part, order of the filters and step: what the step's filter does there.

    ``cells`` has part, mask, n, good and toxic as :func:`failure_cells` gives
    them; bit i of the mask belongs to ``letters[i]``.  Columns: part,
    filter_order, step (from 1), kept (documents left after the step), removed,
    redundant (fail here but are gone already), unique_fails (fail only this
    filter), good_lost, toxic_lost, and shapley: what the filter removes, summed
    over all orders.
    """
    bits = {letter: 1 << i for i, letter in enumerate(letters)}
    names = ["".join(p) for p in permutations(letters)]
    constant = lambda value, kind: F.from_json(F.lit(json.dumps(value)), kind)
    orders = constant([[bits[letter] for letter in name] for name in names], "array<array<int>>")
    add = lambda a, b: F.struct(*[(a[name] + b[name]).alias(name) for name in _COUNTS])
    # a part has at most one cell per mask
    merged = (cells.select("part", _steps(orders).alias("steps")).groupBy("part").agg(F.collect_list("steps").alias("cells"))
              .select("part", F.aggregate(F.slice("cells", 2, F.size("cells")), F.get("cells", F.lit(0)),
                                          lambda total, cell: F.zip_with(total, cell, add)).alias("steps")))
    rows = (merged.select("part", F.posexplode("steps").alias("at", "s"))
            .select("part", F.get(constant(names, "array<string>"), F.floor(F.col("at") / len(letters)).cast("int"))
                    .alias("filter_order"), (F.col("at") % len(letters) + 1).alias("step"), "s.*"))
    return _with_shapley(rows)


def _with_shapley(rows: DataFrame) -> DataFrame:
    letter = F.col("filter_order").substr(F.col("step"), F.lit(1))
    totals = rows.groupBy(F.col("part").alias("of"), letter.alias("letter")).agg(F.sum("removed").alias("shapley"))
    return (rows.withColumn("letter", letter).join(totals.withColumnRenamed("of", "part"), ["part", "letter"])
            .select("part", "filter_order", "step", *_COUNTS, "shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame, part_column: str = "source", id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """:func:`filter_interactions` of TEXT_FILTERS and COPY_FILTER over ``docs``.  An empty table gives no rows."""
    return filter_interactions(failure_cells(docs, labels, part_column, id_column, text_column),
                               "".join([*TEXT_FILTERS, COPY_FILTER]))

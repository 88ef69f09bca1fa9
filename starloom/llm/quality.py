"""Quality rules for documents, applied as a short-circuit cascade.

Every rule is a SQL expression over a text.  The cascade tries the rules in
the order of rejected documents per second of work, both measured on a sample,
and stops at the first rule that rejects.  The order changes the cost and the
reported rule, never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WHITE = r"\x20\x09-\x0D"
#: Rows on which the rules' cost and selectivity are measured.
SAMPLE_ROWS = 2000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{_WHITE}]+"), "")


def repeated_window_words(words: Column, size: int = 3) -> Column:
    """How many words lie in windows of ``size`` words that occur more than once."""
    def key(i: Column) -> Column:
        return F.xxhash64(*[F.get(words, i + k) for k in range(size)])

    def covered(windows: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(windows, k)["key"] == x["key"], F.lit(False))
        repeated = F.filter(windows, lambda x, k: same(x, k - 1) | same(x, k + 1))
        none = F.struct(F.lit(0).alias("until"), F.lit(0).alias("total"))
        return F.aggregate(F.sort_array(F.transform(repeated, lambda x: x["at"])), none, lambda s, at: F.struct(
            (at + size).alias("until"), (s["total"] + at + size - F.greatest(s["until"], at)).alias("total")),
            lambda s: s["total"])

    places = F.sequence(F.lit(0), F.size(words) - size)
    count = _let(F.transform(places, key), lambda keys: F.when(F.size(F.array_distinct(keys)) < F.size(keys), _let(
        F.sort_array(F.transform(keys, lambda key, at: F.struct(key.alias("key"), at.alias("at")))), covered))
        .otherwise(0))
    return F.when(F.size(words) >= size, count).otherwise(0).cast("long")


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(f"[^{_WHITE}]"))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


#: What the rules measure, by name, from a text and its words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words).cast("long"),
    "word_chars": lambda text, words: F.length(F.array_join(words, "")).cast("long"),
    "n_symbols": lambda text, words: F.regexp_count(F.coalesce(text, F.lit("")), F.lit("[#*$%&|<>]")).cast("long"),
    "n_lines": lambda text, words: F.regexp_count(F.coalesce(text, F.lit("")), F.lit("\n")).cast("long") + 1,
    "n_dup_lines": lambda text, words: repeated_lines(text),
    "n_repeat_words": lambda text, words: repeated_window_words(words),
    "n_distinct_words": lambda text, words: F.size(F.array_distinct(words)).cast("long"),
}


Measures = Callable[[str], Column]


@dataclass(frozen=True)
class Rule:
    """Rejects a document where ``rejects`` holds; it gets the measures by name."""

    name: str
    rejects: Callable[[Measures], Column]


BASE_RULES = (Rule("too few words", lambda m: m("n_words") < 50),
              Rule("repeated passages", lambda m: 100 * m("n_repeat_words") > 50 * m("n_words")))
RULES = (*BASE_RULES,
         Rule("symbols", lambda m: 100 * m("n_symbols") > 20 * m("n_words")),
         Rule("repeated lines", lambda m: 100 * m("n_dup_lines") > 50 * m("n_lines")),
         Rule("few distinct words",
              lambda m: (m("n_words") < 1000) & (100 * m("n_distinct_words") < 30 * m("n_words"))),
         Rule("word length", lambda m: ~m("word_chars").between(2 * m("n_words"), 15 * m("n_words"))))


def failed_rule(rules: Sequence[Rule], measures: Measures) -> Column:
    """The name of the first of ``rules`` that rejects, null if none does.  Later rules are not computed."""
    return reduce(lambda rest, rule: F.when(rule.rejects(measures), rule.name).otherwise(rest),
                  reversed(rules), F.lit(None).cast("string"))


def failed_rule_of(text: Column, rules: Sequence[Rule]) -> Column:
    """:func:`failed_rule` straight from a text, which computes only what the cascade reaches."""
    return _let(split_words(text), lambda words: failed_rule(rules, lambda name: MEASURES[name](text, words)))


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text") -> list[Rule]:
    """``rules`` by documents rejected per second, measured on the first SAMPLE_ROWS documents.

    Spark reads only as many partitions as hold them, and only verdicts reach
    the driver.  What reading alone takes is no rule's cost.
    """
    text = F.col(text_column).cast("string")

    def measure(verdict: Column) -> tuple[int, float]:
        sample = docs.select(F.coalesce(verdict, F.lit(False)).alias("rejected")).limit(SAMPLE_ROWS)
        sample.collect()  # compiles the rule
        start = time.perf_counter()
        rejected = sum(row.rejected for row in sample.collect())
        return rejected, time.perf_counter() - start

    _, reading = measure(F.length(text) < 0)
    worth = {}
    for rule in rules:
        rejected, seconds = measure(failed_rule_of(text, [rule]).isNotNull())
        worth[rule.name] = rejected / max(seconds - reading, 0.001)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def judge(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document: id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, failed_rule.

    Words are split at ASCII white space.  A null or empty text has none, and
    fails for having too few.  ``failed_rule`` is null for documents to keep.
    """
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    text = F.col(text_column).cast("string")
    measured = (docs.select(F.col(id_column).alias("id"), text.alias("text"), split_words(text).alias("words"))
                .select("id", "text", "words", *[MEASURES[n](F.col("text"), F.col("words")).alias(n) for n in shown]))
    value = lambda name: F.col(name) if name in shown else MEASURES[name](F.col("text"), F.col("words"))
    return measured.select(F.col("id").alias(id_column), *shown,
                           failed_rule(order_rules(docs, rules, text_column), value).alias("failed_rule"))


def keep_good(docs: DataFrame, text_column: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` without the rows that a rule rejects, null and empty texts among them."""
    ordered = order_rules(docs, rules, text_column)
    return docs.where(failed_rule_of(docs[text_column].cast("string"), ordered).isNull())

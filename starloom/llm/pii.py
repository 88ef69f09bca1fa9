"""Personal data in text: fixed patterns, and identifiers found by their context.

Entities that a regular expression recognises are seeds.  The words right
before an identifier are a lexical pattern; patterns and identifiers form a
graph.  Scores travel over it for a few rounds: a pattern is as reliable as
the identifiers that follow it, an identifier that is no seed as its best
pattern.  Reliable patterns then mark every identifier that follows them,
whatever it looks like.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import keep

ROUNDS = 3
#: Matches of one text whose places are counted in one go.
_BLOCK = 300
#: A pattern is reliable when this share of the identifiers after it, two doubtful ones added, are of one kind.
RELIABLE = 0.8

_SPAN = "struct<start: int, end: int, value: string, before: string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right counts double."""
    places = F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1)))
    value = lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
    doubled = lambda v: F.when(v > 4, 2 * v - 9).otherwise(2 * v)
    total = F.aggregate(F.transform(places, lambda i: F.when(i % 2 == 0, doubled(value(i))).otherwise(value(i))),
                        F.lit(0), lambda a, b: a + b)
    return (F.length(digits) > 0) & (total % 10 == 0)


@dataclass(frozen=True)
class Entity:
    """A kind of personal data.  ``hint`` is a cheap test that any text with a match passes."""

    kind: str
    pattern: str
    hint: str

    def accepts(self, value: Column) -> Column:
        count = F.length(_digits(value))
        if self.kind == "ip":
            return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", "").rlike(
                "^([0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))
        if self.kind == "card":
            return count.between(13, 19) & _passes_luhn(_digits(value))
        if self.kind == "phone":
            return count.between(9, 15)
        return F.lit(True)


# The possessive quantifiers and look-behinds keep long runs of letters or
# digits linear; the matches are those of the plain patterns.
ENTITIES = (
    Entity("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Entity("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]"),
    Entity("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])", "[0-9][ -]?[0-9]"),
    Entity("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]"),
)
#: Identifiers for the graph: a run of at least six characters with a digit.
_IDENTIFIER = r"(?<![A-Za-z0-9@._%+-])(?=[A-Za-z@._%+-]*+[0-9])[A-Za-z0-9@._%+-]{5,}[A-Za-z0-9]"
#: Seeds of the graph beside the entities: long keys in hexadecimal digits.
_SECRET = "^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]{32,}$"
KINDS = (*(e.kind for e in ENTITIES), "secret")


def _spans(text: Column, pattern: str) -> Column:
    """All matches in order with their places in characters and the text right before each.

    A growing array is copied for every element added to it.  So places are
    first counted within blocks of matches, and then the blocks are put together.
    """
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("found"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"),
                        F.right(pair["gap"], F.lit(40)).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    def append(state: Column, block: Column) -> Column:
        moved = F.transform(block["found"], lambda s: F.struct(
            (s["start"] + state["at"]).alias("start"), (s["end"] + state["at"]).alias("end"), s["value"].alias("value"),
            s["before"].alias("before")))
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["found"], moved).alias("found"))

    def put_together(pairs: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), F.lit(_BLOCK)),
                             lambda first: F.aggregate(F.slice(pairs, first, F.lit(_BLOCK)), none, add))
        return F.aggregate(blocks, none, append, lambda state: state["found"])

    # a gap without a match follows the last one
    pairs = F.filter(F.zip_with(gaps, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value"))),
                     lambda pair: pair["value"].isNotNull())
    return F.get(F.transform(F.array(pairs), put_together), F.lit(0))


def entity_spans(text: Column, entity: Entity) -> Column:
    """The entity's valid matches, leftmost and without overlap, each with its place and the text before it."""
    found = F.filter(_spans(text, entity.pattern), lambda s: entity.accepts(s["value"]))
    named = F.transform(found, lambda s: F.struct(F.lit(entity.kind).alias("kind"), *[
        s[name].alias(name) for name in ("start", "end", "value", "before")]))
    return F.when(text.rlike(entity.hint), named).otherwise(F.array().cast(
        "array<struct<kind: string, start: int, end: int, value: string, before: string>>"))


def reliable_patterns(occurrences: DataFrame) -> DataFrame:
    """(pattern, kind) of the contexts that nearly always precede one kind of identifier.

    ``occurrences`` has pattern, value and seed: the kind that the value shows
    by itself, or null.
    """
    edges = keep(occurrences.groupBy("pattern", "value").agg(F.max("seed").alias("seed")))
    support = edges.groupBy("pattern").agg(F.count("*").alias("n"))
    scored = edges.select("pattern", "value", F.col("seed").alias("kind"), F.when(F.col("seed").isNotNull(), 1.0)
                          .otherwise(0.0).alias("score"))
    for _ in range(ROUNDS):
        patterns = (scored.where("kind is not null").groupBy("pattern", "kind").agg(F.sum("score").alias("score"))
                    .groupBy("pattern").agg(F.max(F.struct("score", "kind")).alias("best"))
                    .join(support, "pattern")
                    .select("pattern", "best.kind", (F.col("best.score") / (F.col("n") + 2)).alias("score")))
        values = (edges.where("seed is null").join(patterns, "pattern")
                  .groupBy("value").agg(F.max(F.struct("score", "kind")).alias("best")))
        scored = keep(edges.where("seed is not null").select("pattern", "value", F.col("seed").alias("kind"),
                                                             F.lit(1.0).alias("score"))
                      .unionByName(edges.where("seed is null").join(values, "value")
                                   .select("pattern", "value", "best.kind", "best.score")))
    return patterns.where(F.col("score") >= RELIABLE).select("pattern", "kind")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: (id, base, found), both arrays of (kind, start, end).

    ``base`` has the matches of the fixed patterns, ``found`` the identifiers
    that reliable contexts add.  Places count characters, ends excluded, and
    spans go by kind as in KINDS, then by start.  Null and empty texts have
    none.  Ids must be distinct.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    source = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    entities = F.concat(*[entity_spans(F.col("text"), e) for e in ENTITIES])
    base = F.transform("entities", lambda s: F.struct(*[s[name].alias(name) for name in ("kind", "start", "end")]))
    spotted = keep(source.select("id", entities.alias("entities"), F.when(
        F.col("text").rlike("[0-9]"), _spans(F.col("text"), _IDENTIFIER)).alias("identifiers"))).withColumn("base", base)
    context = lambda before: F.lower(F.regexp_extract(before, r"((?:\S+\s+){0,2}\S*)$", 1)).alias("pattern")
    # the text before an identifier begins after the last one, so that of an entity has to as well
    seeds = (spotted.select(F.explode("entities").alias("e"))
             .select(context(F.element_at(F.split("e.before", _IDENTIFIER), -1)), "e.value", F.col("e.kind").alias("seed")))
    others = (spotted.select("id", "base", F.explode("identifiers").alias("i"))
              .select("id", context(F.col("i.before")), "i.value",
                      F.when(F.col("i.value").rlike(_SECRET), "secret").alias("seed"), "i.start", "i.end",
                      F.exists("base", lambda b: (b["start"] < F.col("i.end")) & (b["end"] > F.col("i.start")))
                      .alias("in_base"))
              .where("trim(pattern) <> '' and (not in_base or seed is not null)"))
    occurrences = seeds.where("trim(pattern) <> ''").unionByName(others.select("pattern", "value", "seed"))
    new = (others.where(~F.col("in_base")).join(reliable_patterns(occurrences), "pattern")
           .groupBy("id").agg(F.collect_list(F.struct("kind", "start", "end")).alias("found")))
    order = F.sort_array(F.transform("found", lambda s: F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"), s["start"].alias("start"), s.alias("span"))))
    return (spotted.select("id", "base").join(new, "id", "left")
            .select(F.col("id").alias(id_column), "base",
                    F.coalesce(F.transform(order, lambda s: s["span"]), F.array()).alias("found")))

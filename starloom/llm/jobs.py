"""The operators applied to the tables of a folder, one result row per document, page, piece or conversation."""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (chat, contamination, exact_copies, filter_audit, jaccard, licenses, line_dedup, ngram_lm, packing,
                          periodic_runs, pii, quality)


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def tokenizer_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts behind the quality rules for every document, and whether the rules keep it."""
    judged = quality.judge(read(spark, root, "documents"))
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), F.col("failed_rule").isNull().alias("kept"))


def formatted_conversation_digests(messages: DataFrame) -> DataFrame:
    """Formats (conv_id, turn, role, text) rows and reads the turns and loss spans back from the result."""
    formatted = chat.format_conversations(messages.withColumn("parts", chat.text_parts(F.col("text"))))

    def digest(frames):
        for frame in frames:
            rows = []
            for text, spans in zip(frame["formatted"], frame["loss_spans"]):
                turns = chat.read_back(text)
                learned = "".join(chat.unescape(text[s["start"]:s["end"]]) for s in spans)
                rows.append((len(turns),
                             hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                             len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            yield pd.concat([frame[["conv_id"]].reset_index(drop=True), pd.DataFrame(rows, columns=[
                "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])], axis=1)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "loss_spans").mapInPandas(
        digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                "formatted_chars long")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicate documents that each document belongs to."""
    return jaccard.near_duplicates(read(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, root, "documents"), tokenizer_definition())


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind and all places."""
    found = pii.find_personal_data(read(spark, root, "documents"))
    counts = [F.size(_of_kind(F.col("base"), e.kind)).cast("long").alias(f"n_{e.kind}") for e in pii.ENTITIES]
    by_start = F.sort_array(F.transform(F.concat("base", "found"), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    everything = F.flatten(F.array(*[_of_kind(by_start, kind) for kind in pii.KINDS]))
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
                        _joined(everything).alias("spans"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return ngram_lm.score_documents(read(spark, root, "documents"), held_out)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return licenses.find_licenses(read(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark items word by word, and which items."""
    found = contamination.verbatim_matches(read(spark, root, "documents"), read(spark, root, "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter(F.transform("matches", lambda m: m["item_id"]), lambda i: i.isNotNull())))
    hit = contamination.words_hit(F.col("matches"))
    return (found.select("doc_id", "n_words", hit.alias("n_hit"), items.alias("items"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")))


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """What each document keeps when every shared line stays only in the first document that has it."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return line_dedup.LineIndex.build(docs).clean(docs).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def equal_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents have equal texts, and which of them stays."""
    return exact_copies.exact_copies(read(spark, root, "documents"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest run of repeated words in each (doc_id, text) row, with digests of all runs and of the text without repeats."""
    found = periodic_runs.find_runs(docs)
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, start, period = F.col("best.length"), -F.col("best.start"), -F.col("best.period")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.call_function("div", 1000 * length, period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def filter_audit_by_source(spark: SparkSession, root: str) -> DataFrame:
    """What every filter removes from each source, in every order of applying the filters."""
    return filter_audit.audit_filters(read(spark, root, "documents"), read(spark, root, "labels"))

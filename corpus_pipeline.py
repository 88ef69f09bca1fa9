"""A training corpus from raw documents, in five stages.

Each stage takes what the one before it kept, as a table, and returns a
DataFrame; all but the last return the columns of ``documents`` and, as the
last column, a row number.  The first stage numbers the rows, in the order in
which the table is read, and the others choose rows by that number, as a
``doc_id`` may be null or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import contamination, jaccard, line_dedup, packing, quality
from starloom.llm.jobs import read, tokenizer_definition
from starloom.llm.tables import drop, keep


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule, with their row numbers."""
    row = "row_number"
    while row in {name.lower() for name in docs.columns}:
        row += "_"
    return quality.keep_good(docs).withColumn(row, F.monotonically_increasing_id())


def lines_once(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with each shared line left only where it is first; those that lose all their words go."""
    return line_dedup.without_shared_lines(docs, docs.columns[-1]).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard.first_of_each_group(docs, docs.columns[-1])


def benchmark_free(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return contamination.without_benchmark(docs, read(spark, sf_dir, "benchmark"), docs.columns[-1])


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the documents' token sequences and their places in training sequences."""
    return packing.pack_documents(docs, tokenizer_definition(), with_ids=True)


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", lines_once),
    ("near-duplicate join", one_of_each_group),
    ("benchmark decontamination", benchmark_free),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each one's result written before the next reads it."""
    docs = keep(good_quality(spark, read(spark, sf_dir, "documents"), sf_dir))
    for _, stage in STAGES[1:-1]:
        before = docs
        docs = keep(stage(spark, before, sf_dir))
        drop(before)
    return STAGES[-1][1](spark, docs, sf_dir)

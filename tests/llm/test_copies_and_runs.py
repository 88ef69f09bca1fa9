"""Exact copies, periodic runs and the filter audit against plain Python, on small made-up texts."""

import os
import random

import pyarrow as pa
import pytest

import brute_force as brute
from starloom.llm import exact_copies, filter_audit, jobs, periodic_runs
from starloom.llm.words import WHITE_SPACE, hash_words

# columns named like the operators' own must not disturb them
SCHEMA = "doc_id long, text string, source string, id string, part string, kept string, n string"


def _docs(spark, rows):
    return spark.createDataFrame([(*row, "id", "part", "kept", "n") for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    random.seed(6)
    pool = [None, "", " ", "\n \t", "a b", "a  b", "a\nb", "A b", "a b ", "é b", "x" * 300_000, "x" * 299_999 + "y",
            "Loud TEXT # here", " ".join(f"w{i}" for i in range(60)), "same word " * 40]
    some = [(i, random.choice(pool), random.choice(["web", "book", None])) for i in range(300)]
    return some + [(1000 + i, "one text that fills a third", "web") for i in range(150)]


def test_exact_copies(spark, rows):
    got = exact_copies.exact_copies(_docs(spark, rows).repartition(5)).collect()
    assert sorted(map(tuple, got)) == brute.equal_texts([r[:2] for r in rows])
    left = exact_copies.without_copies(_docs(spark, rows))
    assert left.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    assert left.count() == sum(r.kept for r in got)
    assert exact_copies.exact_copies(_docs(spark, rows[:0])).count() == 0


def test_exact_copies_with_null_and_repeated_ids(spark):
    found = exact_copies.exact_copies(_docs(spark, [(None, "a", None), (2, "a", None), (2, "a", None), (None, "b", None)]))
    rows = sorted((r.text_sha256 == brute.sha("a"), r.keep_id or -1, r.group_size, r.kept) for r in found.collect())
    assert rows == [(False, -1, 1, True), (True, 2, 3, False), (True, 2, 3, False), (True, 2, 3, True)]


def test_runs_of_random_words(monkeypatch):
    random.seed(7)
    monkeypatch.setattr(periodic_runs, "_PAIRS_AT_ONCE", 500)
    texts = ["", "a", "a a a a a", "a a a a a a", "a A a A a A a A", "a b a b a b a b"]
    for _ in range(200):
        words = [random.choice("abcdefghijkl"[:random.choice((2, 3, 12))]) for _ in range(random.randrange(1, 200))]
        start, period = random.randrange(len(words)), random.randrange(1, 50)
        period = min(period, len(words) - start)
        texts.append(" ".join(w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)))
    found = periodic_runs.word_runs(*hash_words(pa.array(texts), WHITE_SPACE, any_case=False))
    for number, text in enumerate(texts):
        own = [(start, end - start, period) for text, start, end, period in found.tolist() if text == number]
        assert own == brute.runs(text.split())


def test_run_digests(spark):
    texts = [None, "", "no repeats here", "go on " * 300 + "and stop", "x\n" * 50_000, " ".join(f"w{i}" for i in range(20_000)),
             "a b a b a b a b c c c c c c c c"]
    docs = _docs(spark, [(i, text, None) for i, text in enumerate(texts)])
    for r in jobs.run_digests(docs).collect():
        words = (texts[r.doc_id] or "").split()
        found = [(0, 50_000, 1)] if r.doc_id == 4 else [] if r.doc_id == 5 else brute.runs(words)
        best = min(found, key=lambda run: (-run[1], run[0], run[2]), default=None)
        assert (r.start, r.length, r.period) == (best or (None,) * 3) and r.n_runs == len(found)
        assert r.exponent_milli == (1000 * best[1] // best[2] if best else None)
        assert r.runs_sha256 == brute.sha("".join(f"{a},{b},{c}\n" for a, b, c in found))
        assert r.collapsed_sha256 == brute.sha(brute.collapsed(words, found))
    assert jobs.run_digests(_docs(spark, [])).count() == 0


def test_filter_audit(spark, rows):
    labels = {i: (i % 3 == 0, i % 7 == 0) for i in range(0, 1100, 2)}
    table = spark.createDataFrame([(i, int(good), int(toxic)) for i, (good, toxic) in labels.items()] * 2 + [(3, None, None)],
                                  "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(_docs(spark, rows), table).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == brute.filter_audit(rows, labels) and len(found) == 3 * 600
    assert filter_audit.audit_filters(_docs(spark, rows), table.limit(0)).where("toxic_lost > 0").count() == 0
    assert filter_audit.audit_filters(_docs(spark, []), table).count() == 0


def test_whole_tables(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet").collect()
    assert sorted(map(tuple, jobs.equal_documents(spark, root).collect())) == brute.equal_texts([(r.doc_id, r.text) for r in docs])
    assert jobs.filter_audit_by_source(spark, root).count() == 600 * len({r.source or "" for r in docs})

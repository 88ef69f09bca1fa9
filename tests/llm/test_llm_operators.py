"""The training-data operators against plain Python versions, on made-up rows with odd ones among them."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute_force as brute
from starloom.llm import (chat, contamination, jaccard, jobs, large_groups, licenses, line_dedup, ngram_lm, packing, pii,
                          quality)
from starloom.llm.url_filter import TRACKING_PARAMETERS, UrlRule, judge_urls

SCHEMA = "doc_id long, text string, n string, key string, id string, row string"
ITEMS = [(1, "one two three four five six seven eight nine ten eleven twelve"), (2, "short item"), (3, None), (4, ""),
         (2, "short item"), (5, "--- !!")]


def _texts():
    """Made-up texts: null, empty, blank, very long, equal, nearly equal, and with invented personal data."""
    random.seed(3)
    words = [f"w{i}" for i in range(4000)]
    base = [random.choice(words) for _ in range(120)]
    near = [base[:i] + ["changed"] + base[i + 1:] for i in (3, 60, 110)]
    texts = [None, "", " \n\t", "a", "a b c", "A  b\nC", " ".join(base), " ".join(base).upper(), *map(" ".join, near),
             " ".join(random.choice(words) for _ in range(30_000)), "x" * 200_000, "7" * 50_000, "same same same " * 60,
             "A shared line here\nown words\n  a SHARED line here\t\nshort", "a shared line here", "É Shared\né shared line\nÉ SHARED LINE",
             "x " + ITEMS[0][1].upper() + ", y. Short-item", "mail a.b@c.example, a@b@c.de x@y.z_q@r.s ip 1.2.3.4.5.6.7.8 999.1.1.1",
             "card 4111 1111 1111 1111 or 4111-1111-1111-1112 tel +1 (555) 010-0199 +12", "Released under the MIT License."]
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "n", "key", "id", "row") for k, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures_and_verdicts(docs, texts, empty):
    rows = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert {k: tuple(r)[1:6] for k, r in rows.items()} == {k: brute.quality(t) for k, t in texts.items()}
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, r in rows.items() if r.failed_rule is None} >= {6, 11}
    assert quality.judge(empty).count() == 0


def test_near_duplicates(docs, texts, empty):
    found = {r[0]: (r[1], r[2]) for r in jaccard.near_duplicates(docs).collect()}
    assert found == brute.near_duplicates(texts) and found[8][1] == 6
    left = jaccard.first_of_each_group(docs)
    assert left.columns == docs.columns and left.count() == len({c for _, c in found.values()})
    assert jaccard.near_duplicates(empty).count() == 0


def test_near_duplicates_deal_out_block_keys_once(spark, docs, monkeypatch):
    plans, keep = [], jaccard.keep

    def kept(df):
        if "lead" in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString().splitlines())
        return keep(df)

    monkeypatch.setattr(jaccard, "keep", kept)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        jaccard.near_duplicates(docs)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len([line for line in plans[0] if "Exchange hashpartitioning" in line and "Reused" not in line]) == 1


def test_near_duplicates_in_large_groups(spark, monkeypatch):
    # Made-up texts: a chain in which only adjacent ones are similar, and unlike texts around one common passage.
    random.seed(4)
    long, passage = [f"w{i}" for i in range(1200)], [f"p{i}" for i in range(150)]
    texts = [" ".join(long[i:i + 200]) for i in range(0, 1000, 25)]
    texts += [" ".join(passage + [f"{k}u{i}" for i in range(100)]) for k in range(40)]
    random.shuffle(texts)
    texts = dict(enumerate(texts))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    monkeypatch.setattr(jaccard, "_NEIGHBOURS", 1)
    monkeypatch.setattr(large_groups, "_PART", 3)
    found = {r[0]: (r[1], r[2]) for r in jaccard.near_duplicates(docs).collect()}
    assert found == brute.near_duplicates(texts) and len({c for _, c in found.values()}) == 41


@pytest.fixture
def stored_sets(monkeypatch):
    """The number of shingle sets in each table that the search for near duplicates stores."""
    sizes, keep = [], jaccard.keep

    def counted(df):
        kept = keep(df)
        sizes.extend([kept.count()] if "shingles" in kept.columns else [])
        return kept

    monkeypatch.setattr(jaccard, "keep", counted)
    return sizes


def _around_a_passage(n):
    """Made-up texts that hold one common passage and are unlike each other otherwise."""
    return [" ".join([f"p{i}" for i in range(60)] + [f"{k}u{i}" for i in range(190)]) for k in range(n)]


def test_texts_that_only_share_a_passage_get_no_stored_sets(spark, stored_sets):
    texts = dict(enumerate(_around_a_passage(10)))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r[0]: (r[1], r[2]) for r in jaccard.near_duplicates(docs).collect()} == brute.near_duplicates(texts)
    assert sum(stored_sets) == 0


def test_a_common_passage_leads_to_no_search_by_rare_shingles(spark, stored_sets):
    texts = dict(enumerate(_around_a_passage(40) + [" ".join(f"s{i}" for i in range(k, k + 60)) for k in (0, 5)]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r[0]: (r[1], r[2]) for r in jaccard.near_duplicates(docs).collect()} == brute.near_duplicates(texts)
    assert max(stored_sets) == 2


def test_pairs_across_components_of_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(large_groups, "_PART", 3)
    component = {i: 0 if i < 12 else i for i in range(20)}
    placed = spark.createDataFrame([(7, i, c) for i, c in component.items()], "key long, id long, component long")
    sketches = spark.createDataFrame([(i, 100, [0] * 16) for i in component], "id long, n long, narrow array<long>")
    pairs = [tuple(r) for r in large_groups.pairs_across(placed, sketches, 75).collect()]
    assert sorted(pairs) == [(a, b) for a in range(20) for b in range(a) if component[a] != component[b]]


def test_verbatim_matches(spark, docs, texts, empty):
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    found = contamination.verbatim_matches(docs, items)
    rows = {r.doc_id: r for r in found.withColumn("hit", contamination.words_hit(F.col("matches"))).collect()}
    expected = brute.benchmark_hits(texts, ITEMS)
    assert {k: (r.n_words, r.hit, {int(m.item_id) for m in r.matches}) for k, r in rows.items()} == expected
    assert max(m.length for r in rows.values() for m in r.matches) == 12
    assert contamination.verbatim_matches(docs, items.limit(0)).where("size(matches) > 0").count() == 0
    assert contamination.verbatim_matches(empty, items).count() == 0


def test_benchmark_in_repetitive_text(spark):
    # every one of the item's windows is at every place of the first text
    items = spark.createDataFrame([("zeros", "0 " * 60), ("ab", "a b " * 6)], "item_id string, text string")
    docs = spark.createDataFrame([(1, "0 " * 400_000), (2, "x a b a b a b a b a b a y"), (3, "0 0 0")], "doc_id long, text string")
    found = {r.doc_id: [tuple(m) for m in r.matches] for r in contamination.verbatim_matches(docs, items).collect()}
    assert found == {1: [("zeros", 0, 0, 400_000)], 2: [("ab", 0, 1, 11)], 3: []}


def test_benchmark_in_several_blocks_gives_the_same_words(spark, docs, monkeypatch):
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    hits = lambda: {(r[0], r[1]) for r in contamination.verbatim_matches(docs, items).select(
        "doc_id", contamination.words_hit(F.col("matches"))).collect()}
    whole = hits()
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 20)
    assert hits() == whole


def test_shared_lines_go_and_come_back(docs, texts, empty):
    index = line_dedup.LineIndex.build(docs)
    clean = lambda index, docs: {r.row.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in index.clean(docs).collect()}
    assert clean(index, docs) == brute.without_shared_lines(texts)
    some = docs.where("doc_id % 2 = 0")
    apart = index.delete(docs.where("doc_id % 2 = 1").select("doc_id"))
    assert clean(apart, some) == brute.without_shared_lines({k: t for k, t in texts.items() if k % 2 == 0})
    assert clean(apart.insert(docs.where("doc_id % 2 = 1")), docs) == clean(index, docs)
    assert line_dedup.without_shared_lines(docs).columns == docs.columns
    assert line_dedup.without_shared_lines(empty).count() == 0


def test_cuckoo_filter_holds_forgets_and_fills_up():
    random_hashes = np.random.default_rng(1).integers(0, 2**63, 60_000).astype(np.uint64)
    one = line_dedup.CuckooFilter()
    one.insert(random_hashes[:50_000])
    assert not one.full and one.may_hold(random_hashes[:50_000]).all() and one.may_hold(random_hashes[50_000:]).mean() < 0.01
    one.delete(random_hashes[:25_000])
    one = line_dedup.CuckooFilter(one.state())
    assert one.may_hold(random_hashes[25_000:50_000]).all() and one.may_hold(random_hashes[:25_000]).mean() < 0.01
    one.insert(np.random.default_rng(2).integers(0, 2**63, 80_000).astype(np.uint64))
    assert one.full and one.may_hold(random_hashes).all()


def test_language_model(docs, texts, empty):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    rows = {r.doc_id: r for r in ngram_lm.score_documents(docs, held_out).collect()}
    for key, (tokens, known, total, base) in brute.unigram_scores(texts, brute.held_out).items():
        r = rows[key]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (tokens, known, total) and r.base_score == pytest.approx(base)
        assert r.held_out == brute.held_out(key) and r.score < 0
    assert ngram_lm.score_documents(empty, held_out).count() == 0
    assert ngram_lm.score_documents(docs, F.lit(True)).where("score is null or train_tokens <> 0").count() == 0


def test_language_model_learns_from_all_chunks(docs, monkeypatch):
    scores = lambda: {r.doc_id: r.score for r in ngram_lm.score_documents(docs, F.lit(False)).collect()}
    in_one_chunk = scores()
    monkeypatch.setattr(ngram_lm, "CHUNK_BYTES", 20_000)
    assert scores() == pytest.approx(in_one_chunk)


def test_language_model_predicts_held_out_text_better_than_unigrams(spark, data_dir):
    rows = jobs.language_model_scores(spark, os.path.join(data_dir, "sf0.01")).where("held_out").agg(
        F.sum("score"), F.sum("base_score")).first()
    assert rows[0] > 0.9 * rows[1]


def test_packing_round_trip(docs, texts, empty):
    from tokenizers import Tokenizer
    definition = jobs.tokenizer_definition()
    tokenizer = Tokenizer.from_str(definition)
    pieces, sequences = {}, {}
    for r in packing.pack_documents(docs, definition, with_ids=True).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert zlib.crc32(np.array(r.ids, dtype="<u4").tobytes()) == r.ids_crc32
    total = 0
    for key, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted(pieces[key], key=lambda r: r.piece)
        assert [i for r in own for i in r.ids] == ids and all(r.length == 2048 for r in own[1:])
        total += len(ids)
    for places in sequences.values():
        ends = [0, *(a + n for a, n in sorted(places))]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 2048
    assert len(sequences) <= total / 2048 + 2
    assert packing.pack_documents(empty, definition).count() == 0


def test_token_ids_of_odd_texts():
    from tokenizers import Tokenizer
    definition = jobs.tokenizer_definition()
    tokenizer, encoder = Tokenizer.from_str(definition), packing.TextEncoder(definition)
    blank = [" " * 5000, "\n" * 1000, " \n\t" * 700, " \u3000" * 600, "\x1c" * 3000]
    texts = ["a <|endoftext|> b<|endoftext|>", "<|endoftext|>", "<|endoftext", *blank, *(f"x{b}y" for b in blank),
             *(f"x{b} y\n{b}" for b in blank)]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), dtype="<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(encoder.encode(" " * 1_000_000 + "x")) == 4_000_000 and encoder.encode("\n" * 1_000_000)


def test_packing_keeps_documents_with_null_and_repeated_ids(spark):
    texts = [(None, "one"), (None, "one two"), (7, "a b c " * 1500), (7, "a b c " * 1500), (7, "other"), (2 ** 60 + 1, "x")]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    definition = jobs.tokenizer_definition()
    plain = packing.pack_documents(rows, definition).groupBy("length", "ids_crc32").count()
    packed = packing.pack_documents(rows, definition, with_ids=True).collect()
    assert sum(r["count"] for r in plain.collect()) == len(packed) == len({(r.sequence_id, r.offset) for r in packed})
    assert sorted(str(r.doc_id) for r in packed if r.piece == 0) == sorted(str(key) for key, _ in texts)
    assert all(zlib.crc32(np.array(r.ids, dtype="<u4").tobytes()) == r.ids_crc32 for r in packed)


def test_fullest_combination_is_the_best_there_is():
    random.seed(5)
    for _ in range(200):
        counts, limit = np.array([0] + [random.choice((0, 0, 1, 2, 5)) for _ in range(12)] + [1]), 13 + random.randrange(20)
        chosen = packing.fullest_combination(counts, limit)
        totals = {13}
        for length in range(1, 13):
            totals |= {t + length * k for t in totals for k in range(counts[length] + 1)}
        assert sum(chosen) == max(t for t in totals if t <= limit)
        assert all(chosen.count(x) <= counts[x] for x in chosen)


def test_personal_data(spark, docs, texts, empty):
    found = {r.doc_id: [tuple(s) for s in r.base] for r in pii.find_personal_data(docs).collect()}
    assert found == {k: brute.entities(t) for k, t in texts.items()}
    assert pii.find_personal_data(empty).count() == 0


def test_many_identifiers_in_one_text(spark):
    # Made-up addresses.
    text = " ".join(f"u{i}@mail.example" for i in range(100_000))
    spans = pii.entity_spans(F.col("text"), pii.ENTITIES[0])
    row = spark.createDataFrame([(text,)], "text string").select(F.size(spans), F.element_at(spans, -1)).first()
    assert row[0] == 100_000 and text[row[1].start:row[1].end] == row[1].value == "u99999@mail.example"


def test_reliable_context_finds_unseen_identifiers(spark):
    # Made-up keys: twenty look like keys by themselves, the last one does not.
    keys = [f"{i:02d}ab" * 10 for i in range(20)] + ["zq-77-xw"]
    docs = spark.createDataFrame([(i, f"word{i} my key = {k} end") for i, k in enumerate(keys)]
                                 + [(99, "the year 20202020 was fine")], "doc_id long, text string")
    found = {r.doc_id: [s.kind for s in r.found] for r in pii.find_personal_data(docs).collect()}
    assert found[20] == ["secret"] and found[99] == []


def test_entities_of_every_form_teach_their_contexts(spark):
    # Made-up numbers and addresses; the identifier after each context shows no kind by itself.
    known = {"phone": "+1 ({:03d}) 555-0100", "email": "{}@mail.example"}
    rows = [(f"{kind}{i}", f"word{i} my {kind}: " + form.format(i if kind == "phone" else "abcdefghijklmnopqrst"[i]))
            for kind, form in known.items() for i in range(20)]
    rows += [(kind, f"id ab-12345 my {kind}: zq-77-xw end") for kind in known]
    found = {r.doc_id: [s.kind for s in r.found]
             for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert all(found[kind] == [kind] for kind in known)


def test_every_licence_rule_fits_its_own_sentences(spark):
    rows = [(i, ". ".join(licenses.SENTENCES[name][-1] for name in names)) for i, (_, names) in enumerate(licenses.RULES)]
    header = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(
        spark.createDataFrame([*rows, (-1, header)], "doc_id long, text string")).collect()}
    assert found == {i: [license] for i, (license, _) in enumerate(licenses.RULES)} | {-1: ["GPL-3.0"]}


def test_licences(docs, spark, empty):
    (grant,), (notice,) = licenses.SENTENCES["grant"], licenses.SENTENCES["keep-notice"]
    rows = spark.createDataFrame([(1, f"Intro. {grant}:\n\n{notice}.\nRest"), (2, f"{notice}. {grant}."), (3, None)],
                                 "doc_id long, text string")
    assert {r.doc_id: r.licenses for r in licenses.find_licenses(rows).collect()} == {1: ["MIT"], 2: [], 3: []}
    assert {r.doc_id for r in licenses.find_licenses(docs).where("size(licenses) > 0").collect()} == {21}
    assert licenses.find_licenses(empty).count() == 0


HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "GPL-2.0": """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.""",
    "LGPL-2.1": """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "MIT": "This project is released under the MIT License, see LICENSE.",
    "Zlib": "SPDX-License-Identifier: Zlib",
    "AGPL-3.0": "Copyright 2020\nSPDX-License-Identifier: AGPL-3.0-or-later",
}


def test_standard_headers_in_comments(spark):
    shown = {"plain": "{}", "hash": "# {}", "slashes": "// {}", "star": " * {}"}
    rows = [(f"{license} {mark}", "code()\n\n" + "\n".join(form.format(line) for line in text.split("\n")))
            for license, text in HEADERS.items() for mark, form in shown.items()]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r.doc_id: r.licenses for r in found} == {key: [key.split()[0]] for key, _ in rows}


def test_chat_round_trip_with_attachments(spark):
    # Made-up turns, one with control strings of chat templates in its text.
    hostile = "\\### Assistant: </turn> <image 1> \\\\ ok\n<turn user>"
    part = lambda kind, text=None, ref=None, **size: (kind, text, ref, size.get("width"), size.get("height"),
                                                      size.get("seconds"), size.get("pages"))
    turns = [(1, 1, "assistant", [part("text", hostile)]), (1, 0, "us>er", [
        part("text", "see "), part("image", ref="i.png", width=28, height=15), part("audio", ref="a.ogg", seconds=1.5),
        part("document", ref="d.pdf", pages=2)]), (2, None, None, None)]
    rows = spark.createDataFrame(turns, f"conv_id long, turn int, role string, parts array<{chat.PART_TYPE}>")
    found = {r.conv_id: r for r in chat.format_conversations(rows).collect()}
    assert chat.read_back(found[1].formatted) == [("us>er", "see <image 1><audio 2><document 3>"), ("assistant", hostile)]
    assert chat.read_back(found[2].formatted) == [("", "")]
    assert [(a.kind, a.ref, a.n_tokens) for a in found[1].attachments] == [
        ("image", "i.png", 4), ("audio", "a.ogg", 38), ("document", "d.pdf", 2000)]
    span, = found[1].loss_spans
    assert chat.unescape(found[1].formatted[span.start:span.end]) == hostile


def test_urls_against_plain_python(spark):
    import random as r
    r.seed(8)
    parts = ["http", "://", "A.org", "b.a.org", "/x", "/", "?", "q=1", "&", "ref=2", "#", ".", "\n", "www."]
    urls = ["".join(r.choices(parts, k=r.randrange(9))) for _ in range(500)] + ["http://a.org/x#http://b.com?q=1", None]
    listed = r.sample(urls[:500], 60) + ["http://a.org/x"]

    def split(url):
        _, scheme, rest = (url or "").partition("://")
        cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        tail = rest[cut:].partition("#")[0]
        path, _, query = tail.partition("?")
        return (rest[:cut].lower(), path, query) if scheme else ("", "", "")

    def page(url):
        host, path, query = split(url)
        label, _, rest = host.partition(".")
        host = rest if label in ("www", "m", "mobile", "amp") and "." in rest else host
        kept = sorted(p for p in query.split("&") if p and p.split("=")[0] not in TRACKING_PARAMETERS)
        return (host, path.rstrip("/"), kept) if split(url)[0] else None

    rules = [UrlRule("allow", "a.org", "/x"), UrlRule("block", "org", "/x/")]
    blocked = [page(url) for url in listed]

    def verdict(url):
        host, path, _ = split(url)
        fits = [rule for rule in rules if (host == rule.host or host.endswith("." + rule.host)) and path.startswith(rule.path)]
        best = max(fits, key=lambda rule: len(rule.host + rule.path), default=None)
        return (host, path, best and best.host + best.path,
                best.verdict if best else "block" if page(url) and page(url) in blocked else "allow")

    schema = "page_id long, url string"
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), schema), rules,
                       spark.createDataFrame([(u,) for u in listed], "url string"))
    assert {r.page_id: tuple(r)[1:] for r in found.collect()} == {i: verdict(url) for i, url in enumerate(urls)}
    assert judge_urls(spark.createDataFrame([], schema), rules, spark.createDataFrame([], "url string")).count() == 0


def test_url_rules_and_listed_pages(spark):
    urls = [None, "no scheme", "http://A.Example.org/es/1?x=http://b/", "https://example.org", "http://m.site.net/p/?ref=a#t",
            "http://www.site.net/p?b=2&a=1", "http://site.net/q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("http://site.net/p",), ("https://site.net/p?a=1&b=2",), (None,)], "url string")
    rules = [UrlRule("allow", "org", "/"), UrlRule("block", "example.org", "/es/")]
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules, listed).collect()}
    assert found == {0: ("", "", None, "allow"), 1: ("", "", None, "allow"),
                     2: ("a.example.org", "/es/1", "example.org/es/", "block"), 3: ("example.org", "", None, "allow"),
                     4: ("m.site.net", "/p/", None, "block"), 5: ("www.site.net", "/p", None, "block"),
                     6: ("site.net", "/q", None, "allow")}

"""Deduplication and re-keying against brute force on generated rows with
NULLs, exact copies and conflicting records."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starloom.operators.dedupe import first_per_key, rekey_duplicates
from starloom.operators.validation import duplicate_keys

ROW = st.tuples(st.integers(1, 6), st.one_of(st.none(), st.integers(1, 4)), st.integers(0, 3))
ROWS = st.lists(ROW, min_size=1, max_size=25)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _identical_on_ties(rows):
    # Rows equal on (key, customer, time) must be identical: make them so.
    first = {}
    return [first.setdefault((k, c, t), (k, c, t)) for k, c, t in rows]


def _brute_rekey(rows, unique):
    top = max(k for k, _, _ in rows)
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    kept, moved = [], []
    for k, rs in by_key.items():
        rs = sorted(rs, key=lambda r: ((r[1] is not None, r[1] or 0), r[2]))
        kept.append(rs[0])
        moved.extend(rs[1:])
    if not unique:
        return Counter(kept + [(top + 1, c, t) for _, c, t in moved])
    moved.sort(key=lambda r: (r[0], (r[1] is not None, r[1] or 0), r[2]))
    return Counter(kept + [(top + i + 1, c, t) for i, (_, c, t) in enumerate(moved)])


@SETTINGS
@given(ROWS, st.booleans())
def test_rekey_matches_brute_force(spark, rows, unique):
    rows = _identical_on_ties(rows)
    df = spark.createDataFrame(rows, "k bigint, c bigint, t int")
    out = rekey_duplicates(df, "k", [("c", True), ("t", True)], unique=unique)
    assert Counter(tuple(r) for r in out.collect()) == _brute_rekey(rows, unique)


@SETTINGS
@given(ROWS)
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k bigint, c bigint, t int")
    got = {r.k: (r.t, r.c) for r in first_per_key(df, ["k"], [("t", False)]).collect()}
    for k in {r[0] for r in rows}:
        latest = max(t for kk, _, t in rows if kk == k)
        assert got[k][0] == latest
        assert (k, got[k][1], latest) in rows


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 5)), st.integers(0, 2)), min_size=1, max_size=25))
def test_duplicate_keys_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k bigint, v int")
    got = {r.key_value: (r.occurrences, r.distinct_rows) for r in duplicate_keys(df, "t", ["k"]).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        group = [r for r in rows if r[0] == k]
        if len(group) > 1 or k is None:
            want["NULL" if k is None else str(k)] = (len(group), len(set(group)))
    assert got == want

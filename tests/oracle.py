"""Compare a Spark job's rows with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck_connection(sf_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every parquet table of ``sf_dir`` as a view."""
    con = duckdb.connect()
    for f in sorted(os.listdir(sf_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, f)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("d", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("d", str(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> Counter:
    """Rows as a multiset of normalised tuples: decimals, ints and floats compare by value."""
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _split(row):
    exact = tuple(v for v in row if not (isinstance(v, tuple) and len(v) == 2 and v[0] == "f"))
    floats = tuple(v[1] for v in row if isinstance(v, tuple) and len(v) == 2 and v[0] == "f")
    return exact, floats


def _close(a: Counter, b: Counter, rel: float = 1e-6) -> bool:
    """Equal multisets once doubles are compared with a relative tolerance."""
    def grouped(c):
        out = {}
        for row, n in c.items():
            exact, floats = _split(row)
            out.setdefault(exact, []).extend([floats] * n)
        return {k: sorted(v) for k, v in out.items()}
    ga, gb = grouped(a), grouped(b)
    if ga.keys() != gb.keys():
        return False
    for k in ga:
        if len(ga[k]) != len(gb[k]):
            return False
        for fa, fb in zip(ga[k], gb[k]):
            if any(not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9) for x, y in zip(fa, fb)):
                return False
    return True


def compare(spark_df, con, sql: str, float_cols=()) -> tuple[bool, str]:
    """Whether the Spark rows equal the SQL rows as multisets, with a short diff."""
    s_rows = [tuple(r) for r in spark_df.collect()]
    rel = con.sql(sql)
    d_rows = rel.fetchall()
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in rel.columns]:
        return False, f"columns differ: {spark_df.columns} vs {rel.columns}"
    a, b = normalized(s_rows), normalized(d_rows)
    if a == b:
        return True, f"{len(s_rows)} rows equal"
    if len(s_rows) == len(d_rows) and _close(a, b):
        return True, f"{len(s_rows)} rows equal within float tolerance"
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return False, (f"spark {len(s_rows)} rows, sql {len(d_rows)} rows; "
                   f"only in spark: {only_s}; only in sql: {only_d}")

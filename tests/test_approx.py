"""The approximate reviews against exact counts and exact ranks."""

import math
import os

import pytest

from oracle import duck_connection
from starloom.plans import sales_jobs
from starloom.plans.sales_sql import (APPROX_CREDIT_LIMIT_QUARTILES_COUNTS_SQL, APPROX_ONLINE_ORDERS_EXACT_SQL,
                                      CLEAN_CUSTOMERS_CTE)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_online_orders_within_five_percent(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    exact = {(r[0], r[1]): r[2] for r in duck_connection(root).sql(APPROX_ONLINE_ORDERS_EXACT_SQL).fetchall()}
    approx = {(r.year, r.season_id): r.approx_orders
              for r in sales_jobs.approx_online_orders_by_season(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        if n < 100:
            assert approx[key] == n
        assert abs(approx[key] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quartiles_are_values_within_the_rank_error(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    con = duck_connection(root)
    counts = dict(con.sql(APPROX_CREDIT_LIMIT_QUARTILES_COUNTS_SQL).fetchall())
    values = {}
    for region, limit in con.sql(f"""
            WITH {CLEAN_CUSTOMERS_CTE}
            SELECT r.r_name, c.credit_limit FROM clean_customers c
            JOIN nation n ON c.country_id = n.n_nationkey JOIN region r ON n.n_regionkey = r.r_regionkey
            WHERE c.credit_limit IS NOT NULL""").fetchall():
        values.setdefault(region, []).append(limit)
    rows = sales_jobs.approx_credit_limit_quartiles(spark, root).collect()
    assert {r.region_name: r.customers for r in rows} == counts
    for r in rows:
        ordered = sorted(values[r.region_name])
        n = len(ordered)
        for q, got in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            target = math.ceil(q * n)
            assert got in ordered
            lo = ordered.index(got) + 1
            hi = n - ordered[::-1].index(got)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n

"""Reported months against a recount at every month end, and one order for every cause."""

import datetime as dt
import random
from decimal import Decimal

from starloom.plans.sales_completeness import orders_by_cause, sales_as_reported
from starloom.sources import SCHEMAS


def test_sales_as_reported_equal_a_recount_at_every_month_end(spark):
    # made-up orders with late entries, later versions in other months, copies and missing prices
    rng = random.Random(4)
    rows = []
    for _ in range(150):
        entered = dt.datetime(2020, 11, 1) + dt.timedelta(hours=rng.randrange(24 * 240))
        rows.append((rng.randrange(70), 1, rng.choice(("direct", "online", None)), entered.date() - dt.timedelta(rng.randrange(90)),
                     1, None, rng.choice((None, 5)), rng.choice((None, Decimal(10), Decimal(7))), entered))
    months = sorted({(r[8].year, r[8].month) for r in rows})
    expected, first, last = {}, months[0], months[-1]
    year, month = first
    while (year, month) <= last:
        latest = {}
        for r in sorted(rows, key=lambda r: r[8]):
            if (r[8].year, r[8].month) <= (year, month):
                latest[r[0]] = r
        for r in latest.values():
            if not (r[2] == "direct" and r[6] is None):
                expected.setdefault((f"{r[3]:%Y%m}", f"{year}{month:02}"), []).append(r[7])
        year, month = year + month // 12, month % 12 + 1
    end = f"{last[0]}{last[1]:02}"
    table = spark.createDataFrame(rows + rows[:20], SCHEMAS["order_headers"])
    found = {(r.order_time_id, r.reported_at): r for r in sales_as_reported(table).collect()}
    assert found.keys() == expected.keys()
    for key, prices in expected.items():
        given = [p for p in prices if p is not None]
        final = expected.get((key[0], end))
        assert tuple(found[key])[2:] == (len(prices), sum(given) if given else None, len(prices) / len(final) if final else None)


def test_no_orders_give_no_months(spark):
    assert sales_as_reported(spark.createDataFrame([], SCHEMAS["order_headers"])).collect() == []


def test_every_order_has_its_first_cause(spark):
    # made-up orders: one for each cause, and a repeated one
    day, at = dt.date(2020, 5, 1), dt.datetime(2020, 5, 1)
    order = lambda key, customer=1, promotion=1, mode="online", date=day: (key, customer, mode, date, 1, promotion, None, Decimal(key), at)
    orders = [order(1), order(1), order(2, mode="direct"), order(3), order(4, customer=9), order(5, customer=2),
              order(6, promotion=None), order(7, promotion=8), order(8, date=dt.date(2021, 1, 1))]
    table = lambda rows, name: spark.createDataFrame(rows, SCHEMAS[name])
    found = orders_by_cause(
        table(orders, "order_headers"), table([(k, n, 1, None, 1) for k in (1, 2, 4, 5, 6, 7, 8) for n in (1, 2)], "order_lines"),
        table([(1, "a", "a", 0, None, at), (2, "b", "b", 0, None, at), (2, "b", "b", 77, None, at + dt.timedelta(1))], "customer_accounts"),
        table([(1, "Full Price", "0", dt.date(2020, 1, 1), dt.date(2020, 12, 31))], "promotions"), table([(0, "A", 0)], "nation"))
    assert {tuple(r) for r in found.collect()} == {
        ("2020", "reported", 1, Decimal(1)), ("2020", "repeated_order", 1, Decimal(1)), ("2020", "direct_without_rep", 1, Decimal(2)),
        ("2020", "no_lines", 1, Decimal(3)), ("2020", "unknown_customer", 1, Decimal(4)), ("2020", "unknown_country", 1, Decimal(5)),
        ("2020", "unknown_promotion", 2, Decimal(13)), ("2021", "outside_promotion", 1, Decimal(8))}

"""Stock cover per warehouse, and the scores of customers likely to order."""

import datetime as dt
import os
import random

import pytest

from oracle import compare, duck_connection
from starloom.plans import order_likelihood as likelihood
from starloom.plans import stock_cover
from starloom.plans.stock_cover_sql import STOCK_COVER_BY_WAREHOUSE_SQL


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stock_cover_matches_reference_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    ok, message = compare(stock_cover.stock_cover_by_warehouse(spark, root), duck_connection(root), STOCK_COVER_BY_WAREHOUSE_SQL)
    assert ok, message


def test_stock_cover_by_hand(spark):
    first = 2023 * 12
    stock = spark.createDataFrame([(1, 1, 10), (1, 2, 0), (2, 1, 5), (3, 1, -7), (4, 1, 3), (9, 1, 8)],
                                  "product_id long, warehouse_id long, quantity_on_hand int")
    # 1: 50 in the year, 25 for each warehouse, of which three months are 6.25; 3: more came back than went out
    demand = spark.createDataFrame([(1, first - 1, 20), (1, first - 12, 30), (1, first, 99), (1, first - 13, 99), (3, first - 2, -8),
                                    (4, first - 3, 16)], "product_id long, month int, quantity long")
    products = spark.createDataFrame([(p,) for p in (1, 2, 3, 4)], "product_id long")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in stock_cover.stock_cover(stock, demand, products, first).collect()}
    assert found == {(1, 1, 10): (25 / 12, pytest.approx(4.8), 0), (1, 2, 0): (25 / 12, 0.0, 7), (2, 1, 5): (0.0, None, 0),
                     (3, 1, -7): (-8 / 12, None, 5), (4, 1, 3): (16 / 12, pytest.approx(2.25), 1)}


def test_pair_shares_equal_a_count_of_all_pairs(spark):
    random.seed(4)
    trials = {"even": [(7.0, random.random() < 0.5) for _ in range(50)], "tied": [(float(random.randrange(6)), random.random() < 0.3) for _ in range(150)],
              "apart": [(random.random(), random.random() < 0.1) for _ in range(150)], "nobody": [(1.0, False), (2.0, False)]}
    rows = [(name, *row) for name, own in trials.items() for row in own]
    found = likelihood.pair_shares(spark.createDataFrame(rows, "trial string, score double, ordered boolean").repartition(5))
    expected = {}
    for name, own in trials.items():
        pairs = [(a > b) + (a == b) / 2 for a, yes in own if yes for b, other in own if not other]
        if pairs:
            expected[name] = pytest.approx(sum(pairs) / len(pairs))
    assert found == expected and "nobody" not in found


def test_scores_by_hand_and_without_later_orders(spark):
    day = dt.date(2023, 1, 1)
    ago = lambda n: day - dt.timedelta(n)
    rows = [(1, ago(90)), (1, ago(180)), (2, ago(1)), (2, ago(-89)), (3, ago(0)), (4, ago(365)), (4, ago(-90))]
    table = lambda some: spark.createDataFrame(some, "customer_id long, order_date date")
    found = {r.customer_id: r for r in likelihood.scores(table(rows), day).collect()}
    assert {c: (r.last_order, r.ordered) for c, r in found.items()} == {1: (-90, False), 2: (-1, True), 4: (-365, False)}
    assert found[1].half_90 == 0.75 and found[4].half_365 == 0.5
    earlier = {r.customer_id: tuple(r)[:-1] for r in likelihood.scores(table([r for r in rows if r[1] < day]), day).collect()}
    assert earlier == {c: tuple(r)[:-1] for c, r in found.items()}
    assert likelihood.best_way(table(rows), day) == likelihood.best_way(table([r for r in rows if r[1] < day]), day)


def test_scores_without_orders(spark):
    none = spark.createDataFrame([], "customer_id long, order_date date")
    assert likelihood.scores(none, dt.date(2023, 1, 1)).count() == 0
    assert likelihood.best_way(none, dt.date(2023, 1, 1)) == likelihood.PLAIN


def test_scores_tell_more_than_the_last_order(spark, data_dir):
    found = likelihood.order_likelihood_accuracy(spark, os.path.join(data_dir, "sf0.1")).first()
    assert found.share_of_pairs >= found.plain_share > 0.5

"""Incremental stores and streams equal a full rebuild, survive a restart and
ignore a repeated batch."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from oracle import normalized
from starloom.plans import sales as S
from starloom.plans.maintenance import CustomerTable, sales_store
from starloom.sources import read_table


def _same(a, b):
    return normalized(a.collect()) == normalized(b.collect())


def test_sales_fact_store_matches_full_rebuild_whatever_the_arrival_order(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    orders = read_table(spark, root, "order_headers")
    cuts = [F.lit(c).cast("timestamp_ntz") for c in ("2018-01-01", "2021-06-01")]
    batches = [orders.where(F.col("entered_at") < cuts[0]),
               orders.where((F.col("entered_at") >= cuts[0]) & (F.col("entered_at") < cuts[1])),
               orders.where(F.col("entered_at") >= cuts[1])]
    store = sales_store(spark, root, str(tmp_path / "store"))
    arrival = [batches[2], batches[0], batches[1]]
    for batch_id, batch in enumerate(arrival):
        store.apply(batch, batch_id)
    full = S.sales_order_fact(S.clean_order_headers(orders), read_table(spark, root, "order_lines"),
                              S.clean_customer_accounts(read_table(spark, root, "customer_accounts")),
                              read_table(spark, root, "nation"), read_table(spark, root, "promotions"))
    assert _same(store.current(), full)
    store.apply(arrival[1], 1)
    assert _same(store.current(), full)


def _accounts(spark, rows):
    return spark.createDataFrame(rows, "customer_id bigint, cust_name string, cust_email string, country_id int, "
                                       "credit_limit decimal(9,2), updated_at timestamp_ntz")


def test_customer_upserts_day_by_day_equal_one_pass(spark, tmp_path):
    # Made-up customer records for the test.
    day = [dt.datetime(2020, 1, d, 8) for d in (1, 2, 3)]
    rows = [(1, " Ann", "a@x", 1, Decimal("100"), day[0]), (2, "Bo", "b@x", None, None, day[0]),
            (1, "Ann", "a@x", 1, Decimal("200"), day[1]), (3, "Çé", "c@x", 99, Decimal("1500"), day[1]),
            (2, "Bo", "b@x", 2, Decimal("300"), day[2]), (2, "Bo", "b@x", 2, Decimal("300"), day[2]),
            (1, "Ann", "a@x", 1, Decimal("50"), day[0])]
    df = _accounts(spark, rows)
    step = CustomerTable(spark, str(tmp_path / "step"), buckets=4)
    for d in day:
        step.upsert(df.where(F.to_date("updated_at") == d.date()))
    once = CustomerTable(spark, str(tmp_path / "once"), buckets=4)
    once.upsert(df)
    assert _same(step.current(), once.current())
    step.upsert(df.where(F.to_date("updated_at") == day[1].date()))
    assert _same(step.current(), once.current())
    got = {r.customer_id: r.credit_limit for r in once.current().collect()}
    assert got == {1: Decimal("200.00"), 2: Decimal("300.00"), 3: Decimal("1500.00")}


def test_quarantine_splits_the_input_and_reruns_give_the_same_tables(spark, data_dir, tmp_path):
    from starloom.plans.checks import split_orders
    root = os.path.join(data_dir, "odd")
    t = {n: read_table(spark, root, n) for n in ("order_headers", "customer_accounts", "promotions", "staff")}
    target = str(tmp_path / "quarantine")
    accepted, quarantined = split_orders(t["order_headers"], t["customer_accounts"], t["promotions"], t["staff"], target)
    first = (normalized(accepted.collect()), normalized(quarantined.collect()))
    assert sum(first[0].values()) + sum(first[1].values()) == t["order_headers"].count()
    accepted, quarantined = split_orders(t["order_headers"], t["customer_accounts"], t["promotions"], t["staff"], target)
    assert (normalized(accepted.collect()), normalized(quarantined.collect())) == first


def test_customers_survive_a_retry_that_dies_before_publishing(spark, tmp_path):
    # Made-up customer records for the test.
    import starloom.plans.maintenance as maintenance
    day = dt.datetime(2020, 1, 1, 8)
    first = _accounts(spark, [(1, "Ann", "a@x", 1, Decimal("100"), day), (2, "Bo", "b@x", 1, Decimal("5"), day)])
    second = _accounts(spark, [(3, "Cy", "c@x", 1, Decimal("7"), day)])
    table = CustomerTable(spark, str(tmp_path / "table"), buckets=1)
    table.upsert(first)
    table.upsert(second)
    write = maintenance.write_version

    def dies_after_the_rows(rows, changed, path, part_cols):
        rows.limit(0).write.mode("overwrite").partitionBy(*part_cols).parquet(os.path.join(path, "rows", "version=2"))
        raise OSError("lost")

    maintenance.write_version = dies_after_the_rows
    try:
        table.upsert(second)
    except OSError:
        pass
    finally:
        maintenance.write_version = write
    assert {r.customer_id for r in table.current().collect()} == {1, 2, 3}
    table.upsert(second)
    assert {r.customer_id for r in table.current().collect()} == {1, 2, 3}


def test_an_older_batch_again_keeps_rows_that_a_later_one_moved(spark, tmp_path):
    # Made-up orders: batch 1 raises the largest id to 5, batch 2 repeats that id,
    # so its repeat gets id 6, for which a line exists.
    from starloom.plans.maintenance import SalesFactStore
    from starloom.sources import SCHEMAS
    order = lambda key, customer, month: (key, customer, "online", dt.date(2020, month, 3), 1, 0, None, Decimal("20.00"),
                                          dt.datetime(2020, month, customer, 9))
    batches = [spark.createDataFrame(rows, SCHEMAS["order_headers"]) for rows in (
        [order(1, 1, 1), order(1, 2, 2)], [order(5, 1, 3)], [order(5, 2, 4)])]
    lines = spark.createDataFrame([(6, 1, 7, Decimal("1.00"), 1)], SCHEMAS["order_lines"])
    customers = spark.createDataFrame([(1, 0), (2, 0)], "customer_id bigint, country_id int")
    nation = spark.createDataFrame([(0, "N", 0)], "n_nationkey int, n_name string, n_regionkey int")
    promotions = spark.createDataFrame([(0, dt.date(2016, 1, 1), dt.date(2023, 12, 31))],
                                       "promotion_id bigint, start_date date, end_date date")
    store = SalesFactStore(spark, str(tmp_path / "store"), lines, customers, nation, promotions)
    for batch_id, batch in enumerate(batches):
        store.apply(batch, batch_id)
    before = normalized(store.current().collect())
    store.apply(batches[1], 1)
    assert normalized(store.current().collect()) == before
    assert sorted(r.order_time_id for r in store.current().collect()) == ["202002", "202004"]


def test_a_new_largest_order_id_leaves_other_months_as_they_are(spark, tmp_path):
    # Made-up orders: order 1 comes twice in batch 0, and every id has a line, the next free one too.
    from starloom.plans.maintenance import SalesFactStore
    from starloom.sources import SCHEMAS
    order = lambda key, customer, month: (key, customer, "online", dt.date(2020, month, 3), 1, 0, None, Decimal("20.00"),
                                          dt.datetime(2020, month, customer, 9))
    batches = [spark.createDataFrame(rows, SCHEMAS["order_headers"]) for rows in (
        [order(1, 1, 1), order(1, 2, 2), order(2, 1, 2)], [order(3, 1, 5)])]
    lines = spark.createDataFrame([(i, 1, 7, Decimal("1.00"), 1) for i in range(1, 5)], SCHEMAS["order_lines"])
    customers = spark.createDataFrame([(1, 0), (2, 0)], "customer_id bigint, country_id int")
    nation = spark.createDataFrame([(0, "N", 0)], "n_nationkey int, n_name string, n_regionkey int")
    promotions = spark.createDataFrame([(0, dt.date(2016, 1, 1), dt.date(2023, 12, 31))],
                                       "promotion_id bigint, start_date date, end_date date")
    store = SalesFactStore(spark, str(tmp_path / "store"), lines, customers, nation, promotions)
    for batch_id, batch in enumerate(batches):
        store.apply(batch, batch_id)
        seen = batches[0] if batch_id == 0 else batches[0].unionByName(batches[1])
        assert _same(store.current(), S.sales_order_fact(S.clean_order_headers(seen), lines, customers, nation, promotions))
    second = spark.read.parquet(str(tmp_path / "store" / "sales_fact" / "parts" / "version=1"))
    assert sorted(r[0] for r in second.collect()) == ["202005", "rekeyed"]


def test_a_batch_reads_the_order_log_and_counts_the_lines_once(spark, tmp_path, monkeypatch):
    # Made-up orders: order 1 comes twice, and the next free id has a line.
    from starloom.operators import dedupe
    from starloom.plans.maintenance import SalesFactStore
    from starloom.sources import SCHEMAS
    order = lambda key, customer, month: (key, customer, "online", dt.date(2020, month, 3), 1, 0, None, Decimal("20.00"),
                                          dt.datetime(2020, month, customer, 9))
    batches = [spark.createDataFrame(rows, SCHEMAS["order_headers"]) for rows in (
        [order(1, 1, 1), order(1, 2, 2), order(None, 1, 2)], [order(1, 1, 5), order(2, 1, 6), order(None, 2, 6)])]
    lines = spark.createDataFrame([(i, 1, 7, Decimal("1.00"), 1) for i in (None, 1, 2, 3)], SCHEMAS["order_lines"])
    customers = spark.createDataFrame([(1, 0), (2, 0)], "customer_id bigint, country_id int")
    nation = spark.createDataFrame([(0, "N", 0)], "n_nationkey int, n_name string, n_regionkey int")
    promotions = spark.createDataFrame([(0, dt.date(2016, 1, 1), dt.date(2023, 12, 31))],
                                       "promotion_id bigint, start_date date, end_date date")
    searched, counted = [], []
    search, count = dedupe.repeated_keys, type(lines).count
    monkeypatch.setattr(dedupe, "repeated_keys", lambda df, key, rows: searched.append(rows) or search(df, key, rows))
    monkeypatch.setattr(type(lines), "count", lambda df: (df is lines and counted.append(1)) or count(df))
    store = SalesFactStore(spark, str(tmp_path / "store"), lines, customers, nation, promotions)
    for batch_id, batch in enumerate(batches):
        store.apply(batch, batch_id)
    assert searched == [3, 6] and len(counted) == 1
    full = S.sales_order_fact(S.clean_order_headers(batches[0].unionByName(batches[1])), lines, customers, nation, promotions)
    assert len(counted) == 2
    assert _same(store.current(), full)

"""Operators on small rows built here, including odd ones: NULL keys,
exact copies, ties and cycles."""

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.operators.dedupe import first_per_key, rekey_duplicates, sequence_by
from starloom.operators.dims import weighted_group_dim
from starloom.operators.mutation import delete_where, update_sequence, update_where
from starloom.operators.olap import cube_sets, rollup_sets, subtotals
from starloom.operators.validation import duplicate_keys, orphan_references
from starloom.operators.windows import cumulative, moving, rank_rows, rows_at_max, top_n, top_percent
from starloom.plans.sales import clean_order_headers, clean_staff, product_price_history_dim
from starloom.plans.staff_chain import management_chain

T0 = dt.datetime(2020, 1, 1)


def _orders(spark, rows):
    schema = ("order_id bigint, customer_id bigint, order_mode string, order_date date, order_status int, "
              "promotion_id bigint, sales_rep_id bigint, total_price decimal(12,2), entered_at timestamp_ntz")
    return spark.createDataFrame(rows, schema)


def _order(oid, cust, mode="online", rep=None, minute=0):
    return (oid, cust, mode, dt.date(2020, 1, 1), 1, 0, rep, Decimal("10.00"), T0 + dt.timedelta(minutes=minute))


def test_first_per_key_keeps_latest_and_collapses_copies(spark):
    df = spark.createDataFrame([(1, "a", 1), (1, "b", 3), (1, "b", 3), (2, "c", 2), (None, "d", 1)],
                               "k int, v string, t int")
    out = sorted(first_per_key(df, ["k"], [("t", False)]).collect(), key=lambda r: (r.k is None, r.k))
    assert [(r.k, r.v) for r in out] == [(1, "b"), (2, "c"), (None, "d")]
    again = first_per_key(first_per_key(df, ["k"], [("t", False)]), ["k"], [("t", False)])
    assert again.count() == 3


def test_rekey_three_rows_share_one_new_key(spark):
    rows = [_order(5, 30, minute=2), _order(5, 10, minute=5), _order(5, 10, minute=1), _order(7, 1)]
    out = rekey_duplicates(_orders(spark, rows), "order_id", [("customer_id", True), ("entered_at", True)])
    got = sorted((r.order_id, r.customer_id, r.entered_at.minute) for r in out.collect())
    assert got == [(5, 10, 1), (7, 1, 0), (8, 10, 5), (8, 30, 2)]


def test_rekey_unique_numbers_the_rest_in_key_order(spark):
    rows = [_order(5, 30, minute=2), _order(5, 10, minute=5), _order(5, 10, minute=1), _order(7, 1),
            _order(7, 1), _order(3, 9), _order(3, 2)]
    out = rekey_duplicates(_orders(spark, rows), "order_id", [("customer_id", True), ("entered_at", True)],
                           unique=True)
    got = sorted((r.order_id, r.customer_id) for r in out.collect())
    assert got == [(3, 2), (5, 10), (7, 1), (8, 9), (9, 10), (10, 30), (11, 1)]


def test_clean_orders_keeps_null_mode_and_drops_direct_without_rep(spark):
    rows = [_order(1, 1, "direct", None), _order(2, 1, None, None), _order(3, 1, "DIRECT", None),
            _order(4, 1, "direct", 7)]
    out = sorted(r.order_id for r in clean_order_headers(_orders(spark, rows)).collect())
    assert out == [2, 3, 4]


def test_sequence_by_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("v"))
    out = sequence_by(df, [("v", True)], "n").collect()
    assert sorted((r.v, r.n) for r in out) == [(v, v + 1) for v in range(1000)]


def test_update_and_delete_semantics(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, None)], "a int, b int")
    out = update_where(df, F.col("a") >= 2, {"a": F.col("a") * 10, "b": F.col("a")})
    assert sorted(tuple(r) for r in out.collect()) == [(1, None), (20, 2), (30, 3)]
    seq = update_sequence(df, [(F.col("b").isNull(), {"b": 0}), (F.col("b") == 0, {"b": 9})])
    assert sorted(tuple(r) for r in seq.collect()) == [(1, 9), (2, 5), (3, 9)]
    kept = delete_where(df, F.col("b") > 1)
    assert sorted(r.a for r in kept.collect()) == [1, 3]


def test_member_list_sorts_numerically_and_keeps_repeats(spark):
    parents = spark.createDataFrame([(1, "p"), (2, "q")], "k int, name string")
    members = spark.createDataFrame([(1, 10), (1, 2), (1, None), (1, 2)], "k int, m int")
    out = weighted_group_dim(parents, members, "k", "m", ["name"], "w", "lst").collect()
    assert len(out) == 1 and out[0].lst == "2_2_10" and abs(out[0].w - 1 / 3) < 1e-12


def test_subtotal_levels_and_sums(spark):
    assert len(cube_sets(["a", "b", "c"])) == 8 and len(rollup_sets(["a", "b", "c"])) == 4
    df = spark.createDataFrame([("x", "p", 1), ("x", "q", 2), ("y", "p", 4), (None, "p", 8)],
                               "a string, b string, v int")
    out = subtotals(df, ["a", "b"], [F.sum("v").alias("s")], kind="cube",
                    labels={"a": ("la", "All A"), "b": ("lb", "All B")}).collect()
    assert len(out) == 4 + 3 + 2 + 1
    grand = [r for r in out if r.la == "All A" and r.lb == "All B"]
    assert grand[0].s == 15
    real_null = [r for r in out if r.a is None and r.la is None]
    assert sum(r.s for r in real_null if r.lb == "p") == 8


def test_rank_ties_and_top_n_keep_ties(spark):
    df = spark.createDataFrame([("m1", 10), ("m2", 8), ("m3", 8), ("m4", 1)], "m string, f int")
    top = top_n(df, "f", 2, "r").collect()
    assert sorted(r.m for r in top) == ["m1", "m2", "m3"]
    pr = top_percent(df, "f", 0.9).collect()
    assert [r.m for r in pr] == ["m1"]
    assert rows_at_max(df, "f").count() == 1


def test_month_as_text_and_as_number(spark):
    df = spark.createDataFrame([("1995", m) for m in ["1", "2", "10", "11", "12"]], "y string, m string")
    out = rank_rows(df, [("y", True), ("m", True)], "t")
    out = rank_rows(out, [("y", True), (F.col("m").cast("int"), True)], "n")
    got = {r.m: (r.t, r.n) for r in out.collect()}
    assert got["2"] == (5, 2) and got["10"] == (2, 3)


def test_moving_average_and_running_total_skip_missing_months(spark):
    df = spark.createDataFrame([("199501", 3.0), ("199502", 6.0), ("199504", 9.0), ("199505", 12.0)],
                               "t string, v double")
    out = {r.t: r for r in cumulative(moving(df, "v", ["t"], "mv", rows=3, agg="avg"), "v", ["t"], "c").collect()}
    assert out["199501"].mv == 3.0 and out["199502"].mv == 4.5 and out["199504"].mv == 6.0
    assert out["199505"].mv == 9.0 and out["199505"].c == 30.0


def test_duplicate_keys_tell_copies_from_conflicts(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "d"), (None, "e")], "k int, v string")
    out = {r.key_value: (r.occurrences, r.distinct_rows) for r in duplicate_keys(df, "t", ["k"]).collect()}
    assert out == {"1": (2, 1), "2": (2, 2), "NULL": (1, 1)}


def test_orphans_ignore_null_references(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (None,), (9,)], "p int")
    parent = spark.createDataFrame([(1,), (3,)], "id int")
    r = orphan_references(child, "p", parent, "id", "c.p", "p.id").first()
    assert (r.orphan_rows, r.orphan_values) == (3, 2)


def test_management_chain_levels_cycles_and_broken_chains(spark):
    staff = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 3), (5, 6), (6, 5), (7, 99), (8, 7), (9, 9)],
        "employee_id bigint, manager_id bigint")
    out = {r.employee_id: (r.level, r.top_manager_id) for r in management_chain(staff).collect()}
    assert out[1] == (0, 1) and out[2] == (1, 1) and out[4] == (3, 1) and out[9] == (0, 9)
    assert out[5] == (None, None) and out[6] == (None, None)
    assert out[7] == (None, None) and out[8] == (None, None)


def test_clean_staff_rules_see_original_values(spark):
    staff = spark.createDataFrame(
        [(100, "a", None, 10, "J", dt.date(2010, 1, 1), Decimal("5")),
         (106, "b", 100, 10, "J", dt.date(2010, 1, 1), Decimal("-7")),
         (107, "c", 210, None, "J", dt.date(2010, 1, 1), Decimal("-1")),
         (178, "d", 100, None, "J", dt.date(2010, 1, 1), None)],
        "employee_id bigint, employee_name string, manager_id bigint, department_id bigint, job_id string, "
        "hire_date date, salary decimal(10,2)")
    out = {r.employee_id: r for r in clean_staff(staff).collect()}
    assert out[100].manager_id == 100 and out[107].manager_id == 107
    assert out[106].salary == Decimal("7.00") and out[107].salary == Decimal("-1.00")
    assert out[178].department_id == 80 and out[107].department_id is None


def test_unknown_discount_label_gives_null_price(spark):
    lines = spark.createDataFrame([(1, 5, Decimal("10.00")), (2, 5, Decimal("10.00")), (3, 6, None)],
                                  "order_id bigint, product_id bigint, unit_price decimal(10,2)")
    orders = spark.createDataFrame([(1, 1), (2, 2), (3, 1)], "order_id bigint, promotion_id bigint")
    promos = spark.createDataFrame(
        [(1, "P1", "20% off", dt.date(2020, 1, 1), dt.date(2020, 12, 31)),
         (2, "P2", "half off", dt.date(2020, 1, 1), dt.date(2020, 12, 31))],
        "promotion_id bigint, pro_desc string, discount string, start_date date, end_date date")
    out = {(r.product_id, r.discount): r.price for r in product_price_history_dim(lines, orders, promos).collect()}
    assert out[(5, "20% off")] == Decimal("8.0000") and out[(5, "half off")] is None and out[(6, "20% off")] is None


def test_latest_row_does_not_depend_on_the_session_time_zone(spark):
    df = spark.createDataFrame([(1, "gap", dt.datetime(2021, 3, 14, 2, 30)),
                                (1, "after", dt.datetime(2021, 3, 14, 3, 10, 0, 5)),
                                (2, "a", dt.datetime(1960, 1, 1, 0, 0, 0, 1)), (2, "b", dt.datetime(1960, 1, 1))],
                               "k int, v string, t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = {r.k: r.v for r in first_per_key(df, ["k"], [("t", False)]).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert out == {1: "after", 2: "a"}


def test_many_copies_expand_in_stretches(spark):
    from starloom.operators.dedupe import COPIES, expand_copies
    df = spark.createDataFrame([("a", 7), ("b", 2), ("c", 1)], f"v string, {COPIES} long")
    out = expand_copies(df, "n", per_call=3).collect()
    got = sorted((r.v, r.n) for r in out)
    assert got == [("a", i) for i in range(1, 8)] + [("b", 1), ("b", 2), ("c", 1)]


def test_rekey_treats_null_as_a_key(spark):
    rows = [_order(None, 1), _order(None, 2), _order(5, 1)]
    out = rekey_duplicates(_orders(spark, rows), "order_id", [("customer_id", True), ("entered_at", True)])
    assert sorted((r.order_id or 0, r.customer_id) for r in out.collect()) == [(0, 1), (5, 1), (6, 2)]


def test_rekey_with_a_hot_group_of_copies(spark):
    rows = [_order(5, 1)] * 50 + [_order(5, 2)] * 3 + [_order(6, 1)]
    out = rekey_duplicates(_orders(spark, rows), "order_id", [("customer_id", True), ("entered_at", True)],
                           unique=True)
    ids = sorted(r.order_id for r in out.collect())
    assert ids == [5, 6] + list(range(7, 7 + 52))


def test_column_changes(spark):
    import pytest
    from starloom.operators.mutation import add_columns, drop_columns
    df = spark.createDataFrame([(1, Decimal("2.5")), (2, None)], "k int, v decimal(5,2)")
    added = add_columns(df, {"note": "string", "n": "bigint"})
    assert added.columns == ["k", "v", "note", "n"] and added.where("note IS NULL AND n IS NULL").count() == 2
    assert drop_columns(added, ["note"]).columns == ["k", "v", "n"]
    with pytest.raises(ValueError):
        drop_columns(df, ["missing"])


def test_null_key_labels_differ_from_subtotal_labels(spark):
    from starloom.operators.olap import label_null_keys
    df = spark.createDataFrame([("x", 1), (None, 2)], "a string, v int")
    rolled = subtotals(df, ["a"], [F.sum("v").alias("s")], kind="rollup", labels={"a": ("la", "All A")})
    by_subtotal = sorted((r.la, r.s) for r in rolled.collect() if r.la is not None)
    assert by_subtotal == [("All A", 3), ("x", 1)]
    by_null = sorted((r.a, r.s) for r in label_null_keys(rolled, {"a": "All A"}).collect())
    assert by_null == [("All A", 2), ("All A", 3), ("x", 1)]


def test_validity_join_keeps_both_ends(spark):
    from starloom.operators.joins import join_validity
    facts = spark.createDataFrame([(1, dt.date(2020, 1, 1)), (1, dt.date(2020, 12, 31)), (1, dt.date(2021, 1, 1)),
                                   (2, dt.date(2020, 6, 1))], "p int, d date")
    periods = spark.createDataFrame([(1, dt.date(2020, 1, 1), dt.date(2020, 12, 31))], "p int, s date, e date")
    out = sorted(r.d for r in join_validity(facts, periods, "p", "d", "s", "e").collect())
    assert out == [dt.date(2020, 1, 1), dt.date(2020, 12, 31)]


def test_spread_bounds_the_rows_of_a_task(spark):
    from starloom.operators.joins import ROWS_PER_TASK, spread
    rows = spark.range(3000).withColumnRenamed("id", "key")
    assert spread(rows, 20 * ROWS_PER_TASK, "key").join(rows, "key").rdd.getNumPartitions() == 20
    assert spread(rows, ROWS_PER_TASK, "key") is rows


def test_sales_details_join_many_lines_in_many_tasks(spark, monkeypatch):
    # Made-up orders with one line each.
    from starloom.operators import joins
    from starloom.plans import sales
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    orders = spark.range(3000).selectExpr("id order_id", "1L customer_id", "'online' order_mode", "date'2020-01-01' order_date",
                                          "0L promotion_id", "cast(1 as decimal(12,2)) total_price")
    lines = spark.range(3000).selectExpr("id order_id", "1L product_id")
    customers = spark.sql("SELECT 1L customer_id, 0 country_id")
    nation = spark.sql("SELECT 0 n_nationkey, 'N' n_name, 0 n_regionkey")
    promotions = spark.sql("SELECT 0L promotion_id, date'2016-01-01' start_date, date'2023-12-31' end_date")
    details = sales.sales_detail_rows(orders, lines, customers, nation, promotions)
    assert details.count() == 3000
    assert details.rdd.getNumPartitions() == 30
    by_product = lines.selectExpr("order_id", "order_id % 50 product_id")
    # stored, as the optimizer would drop the constant columns from the keys
    fact = sales.sales_order_fact(orders.checkpoint(), by_product, customers, nation.checkpoint(), promotions)
    assert [r.total_sales for r in fact.collect()] == [60] * 50
    assert fact.rdd.getNumPartitions() == 30


def _joins(df, kind):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Join" in line and kind in line]


def test_orders_are_not_sorted_by_customer(spark, monkeypatch):
    # Made-up orders, all of one customer.
    from starloom.operators import joins
    orders = spark.range(300).selectExpr("id order_id", "id div 1000 customer_id")
    customers = spark.range(5).selectExpr("id customer_id", "7 country_id")
    assert not _joins(joins.look_up(orders, customers, 300, "customer_id"), "ShuffledHashJoin")
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    many = joins.look_up(orders, customers, 300, "customer_id")
    assert _joins(many, "ShuffledHashJoin")
    assert many.where("country_id = 7").count() == 300


def test_price_history_joins_many_lines_in_many_tasks(spark, monkeypatch):
    # Made-up orders with one line each.
    from starloom.operators import joins
    from starloom.plans import sales
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    orders = spark.range(3000).selectExpr("id order_id", "0L promotion_id")
    lines = spark.range(3000).selectExpr("id order_id", "id % 5 product_id", "cast(2 as decimal(12,2)) unit_price")
    promotions = spark.sql("SELECT 0L promotion_id, date'2016-01-01' start_date, date'2023-12-31' end_date, "
                           "'P' pro_desc, '10% off' discount")
    history = sales.product_price_history_dim(lines, orders, promotions)
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(order_id#\d+L, 30\)", plan)
    assert sorted((r.product_id, float(r.price)) for r in history.collect()) == [(p, 1.8) for p in range(5)]


def test_rekeying_leaves_rows_in_place_unless_many_keys_repeat(spark, monkeypatch):
    from starloom.operators import dedupe
    rows = _orders(spark, [_order(1, 1), _order(1, 2), _order(2, 1), _order(3, 5), _order(3, 4), _order(None, 1)])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        results = []
        for most, join in ((dedupe.BROADCAST_KEYS, "BroadcastHashJoin"), (1, "SortMergeJoin")):
            monkeypatch.setattr(dedupe, "BROADCAST_KEYS", most)
            out = rekey_duplicates(rows, "order_id", [("customer_id", True), ("entered_at", True)])
            for kind in ("LeftAnti", "LeftSemi"):
                found = _joins(out, kind)
                assert found and all(join in line for line in found)
            results.append(sorted((r.order_id or 0, r.customer_id) for r in out.collect()))
        assert results[0] == results[1] == [(0, 1), (1, 1), (2, 1), (3, 4), (4, 2), (4, 5)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)

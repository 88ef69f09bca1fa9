"""Loading orders from text extracts; all lines are made up for these tests."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.plans.extracts import ORDER_FIELDS, escape_field, load_orders, unescape_field

OLD = ["1\t7\tdirect\t14-Apr-2013\t12.50",
       "1\t7\tdirect\t14-Apr-2013\t12.50",
       "2\t\t On\\tline\\0t \t01-JAN-2019\t",
       "3\t7\tdirect\t31-Feb-2019\t1.00",
       "4\t7\tdirect\t14-Apr-2013",
       ""]
NEW = ["5\t8\tonline\t29-Feb-2020\t3.00\t4\t9",
       "6\t8\tonline\t29-Feb-2021\t3.00\t4\t9",
       "7\t8\tonline\t01-Mar-2021\tn/a\t\t",
       "8\t8.5\tonline\t01-Mar-2021\t1\t\t"]


def test_both_layouts_load_once(spark, tmp_path):
    for name, lines in (("old", OLD), ("new", NEW)):
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.txt").write_text("".join(f"{line}\n" for line in lines))
    paths = [str(tmp_path / name) for name in ("old", "new", "orders", "rejected")]
    for _ in range(2):
        orders = load_orders(spark, *paths)
        first = (1, 7, "direct", datetime.date(2013, 4, 14), Decimal("12.50"), None, None)
        assert sorted(map(tuple, orders.select(*ORDER_FIELDS).collect()), key=lambda r: r[0]) == [
            first, first,
            (2, None, " On\tline\\t ", datetime.date(2019, 1, 1), None, None, None),
            (5, 8, "online", datetime.date(2020, 2, 29), Decimal("3.00"), 4, 9)]
        rejected = spark.read.parquet(paths[3])
        assert {(r.value, r.reason) for r in rejected.collect()} == {
            (OLD[3], "unreadable order_date"), (OLD[4], "wrong number of fields"), ("", "wrong number of fields"),
            (NEW[1], "unreadable order_date"), (NEW[2], "unreadable total_price"), (NEW[3], "unreadable customer_id")}
        assert orders.count() + rejected.count() == len(OLD) + len(NEW)

    (tmp_path / "new" / "later.txt").write_text("9\t8\tonline\t01-Mar-2021\t1\t\t\n")
    assert load_orders(spark, *paths).count() == 5


def test_escapes_round_trip(spark):
    texts = ["", "\\", "\\t", "\t\\\n\r", "\\0\\\\n", "plain"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = rows.select("t", escape_field(F.col("t")).alias("e")).select("t", "e", unescape_field(F.col("e")).alias("u"))
    for row in got.collect():
        assert row.u == row.t and not set(row.e) & set("\t\n\r")

"""Results do not depend on the number of shuffle partitions; literal rows and date masks read as the source meant."""

import datetime as dt
import os
from decimal import Decimal

from oracle import normalized
from starloom.functions.formats import parse_date
from starloom.plans import sales_jobs
from starloom.sources.sinks import insert_rows


def test_report_does_not_depend_on_shuffle_partitions(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = normalized(sales_jobs.report_season_region_rank(spark, root).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = normalized(sales_jobs.report_season_region_rank(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b and len(a) == 20


def test_insert_rows_coerces_to_the_target_types(spark):
    target = spark.createDataFrame([(1, Decimal("1.50"))], "k int, price decimal(5,2)")
    out = insert_rows(target, [("7", "2.25"), (8, None)])
    assert out.schema == target.schema
    assert sorted(tuple(r) for r in out.collect()) == [(1, Decimal("1.50")), (7, Decimal("2.25")), (8, None)]


def test_parse_date_masks(spark):
    df = spark.createDataFrame([("14-APR-2013", "199510", "18:01"), ("14-Apr-2013", "bad", None)],
                               "d string, p string, t string")
    out = df.select(parse_date("d", "DD-MON-YYYY").alias("d"), parse_date("p", "yyyymm").alias("p"),
                    parse_date("t", "HH24:MI").alias("t")).collect()
    assert out[0].d == dt.date(2013, 4, 14) and out[1].d == dt.date(2013, 4, 14)
    assert out[0].p == dt.date(1995, 10, 1) and out[1].p is None
    assert (out[0].t.hour, out[0].t.minute) == (18, 1) and out[1].t is None

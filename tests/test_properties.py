"""Laws of the bands, subtotals and weights, checked on generated and real rows."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.functions.bands import lab_time_band, sales_season, semester, truck_season
from starloom.plans import charter, sales
from starloom.sources import read_table


def test_every_minute_has_exactly_one_time_band(spark):
    minutes = spark.range(0, 24 * 60).select(
        (F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("id"))).alias("t"))
    bands = Counter(r[0] for r in minutes.select(lab_time_band("t")).collect())
    assert set(bands) == {1, 2, 3}
    assert bands[1] == 6 * 60 + 1 and bands[2] == 6 * 60 and bands[3] == 24 * 60 - bands[1] - bands[2]


def test_every_day_of_a_leap_year_has_one_semester_and_season(spark):
    days = spark.range(0, 366).select(F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("id").cast("int")).alias("d"))
    rows = days.select("d", semester("d").alias("s"), sales_season("d").alias("q"), truck_season("d").alias("t")).collect()
    s1 = [r.d for r in rows if r.s == "s1"]
    assert min(s1) == dt.date(2024, 1, 1) and max(s1) == dt.date(2024, 7, 15) and len(s1) == 197
    assert all(r.s in ("s1", "s2") and r.q in (1, 2, 3, 4) and r.t in ("1", "2", "3", "4") for r in rows)


def test_cube_subtotals_equal_the_sums_they_cover(spark, data_dir):
    flights = charter.load_flights(spark, os.path.join(data_dir, "sf0.01"))
    rows = charter.fuel_cube_flags(flights).collect()
    base = [r for r in rows if (r.month_agg, r.license_agg, r.model_agg) == (0, 0, 0)]
    assert len(rows) == 16
    for r in rows:
        covered = [b for b in base
                   if (r.month_agg or b.time_month == r.time_month) and (r.license_agg or b.pil_license == r.pil_license)
                   and (r.model_agg or b.mod_code == r.mod_code)]
        assert sum((b.total_fuel for b in covered), Decimal(0)) == r.total_fuel


def test_weight_times_list_length_is_one(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    dim = sales.product_weighted_dim(read_table(spark, root, "products"), read_table(spark, root, "inventories"))
    for r in dim.collect():
        assert abs(r.weight_factor * len(r.warehouse_list_agg.split("_")) - 1) < 1e-12


def test_warehouse_allocation_adds_back_up_to_the_fact(spark, data_dir):
    from starloom.plans.sales_jobs import SalesSources, weighted_warehouse_sales
    root = os.path.join(data_dir, "odd")
    src = SalesSources(spark, root)
    stocked = src.raw["inventories"].select("product_id").distinct()
    fact = {r[0]: float(r[1]) for r in src.sales_fact.join(stocked, "product_id")
            .groupBy("order_time_id").agg(F.sum("total_sales")).collect() if r[1] is not None}
    allocated = {r[0]: r[1] for r in weighted_warehouse_sales(spark, root)
                 .groupBy("order_time_id").agg(F.sum("allocated_sales")).collect()}
    assert fact.keys() == allocated.keys()
    for month, total in fact.items():
        assert abs(allocated[month] - total) <= 1e-6 * max(1.0, abs(total))


def test_online_cube_subtotals_equal_the_sums_they_cover(spark, data_dir):
    from starloom.plans.sales_jobs import report_online_orders_cube
    rows = report_online_orders_cube(spark, os.path.join(data_dir, "odd")).collect()
    base = {(r.years, r.season): r.online_orders for r in rows
            if r.years != "All Years" and r.season != "All Seasons"}
    cells = {(r.years, r.season): r.online_orders for r in rows}
    for (y, q), n in cells.items():
        covered = [v for (by, bq), v in base.items() if (y == "All Years" or by == y) and (q == "All Seasons" or bq == q)]
        assert sum(covered) == n

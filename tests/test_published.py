"""Tables published together: complete versions only, and changes counted row by row."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from oracle import normalized
from starloom.operators.published import PublishedTables, row_changes
from starloom.plans import report_publication, sales_jobs, warehouse_refresh
from starloom.plans.sales_jobs import SalesSources
from starloom.sources import SCHEMAS


def test_row_changes_count_repeats_and_nulls(spark):
    table = lambda rows: spark.createDataFrame(rows, "a int, b string")
    before = table([(1, "x"), (1, "x"), (2, None), (3, "z")])
    after = table([(1, "x"), (2, None), (2, None), (3, "y"), (4, "n")])
    assert tuple(row_changes(before, after).first()) == (4, 3, 2, 5)
    assert tuple(row_changes(before, before).first()) == (4, 0, 0, 4)
    assert tuple(row_changes(before.limit(0), before.limit(0)).first()) == (0, 0, 0, 0)


def test_a_write_that_dies_leaves_the_version_before(spark, tmp_path):
    store = PublishedTables(spark, str(tmp_path))

    def write(value, broken=False):
        def run(folder):
            spark.range(value).write.mode("overwrite").parquet(f"{folder}/one")
            if broken:
                raise RuntimeError("lost")
            spark.range(value).write.mode("overwrite").parquet(f"{folder}/two")
        return run

    assert store.latest() is None
    store.publish(write(3))
    with pytest.raises(RuntimeError):
        store.publish(write(5, broken=True))
    assert store.latest() == 0 and store.read("one").count() == store.read("two").count() == 3
    assert store.publish(write(7)) == 1 and store.read("one").count() == store.read("two").count() == 7
    assert store.read("one", 0).count() == 3


def test_refresh_of_the_warehouse(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    changes = {r.table_name: r for r in warehouse_refresh.refresh_sales_warehouse(spark, root).collect()}
    assert len(changes) == 17 and changes["sales_fact"].rows_added > 0 and changes["location_dim"].rows_added == 0
    assert all(r.rows_after == r.rows_before + r.rows_added - r.rows_removed for r in changes.values())

    store = PublishedTables(spark, str(tmp_path))
    first = warehouse_refresh.refresh(store, SalesSources(spark, root))
    broken = SalesSources(spark, root)
    broken.raw["staff"] = broken.raw["staff"].withColumn("salary", F.raise_error(F.lit("lost")).cast("decimal(10,2)"))
    with pytest.raises(Exception):
        warehouse_refresh.refresh(store, broken)
    assert store.latest() == first
    sources = SalesSources(spark, root)
    again = warehouse_refresh.warehouse_changes(store, sources, first, warehouse_refresh.refresh(store, sources)).collect()
    assert all(r.rows_added == r.rows_removed == 0 for r in again)
    assert {r.table_name: r.rows_after for r in again} == {name: r.rows_after for name, r in changes.items()}


def test_order_dimensions_of_a_warehouse_read_the_orders_once(spark, data_dir):
    # Made-up orders: repeated ones, a missing mode and day, and a direct order without a sales rep.
    day = dt.date(2020, 1, 5)
    rows = [(1, "online", day, None), (1, "online", day, None), (2, None, day, 7), (None, "direct", None, 7),
            (3, "direct", dt.date(2020, 3, 1), None), (4, "direct", dt.date(2020, 2, 1), 7)]
    orders = spark.createDataFrame([(i, 1, mode, date, 1, 0, rep, None, dt.datetime(2020, 5, 1)) for i, mode, date, rep in rows],
                                   SCHEMAS["order_headers"])
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    sources = SalesSources(spark, os.path.join(data_dir, "sf0.001"))
    sources._cache |= {"orders": orders, "sales_fact": orders}  # only the dimensions are read here
    sources.raw["order_headers"] = orders.mapInArrow(counted, orders.schema)
    tables = sales_jobs.warehouse_tables(sources, 1)
    assert {r.order_mode for r in tables["order_type_dim"].collect()} == {"online", "direct", None}
    assert sorted(map(tuple, tables["order_time_dim"].collect())) == [("202001", "2020", "01"), ("202002", "2020", "02")]
    assert read.value == len(rows)


def test_reports_are_published_together(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    store = PublishedTables(spark, str(tmp_path))
    reports = list(report_publication.publish_reports(store, SalesSources(spark, root)))
    assert len(reports) == 8
    for name in reports:
        alone = getattr(sales_jobs, name)(spark, root)
        assert store.read(name).columns == alone.columns
        assert normalized(store.read(name).collect()) == normalized(alone.collect()), name

    # this run dies while it writes the reports, after its warehouse is complete
    reports_of = report_publication.management_reports
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(report_publication, "management_reports", lambda *tables: reports_of(*tables) | {
            "report_job_salary_rank": spark.range(1).select(F.raise_error(F.lit("lost")).cast("int").alias("x"))})
        with pytest.raises(Exception, match="lost"):
            report_publication.publish_reports(store, SalesSources(spark, root))
    assert store.latest() == 0 and all(store.read(name).count() >= 0 for name in reports)
    assert report_publication.publish_reports(store, SalesSources(spark, root)).keys() == set(reports) and store.latest() == 1

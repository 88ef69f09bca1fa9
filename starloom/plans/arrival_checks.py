"""Checks of newly arrived orders that never go over old orders again.

What later checks need of earlier rows is kept as an index: the order ids and
customer ids seen so far, and the orders whose customer had no record yet.
Each check adds its own part to the index and its rows to the report, all
published at once, so one that dies halfway leaves no trace.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.formats import year_month_key
from starloom.operators.published import PublishedTables
from starloom.plans.maintenance import MERGE_CUTOFF
from starloom.session import stable_path
from starloom.sources import read_table
from starloom.sources.sinks import write_table

_batch, _rows = T.StructField("batch", T.StringType()), T.StructField("rows", T.LongType())
_customer = T.StructField("customer_id", T.LongType())
ORDER_IDS = T.StructType([T.StructField("order_id", T.LongType()), _batch])
CUSTOMER_IDS = T.StructType([_customer, _batch])
# order rows without a customer record when they came; resolved: the month of that record, if it came in the same check
ORPHANS = T.StructType([_customer, _batch, _rows, T.StructField("resolved", T.StringType())])
COUNTS = ("orders_received", "repeated_rows", "orphan_rows", "resolved_rows")
REPORT = T.StructType([_batch, *[T.StructField(name, T.LongType()) for name in COUNTS]])


class ArrivalChecks:
    """Monthly checks of orders for repeated ids and unknown customers, kept under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = PublishedTables(spark, path)

    def _next_month(self) -> dt.datetime | None:
        """The start of the month after the last one checked."""
        last = self.store.read_all("report", REPORT).agg(F.max("batch")).first()[0]
        return last and dt.datetime(int(last[:4]) + int(last[4:]) // 12, int(last[4:]) % 12 + 1, 1)

    def check(self, orders: DataFrame, customers: DataFrame) -> None:
        """Check the months after the last one checked; earlier rows are not read, so a repeated call changes nothing.

        Give whole months: a month counts as checked once one of its rows has been.
        """
        start = self._next_month()
        if start is not None:
            since = F.lit(start).cast("timestamp_ntz")
            orders, customers = orders.where(F.col("entered_at") >= since), customers.where(F.col("updated_at") >= since)
        orders = orders.select("order_id", "customer_id", year_month_key("entered_at").alias("batch"))
        customers = customers.select("customer_id", year_month_key("updated_at").alias("batch"))
        if not (orders.isEmpty() and customers.isEmpty()):
            self.store.publish(lambda folder: self._write(orders, customers, folder))

    def _write(self, orders: DataFrame, customers: DataFrame, folder: str) -> None:
        spark, read_all = orders.sparkSession, self.store.read_all

        def written(name: str, rows: DataFrame, schema: T.StructType) -> DataFrame:
            path = os.path.join(folder, name)
            write_table(rows.select(*schema.fieldNames()), path, replace=True)
            return spark.read.schema(schema).parquet(path)

        def first_seen(rows: DataFrame, key: str, schema: T.StructType) -> DataFrame:
            first = rows.groupBy(key).agg(F.min("batch").alias("batch"))
            return written(f"{key}s", first.join(read_all(f"{key}s", schema), key, "left_anti"), schema)

        new_orders = first_seen(orders, "order_id", ORDER_IDS)
        new_customers = first_seen(customers, "customer_id", CUSTOMER_IDS)
        record = new_customers.select("customer_id", F.col("batch").alias("resolved"))
        received = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "batch").agg(F.count("*").alias("rows"))
        unknown = (received.join(read_all("customer_ids", CUSTOMER_IDS), "customer_id", "left_anti")
                   .join(record, "customer_id", "left").where(F.col("resolved").isNull() | (F.col("resolved") > F.col("batch"))))
        orphans = written("orphans", unknown, ORPHANS)
        # a customer's first record comes once, so only cases that are still open can meet it here
        closed = read_all("orphans", ORPHANS).select("customer_id", "rows").join(record, "customer_id")

        counts = {"received": (orders.groupBy("batch").agg(F.count("*").alias("rows")), "batch"),
                  "new": (new_orders.groupBy("batch").agg(F.count("*").alias("rows")), "batch"),
                  "orphan": (orphans, "batch"), "resolved": (orphans.where("resolved IS NOT NULL"), "resolved"),
                  "closed": (closed, "resolved"), "records": (customers.select("batch", F.lit(0).alias("rows")).distinct(), "batch")}
        parts = [rows.select(F.col(month).alias("batch"), F.lit(kind).alias("kind"), F.col("rows").cast("long").alias("rows"))
                 for kind, (rows, month) in counts.items()]
        everything = parts[0]
        for part in parts[1:]:
            everything = everything.unionByName(part)
        total = lambda *kinds: F.coalesce(F.sum(F.when(F.col("kind").isin(*kinds), F.col("rows"))), F.lit(0))
        written("report", everything.groupBy("batch").agg(
            total("received").alias("orders_received"), (total("received") - total("new")).alias("repeated_rows"),
            total("orphan").alias("orphan_rows"), total("resolved", "closed").alias("resolved_rows")), REPORT)

    def report(self) -> DataFrame:
        """One row per checked month, with the orders whose customer is still unknown at its end."""
        so_far = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)  # one row per calendar month
        still_open = F.sum(F.col("orphan_rows") - F.col("resolved_rows")).over(so_far)
        return self.store.read_all("report", REPORT).withColumn("open_orphans", still_open)


def check_arriving_orders(spark: SparkSession, root: str, cutoff: str = MERGE_CUTOFF) -> DataFrame:
    """Repeated order ids and unknown customers by month of arrival, with the cases still open.

    The months before ``cutoff``, the start of a month, are checked first and the later ones on top of them.
    """
    checks = ArrivalChecks(spark, stable_path(spark, "arrival_checks", f"{root}|{cutoff}"))
    orders, customers = read_table(spark, root, "order_headers"), read_table(spark, root, "customer_accounts")
    cut = F.lit(cutoff).cast("timestamp_ntz")
    checks.check(orders.where(F.col("entered_at") < cut), customers.where(F.col("updated_at") < cut))
    checks.check(orders, customers)
    return checks.report()

"""Incremental maintenance: merging order batches into the sales fact, daily
order totals, and upserting customer records.

Every store here keeps the raw batches it has seen in a log (one folder per
batch, replaced if the batch is applied again) and its output as versioned
partitions (see :mod:`starloom.operators.versioned`).  A batch rewrites only
the partitions it can change, recomputed exactly from the log, so after any
sequence of batches the output equals a full rebuild over everything seen,
and applying a batch twice changes nothing.

Sales fact, by month of order date.  The sales of orders that keep their id
depend only on the rows with that id, so a batch changes the months of its own
rows and of earlier rows sharing an order id with it.  All other rows of a
repeated id share the new id M + 1, M being the largest order id seen, and sell
only what the lines of that one id hold.  Their sales are a part of their own,
which every batch replaces, and are added to the months when the fact is read;
a new M therefore leaves the stored months as they are.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.bands import literal_table
from starloom.functions.formats import year_month_key
from starloom.operators.dedupe import first_per_key
from starloom.operators.joins import spread
from starloom.operators.versioned import BATCH, append_log, read_current, read_log, write_version
from starloom.plans import sales as S
from starloom.session import stable_path
from starloom.sources import SCHEMAS, read_table

ORDER_SCHEMA = SCHEMAS["order_headers"]
MONTH = "order_time_id"

# Stored schemas of the kept outputs.
FACT_SCHEMA = T.StructType([
    T.StructField("order_mode", T.StringType()), T.StructField("product_id", T.LongType()),
    T.StructField(MONTH, T.StringType()), T.StructField("region_id", T.IntegerType()),
    T.StructField("season_id", T.IntegerType()), T.StructField("total_sales", T.DecimalType(22, 2))])
# Part of the stored fact that a row is in: its month, or REKEYED.
PART = "part"
REKEYED = "rekeyed"
STORED_FACT = T.StructType([*FACT_SCHEMA.fields, T.StructField(PART, T.StringType())])
DAILY_SCHEMA = T.StructType([
    T.StructField("order_date", T.DateType()), T.StructField("orders", T.LongType()),
    T.StructField("total_sales", T.DecimalType(22, 2)), T.StructField("late_orders", T.LongType())])


def _conform(batch: DataFrame) -> DataFrame:
    """A batch of order headers in the declared column order and types."""
    return batch.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in ORDER_SCHEMA.fields])


class SalesFactStore:
    """The sales fact kept current as batches of order headers arrive.

    ``lines``, ``customers`` (one row each, with country), ``nation`` and ``promotions`` are
    the static inputs of the fact; ``path`` holds the order log and the fact.
    """

    def __init__(self, spark: SparkSession, path: str, lines: DataFrame, customers: DataFrame,
                 nation: DataFrame, promotions: DataFrame):
        self.spark = spark
        self.log_path = os.path.join(path, "order_log")
        self.fact_path = os.path.join(path, "sales_fact")
        self.lines, self.customers, self.nation, self.promotions = lines, customers, nation, promotions

    def current(self) -> DataFrame:
        """The fact as of the last applied batch."""
        fact = read_current(self.spark, self.fact_path, [PART], STORED_FACT)
        if fact is None:
            empty = self.spark.createDataFrame([], ORDER_SCHEMA)
            return S.sales_order_fact(empty, self.lines, self.customers, self.nation, self.promotions)
        if not fact.where(F.col(PART) == REKEYED).isEmpty():
            fact = fact.groupBy(*S.SALES_FACT_KEYS).agg(F.sum("total_sales").cast("decimal(22,2)").alias("total_sales"))
        return fact.select(*S.SALES_FACT_KEYS, "total_sales")

    @cached_property
    def line_count(self) -> int:
        """The number of order lines, counted once for all batches."""
        return self.lines.count()

    def changed_months(self, log: DataFrame, batch_id: int, earlier_rows: int) -> list[str]:
        """Months in which the batch can change the sales of orders that keep their id.

        The log has ``earlier_rows`` rows of other batches; without any, only
        the batch's own months are looked up.  The months are returned as a list: there is at most one per calendar
        month, whatever the size of the data.
        """
        rows = log.select("order_id", year_month_key("order_date").alias(MONTH), BATCH)
        batch, earlier = rows.where(F.col(BATCH) == batch_id), rows.where(F.col(BATCH) != batch_id)
        months = batch.select(MONTH).distinct()
        if earlier_rows:
            again = (spread(earlier, earlier_rows, "order_id")
                     .join(batch.select("order_id"), "order_id", "left_semi"))
            months = months.unionByName(again.select(MONTH).distinct())
        return sorted(r[0] for r in months.where(F.col(MONTH).isNotNull()).distinct().collect())

    def _fact(self, orders: DataFrame, lines: DataFrame, line_count: int) -> DataFrame:
        return S.sales_order_fact(orders, lines, self.customers, self.nation, self.promotions, line_count)

    def rebuild_months(self, log: DataFrame, months: list[str], top, cleaned: DataFrame | None = None) -> DataFrame:
        """Exact fact rows of ``months``, from everything logged, for orders that keep their id.

        Which ids repeat is found over the whole log, whose largest id is
        ``top``; of the other orders, only those dated in these months are read.
        ``cleaned`` is the cleaned log, for callers that need it for more than this.
        """
        in_months = year_month_key("order_date").isin(*months)
        if cleaned is None:
            cleaned = S.clean_order_headers(log.drop(BATCH), max_order_id=top)
        kept = cleaned.where(in_months & (F.col("order_id") <= top))
        return self._fact(kept, self.lines, self.line_count).withColumn(PART, F.col(MONTH))

    def rekeyed_sales(self, cleaned: DataFrame, top) -> DataFrame | None:
        """Fact rows of all orders that got the shared id above ``top``; None if it has no lines."""
        shared = F.col("order_id") == top + 1
        lines = self.lines.where(shared)
        line_count = lines.count()
        if not line_count:
            return None
        return self._fact(cleaned.where(shared), lines, line_count).withColumn(PART, F.lit(REKEYED))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one batch of order headers; the same batch again changes nothing."""
        append_log(_conform(batch), self.log_path, batch_id)
        log = read_log(self.spark, self.log_path, ORDER_SCHEMA)
        top, logged, earlier = log.agg(F.max("order_id"), F.count(F.lit(1)), F.count_if(F.col(BATCH) != batch_id)).first()
        top = top or 0
        months = self.changed_months(log, batch_id, earlier)
        cleaned = S.clean_order_headers(log.drop(BATCH), max_order_id=top, rows=logged)
        rows, rekeyed = self.rebuild_months(log, months, top, cleaned), self.rekeyed_sales(cleaned, top)
        parts = literal_table(self.spark, [(part,) for part in (*months, REKEYED)], f"{PART} string")
        write_version(rows if rekeyed is None else rows.unionByName(rekeyed), parts, self.fact_path, [PART])


def sales_store(spark: SparkSession, root: str, path: str) -> SalesFactStore:
    """A sales fact store over the static sources of ``root``."""
    return SalesFactStore(spark, path, read_table(spark, root, "order_lines"),
                          S.customer_countries(read_table(spark, root, "customer_accounts")),
                          read_table(spark, root, "nation"), read_table(spark, root, "promotions"))


MERGE_CUTOFF = "2023-01-01 00:00:00"


def incremental_sales_fact_merge(spark: SparkSession, root: str, cutoff: str = MERGE_CUTOFF) -> DataFrame:
    """Build the fact from orders entered before ``cutoff``, then merge the rest.

    The second batch rewrites only the months it changes; all others come from
    the existing fact.
    """
    store = sales_store(spark, root, stable_path(spark, "sales_fact_merge", f"{root}|{cutoff}"))
    orders = read_table(spark, root, "order_headers")
    cut = F.lit(cutoff).cast("timestamp_ntz")
    store.apply(orders.where(F.col("entered_at") < cut), 0)
    store.apply(orders.where(F.col("entered_at") >= cut), 1)
    return store.current()


# ---------------------------------------------------------------- daily order totals

DAY = "order_date"
STORED_DAILY = T.StructType([*DAILY_SCHEMA.fields, T.StructField("month", T.StringType())])


class MonthlyStore:
    """A summary of orders, each in its latest version, stored by month and recomputed only where batches change it.

    Subclasses state the ``schema`` of their rows, which ends in ``month``, and :meth:`summary`.
    """

    schema: T.StructType

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.log_path = os.path.join(path, "order_log")
        self.rows_path = os.path.join(path, "rows_by_month")

    def summary(self, latest: DataFrame) -> DataFrame:
        """Rows of the store for whole months of orders."""
        raise NotImplementedError

    def current(self) -> DataFrame:
        """The stored rows as of the last applied batch."""
        rows = read_current(self.spark, self.rows_path, ["month"], self.schema)
        return self.spark.createDataFrame([], self.schema) if rows is None else rows

    def apply(self, batch: DataFrame, batch_id: int) -> list[str]:
        """Merge one batch: recompute the months it touches, those of older versions of its orders included.

        Returns these months: at most one per calendar month, whatever the size of the data.
        """
        append_log(_conform(batch), self.log_path, batch_id)
        log = read_log(self.spark, self.log_path, ORDER_SCHEMA)
        month = year_month_key(DAY)
        ids = log.where(F.col(BATCH) == batch_id).select("order_id").distinct()
        months = sorted(r[0] for r in log.join(ids, "order_id", "left_semi").select(month)
                        .where(F.col(DAY).isNotNull()).distinct().collect())
        orders = log.drop(BATCH)
        touched = orders.where(month.isin(*months)).select("order_id").distinct()
        latest = latest_versions(orders.join(touched, "order_id", "left_semi"))
        rows = self.summary(latest.where(month.isin(*months)))
        parts = literal_table(self.spark, [(m,) for m in months], "month string")
        write_version(rows.repartition("month"), parts, self.rows_path, ["month"])
        return months


class DailyTotalsStore(MonthlyStore):
    """Daily order counts and totals, each order counted in its latest version."""

    schema = STORED_DAILY

    def summary(self, latest: DataFrame) -> DataFrame:
        return daily_totals(latest).withColumn("month", year_month_key(DAY))

    def current(self) -> DataFrame:
        return super().current().select(DAY, "orders", "total_sales", "late_orders")


def latest_versions(orders: DataFrame) -> DataFrame:
    """Each order id once, in its row with the latest ``entered_at``."""
    return first_per_key(orders, ["order_id"], [("entered_at", False)])


def daily_totals(latest: DataFrame) -> DataFrame:
    """Orders, total price and late orders per order date."""
    day_start = F.col(DAY).cast("timestamp_ntz")
    late = F.col("entered_at") >= day_start + F.expr("INTERVAL 2 DAYS")
    return (latest.groupBy(DAY)
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("total_price").cast("decimal(22,2)").alias("total_sales"),
                 F.count_if(late).alias("late_orders")))


# ---------------------------------------------------------------- customer upserts

CUSTOMER_SCHEMA = SCHEMAS["customer_accounts"]
BUCKETS = 64
BUCKET = "_bucket"


class CustomerTable:
    """The cleaned customer table, maintained by upserts keyed on customer_id.

    Rows are spread over ``buckets`` hash buckets of the key; an upsert
    rewrites only the buckets its keys fall into, as a new version.  A
    record replaces the stored one when its ``updated_at`` is later; a new
    key is inserted.  Subclasses may keep other rows and merge them in
    another way.
    """

    schema = CUSTOMER_SCHEMA

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark = spark
        self.path = path
        self.buckets = buckets

    def _bucket(self):
        return F.pmod(F.xxhash64("customer_id"), F.lit(self.buckets)).cast("int")

    def current(self) -> DataFrame:
        schema = T.StructType(list(self.schema.fields) + [T.StructField(BUCKET, T.IntegerType())])
        table = read_current(self.spark, self.path, [BUCKET], schema)
        if table is None:
            return self.spark.createDataFrame([], self.schema)
        return table.select(*self.schema.fieldNames())

    def merge(self, stored: DataFrame, batch: DataFrame) -> DataFrame:
        """The new rows of the buckets that ``batch`` touches."""
        return upsert_latest(stored, batch)

    def upsert(self, batch: DataFrame) -> None:
        """Merge ``batch`` by customer_id; the same batch again changes nothing."""
        batch = batch.select([F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        batch = batch.withColumn(BUCKET, self._bucket()).checkpoint(eager=True)
        touched = batch.select(BUCKET).distinct()
        stored = self.current().withColumn(BUCKET, self._bucket()).join(F.broadcast(touched), BUCKET, "left_semi")
        merged = self.merge(stored, batch).checkpoint(eager=True)
        # few files per bucket; adaptive execution still splits the large ones
        write_version(merged.hint("rebalance", BUCKET), touched, self.path, [BUCKET])


def upsert_latest(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Stored records merged with updates: per customer_id the latest record wins.

    Keeping the latest record per key is associative and commutative, so
    merging many batches in day order gives the same table as merging them
    one by one; equal records (same key and time) are identical copies.
    """
    return first_per_key(stored.unionByName(updates), ["customer_id"], [("updated_at", False)])


def customer_accounts_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The customer table after merging the day batches of customer_accounts.

    The day batches are merged in one pass: each key's records are folded in
    day order by "later record wins", which keeps the latest record of the
    key, so the single pass equals merging the batches one after another.
    """
    table = CustomerTable(spark, stable_path(spark, "customer_table", root))
    table.upsert(read_table(spark, root, "customer_accounts"))
    return table.current()

"""Validation jobs over the operational sources and the order quarantine.

The limits, keys and references checked are parameters with the sources'
declared values as defaults.  Each check returns a fixed number of rows (one
per rule) or the violating key values, computed with aggregations that
combine map-side, so a check costs about one scan of each table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.validation import (duplicate_keys, length_above, null_counts, orphan_references,
                                           outside_range, union_all, violation_counts)
from starloom.session import stable_path
from starloom.sources import read_table
from starloom.sources.sinks import write_table

# Columns the warehouse needs, per table.
REQUIRED_COLUMNS = (
    ("order_headers", ("order_mode", "promotion_id", "total_price")),
    ("order_lines", ("unit_price",)),
    ("customer_accounts", ("country_id", "credit_limit")),
    ("staff", ("department_id", "salary")),
    ("charter_flights", ("pil_license", "tot_fuel")),
)

# Business keys of the sources.
SOURCE_KEYS = (
    ("order_headers", ("order_id",)),
    ("customer_accounts", ("customer_id",)),
    ("order_lines", ("order_id", "line_item_id")),
    ("charter_flights", ("charter_id",)),
    ("staff", ("employee_id",)),
    ("inventories", ("product_id", "warehouse_id")),
)

# Declared references: (child table, child column, parent table, parent column).
REFERENCES = (
    ("order_headers", "customer_id", "customer_accounts", "customer_id"),
    ("order_headers", "promotion_id", "promotions", "promotion_id"),
    ("order_headers", "sales_rep_id", "staff", "employee_id"),
    ("order_lines", "order_id", "order_headers", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("inventories", "product_id", "products", "product_id"),
    ("staff", "department_id", "departments", "department_id"),
    ("staff", "job_id", "jobs", "job_id"),
    ("staff", "manager_id", "staff", "employee_id"),
    ("departments", "location_id", "locations", "location_id"),
    ("customer_accounts", "country_id", "nation", "n_nationkey"),
)

# Declared limits: (table, column, kind, bounds).  "length" bounds are a
# maximum number of characters; "range" bounds are (lowest, highest), either
# of which may be open.
COLUMN_LIMITS = (
    ("order_headers", "order_mode", "length", 8),
    ("customer_accounts", "cust_name", "length", 40),
    ("staff", "job_id", "length", 10),
    ("order_lines", "quantity", "range", (1, 9999)),
    ("order_lines", "unit_price", "range", (0, None)),
    ("staff", "salary", "range", (0, "999999.99")),
    ("customer_accounts", "credit_limit", "range", (0, "99999.99")),
)


def _tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in dict.fromkeys(names)}


def required_columns(tables: dict[str, DataFrame], spec=REQUIRED_COLUMNS) -> DataFrame:
    return union_all([null_counts(tables[t], t, cols) for t, cols in spec])


def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """NULL count and row count for every column the warehouse needs."""
    return required_columns(_tables(spark, root, [t for t, _ in REQUIRED_COLUMNS]))


def duplicate_key_report(tables: dict[str, DataFrame], spec=SOURCE_KEYS) -> DataFrame:
    return union_all([duplicate_keys(tables[t], t, key) for t, key in spec])


def check_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values that repeat (or have a NULL part), exact copies told apart."""
    return duplicate_key_report(_tables(spark, root, [t for t, _ in SOURCE_KEYS]))


def orphan_report(tables: dict[str, DataFrame], spec=REFERENCES) -> DataFrame:
    return union_all([orphan_references(tables[c], cc, tables[p], pc, f"{c}.{cc}", f"{p}.{pc}")
                      for c, cc, p, pc in spec])


def check_orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Dangling references, one row per declared reference."""
    names = [t for c, _, p, _ in REFERENCES for t in (c, p)]
    return orphan_report(_tables(spark, root, names))


def _limit_rule(column: str, kind: str, bounds):
    if kind == "length":
        return length_above(column, bounds)
    lo, hi = bounds
    return outside_range(column, lo, hi)


def column_bounds(tables: dict[str, DataFrame], spec=COLUMN_LIMITS) -> DataFrame:
    by_table: dict[str, list] = {}
    for table, column, kind, bounds in spec:
        by_table.setdefault(table, []).append((column, _limit_rule(column, kind, bounds)))
    return union_all([violation_counts(tables[t], t, rules) for t, rules in by_table.items()])


def check_column_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Violations of declared length and range limits, one row per limit."""
    return column_bounds(_tables(spark, root, [t for t, *_ in COLUMN_LIMITS]))


# ---------------------------------------------------------------- quarantine

ORDER_MODES = ("online", "direct")


def order_failures(orders: DataFrame, customers: DataFrame, promotions: DataFrame,
                   staff: DataFrame) -> DataFrame:
    """Every order row with ``reasons``: the rules it fails, in rule order.

    Membership in customers, promotions and staff is a left join with the
    distinct parent keys, so no order row is multiplied.  The key sets grow
    with the data, so whether one is broadcast is left to Spark's size
    estimates and adaptive execution.  Most online orders have no sales rep;
    they are joined on a random key instead of NULL, so that they do not meet
    in one partition, and what they find there is not used.
    """
    cust = customers.select(F.col("customer_id")).distinct().withColumn("_cust", F.lit(True))
    promo = promotions.select("promotion_id").distinct().withColumn("_promo", F.lit(True))
    reps = (staff.select(F.col("employee_id").alias("_rep_key")).distinct()
            .withColumn("_rep", F.lit(True)))
    rep_key = F.coalesce("sales_rep_id", F.xxhash64("order_id", "entered_at"))
    joined = (orders.withColumn("_rep_key", rep_key).join(cust, "customer_id", "left")
              .join(promo, "promotion_id", "left")
              .join(reps, "_rep_key", "left"))
    mode = F.col("order_mode")
    rules = [
        ("bad_mode", mode.isNull() | ~mode.isin(*ORDER_MODES)),
        ("direct_without_rep", F.coalesce(mode == "direct", F.lit(False)) & F.col("sales_rep_id").isNull()),
        ("unknown_customer", F.col("_cust").isNull()),
        ("unknown_promotion", F.col("_promo").isNull()),
        ("unknown_rep", F.col("sales_rep_id").isNotNull() & F.col("_rep").isNull()),
        ("missing_price", F.col("total_price").isNull()),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return joined.select(*orders.columns, reasons.alias("reasons"))


def split_orders(orders: DataFrame, customers: DataFrame, promotions: DataFrame, staff: DataFrame,
                 target: str) -> tuple[DataFrame, DataFrame]:
    """Write valid orders to ``target/accepted`` and failing ones, with their
    reasons, to ``target/quarantine``; both replace an earlier run's tables.

    The checked rows are written once to a staging table and both outputs are
    read from it, so the joins run once and a lost executor does not make the
    two outputs disagree.
    """
    spark = orders.sparkSession
    checked_path = f"{target}/_checked"
    write_table(order_failures(orders, customers, promotions, staff), checked_path, replace=True)
    checked = spark.read.parquet(checked_path)
    write_table(checked.where(F.size("reasons") == 0).drop("reasons"), f"{target}/accepted", replace=True)
    write_table(checked.where(F.size("reasons") > 0), f"{target}/quarantine", replace=True)
    return spark.read.parquet(f"{target}/accepted"), spark.read.parquet(f"{target}/quarantine")


def quarantine_invalid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined order rows (order id, entry time, failed rules)."""
    t = _tables(spark, root, ["order_headers", "customer_accounts", "promotions", "staff"])
    _, quarantined = split_orders(t["order_headers"], t["customer_accounts"], t["promotions"], t["staff"],
                                  stable_path(spark, "order_quarantine", root))
    return quarantined.select("order_id", "entered_at", "reasons")

"""Declared schemas of the operational extracts and a reader that applies them.

Money is an exact decimal and dates are calendar days.  Reading with an
explicit schema (instead of inferring it) keeps every job's types stable when
a new extract arrives, and lets the parquet reader prune columns and push
filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()
_TS = T.TimestampNTZType()


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "order_headers": _schema(
        ("order_id", _L), ("customer_id", _L), ("order_mode", _S), ("order_date", _D),
        ("order_status", _I), ("promotion_id", _L), ("sales_rep_id", _L),
        ("total_price", _dec(12, 2)), ("entered_at", _TS)),
    "order_lines": _schema(
        ("order_id", _L), ("line_item_id", _I), ("product_id", _L),
        ("unit_price", _dec(10, 2)), ("quantity", _I)),
    "customer_accounts": _schema(
        ("customer_id", _L), ("cust_name", _S), ("cust_email", _S), ("country_id", _I),
        ("credit_limit", _dec(9, 2)), ("updated_at", _TS)),
    "staff": _schema(
        ("employee_id", _L), ("employee_name", _S), ("manager_id", _L),
        ("department_id", _L), ("job_id", _S), ("hire_date", _D), ("salary", _dec(10, 2))),
    "charter_flights": _schema(
        ("charter_id", _L), ("flight_date", _D), ("mod_code", _S), ("pilot_id", _L),
        ("pil_license", _S), ("tot_fuel", _dec(9, 1)), ("tot_char_hours", _dec(7, 1)),
        ("revenue", _dec(12, 2))),
    "promotions": _schema(
        ("promotion_id", _L), ("pro_desc", _S), ("discount", _S), ("start_date", _D),
        ("end_date", _D)),
    "products": _schema(
        ("product_id", _L), ("product_name", _S), ("product_description", _S),
        ("category_id", _I), ("list_price", _dec(10, 2)), ("product_status", _S)),
    "inventories": _schema(
        ("product_id", _L), ("warehouse_id", _L), ("quantity_on_hand", _I)),
    "warehouses": _schema(
        ("warehouse_id", _L), ("warehouse_spec", _S), ("warehouse_name", _S),
        ("location_id", _L)),
    "locations": _schema(
        ("location_id", _L), ("street_address", _S), ("postal_code", _S), ("city", _S),
        ("state_province", _S), ("country_id", _I)),
    "departments": _schema(
        ("department_id", _L), ("department_name", _S), ("location_id", _L)),
    "jobs": _schema(
        ("job_id", _S), ("job_title", _S), ("min_salary", _dec(10, 2)),
        ("max_salary", _dec(10, 2))),
    "nation": _schema(("n_nationkey", _I), ("n_name", _S), ("n_regionkey", _I)),
    "region": _schema(("r_regionkey", _I), ("r_name", _S)),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of parquet tables."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema.

    Giving the reader the schema skips schema inference (a Spark job per
    table read) and fixes every job's types whatever a new extract holds;
    the reader prunes to the columns a job uses and pushes its filters into
    the scan.  A declared column missing from the files reads as NULL.
    Tables without a declared schema are read as stored.
    """
    schema = SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(table_path(root, name))
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    """Read several source tables at once, keyed by name."""
    return {n: read_table(spark, root, n) for n in names}

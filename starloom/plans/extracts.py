"""Orders loaded from text extracts in two layouts into one typed table.

A line holds one order, its fields separated by tabs; an empty field has no
value.  Inside a field ``\\t``, ``\\n``, ``\\r`` and ``\\0`` stand for a tab, a
line feed, a carriage return and a backslash.  Dates read like '14-Apr-2013'.
The old layout lacks the last two fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.formats import parse_date
from starloom.operators.mutation import add_columns
from starloom.session import path_exists

ORDER_FIELDS = {
    "order_id": "bigint",
    "customer_id": "bigint",
    "order_mode": "string",
    "order_date": "date",
    "total_price": "decimal(12,2)",
    "promotion_id": "bigint",
    "sales_rep_id": "bigint",
}
NEW_LAYOUT = list(ORDER_FIELDS)
OLD_LAYOUT = NEW_LAYOUT[:5]

# A backslash only ever starts an escape, so each pair can be replaced on its own, the backslash last.
ESCAPES = (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"), ("\\", "\\0"))


def escape_field(text: Column) -> Column:
    """``text`` as it stands in a field of an extract."""
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape_field(text: Column) -> Column:
    """The text that a field of an extract stands for."""
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def _typed(text: Column, dtype: str) -> Column:
    """The field's value; NULL where it is empty or cannot be read."""
    if dtype == "date":
        return parse_date(text, "DD-MON-YYYY")
    return unescape_field(text) if dtype == "string" else text.try_cast(dtype)


def parse_orders(lines: DataFrame, layout: list[str]) -> DataFrame:
    """``lines`` (source_file, value) with every order field and ``reason``.

    ``reason`` says why a line cannot be read: it has another number of fields
    than ``layout``, or names the first field with an impossible date or an
    unreadable number.  It is NULL on good lines.
    """
    texts = F.split("value", "\t", -1)
    cut = lines.withColumn("texts", texts).withColumns(
        {f"text_{name}": F.nullif(F.get("texts", F.lit(i)), F.lit("")) for i, name in enumerate(layout)})
    typed = cut.withColumns({name: _typed(F.col(f"text_{name}"), ORDER_FIELDS[name]) for name in layout})
    reason = F.when(F.size("texts") != len(layout), F.lit("wrong number of fields"))
    for name in layout:
        reason = reason.when(F.col(f"text_{name}").isNotNull() & F.col(name).isNull(), F.lit(f"unreadable {name}"))
    lacking = {name: dtype for name, dtype in ORDER_FIELDS.items() if name not in layout}
    return (add_columns(typed.withColumn("reason", reason), lacking)
            .select("source_file", "value", "reason", *ORDER_FIELDS))


def _append_new_files(rows: DataFrame, path: str) -> None:
    """Append the rows of those source files that the table at ``path`` has no rows of."""
    spark = rows.sparkSession
    if path_exists(spark, path):
        loaded = spark.read.schema("source_file string").parquet(path).distinct()
        rows = rows.join(loaded, "source_file", "left_anti").select(rows.columns)
    rows.write.mode("append").parquet(path)


def load_orders(spark: SparkSession, old_extracts: str, new_extracts: str, orders_path: str,
                rejected_path: str) -> DataFrame:
    """Append the orders of both folders of extracts to the table at ``orders_path`` and return that table.

    Lines that cannot be read go unchanged, with the reason, to the table at
    ``rejected_path``.  Rows carry the file they came from.  A file that has
    been loaded is not loaded again, so repeating a load, or finishing one that
    died between the two tables, adds nothing twice.  Files must keep their
    names and contents.
    """
    parts = []
    for folder, layout in ((old_extracts, OLD_LAYOUT), (new_extracts, NEW_LAYOUT)):
        lines = spark.read.text(folder, lineSep="\n").select(F.col("_metadata.file_path").alias("source_file"), "value")
        parts.append(parse_orders(lines, layout))
    parsed = parts[0].unionByName(parts[1])
    _append_new_files(parsed.where("reason IS NULL").select(*ORDER_FIELDS, "source_file"), orders_path)
    _append_new_files(parsed.where("reason IS NOT NULL").select("value", "reason", "source_file"), rejected_path)
    return spark.read.parquet(orders_path)

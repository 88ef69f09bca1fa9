"""Banding rules, each declared once as a spec.

A spec drives both the column expression that assigns a band to each row and
the small literal dimension that describes the bands, so the two cannot drift
apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


@dataclass(frozen=True)
class Band:
    key: object
    label: str
    lo: float | None = None   # exclusive lower bound (None: unbounded)
    hi: float | None = None   # inclusive upper bound (None: unbounded)


# Credit bands of customers: Low up to 1500, Med up to 3500, High above.
CREDIT_BANDS = (
    Band("Low", "credit <= 1500", None, 1500),
    Band("Med", "1500 < credit <= 3500", 1500, 3500),
    Band("High", "credit > 3500", 3500, None),
)

# Credit bands as listed when derived from the data: 'Medium' for the middle
# band, and anything not Low or Medium (NULL limits included) counts as High.
OBSERVED_CREDIT_BANDS = (
    ("Low", "Credit <= 1500"),
    ("Medium", "1500 < Credit <= 3500"),
    ("High", "Credit > 3500"),
)

# Sales seasons: key, description and the months they hold.
SALES_SEASONS = (
    (1, "Summer", (12, 1, 2)),
    (2, "Winter", (3, 4, 5)),
    (3, "Spring", (6, 7, 8)),
    (4, "Autumn", (9, 10, 11)),
)

# Delivery seasons of the truck mart: months 1-2, 3-5, 6-8; everything else,
# December and unknown dates included, falls into season '4'.
TRUCK_SEASONS = (
    ("1", "Summer", (1, 2)),
    ("2", "Autumn", (3, 4, 5)),
    ("3", "Winter", (6, 7, 8)),
    ("4", "Spring", None),
)

# Semesters: s1 runs from 1 January to 15 July (month * 100 + day), s2 is the rest.
SEMESTERS = (
    ("s1", "Semester 1", 101, 715),
    ("s2", "Semester 2", None, None),
)

# Lab time-of-day bands in minutes after midnight, compared at minute
# precision: morning 06:00-12:00, afternoon 12:01-18:00, night wraps midnight.
LAB_TIMES = (
    (1, "morning", 6 * 60, 12 * 60),
    (2, "afternoon", 12 * 60 + 1, 18 * 60),
    (3, "night", 18 * 60 + 1, 5 * 60 + 59),
)

# Star rating descriptions; values outside the list have no description.
RATING_LABELS = (
    (0, "Unknown"),
    (1, "Poor"),
    (2, "Not Good"),
    (3, "Average"),
    (4, "Good"),
    (5, "Excellent"),
)


def credit_band(col, bands=CREDIT_BANDS) -> Column:
    """Band of a credit limit; NULL stays NULL (no catch-all branch)."""
    col = _c(col)
    expr = None
    for band in bands:
        cond = F.lit(True)
        if band.lo is not None:
            cond = cond & (col > F.lit(band.lo))
        if band.hi is not None:
            cond = cond & (col <= F.lit(band.hi))
        expr = F.when(cond, band.key) if expr is None else expr.when(cond, band.key)
    return expr


def observed_credit_band(col) -> tuple[Column, Column]:
    """(type, description) of the data-derived credit bands; NULL is High."""
    col = _c(col)
    (lo_t, lo_d), (mid_t, mid_d), (hi_t, hi_d) = OBSERVED_CREDIT_BANDS
    kind = F.when(col <= 1500, lo_t).when((col > 1500) & (col <= 3500), mid_t).otherwise(hi_t)
    desc = F.when(col <= 1500, lo_d).when((col > 1500) & (col <= 3500), mid_d).otherwise(hi_d)
    return kind, desc


def sales_season(date_col) -> Column:
    """Sales season key (1-4) of a date; NULL stays NULL."""
    month = F.month(_c(date_col))
    expr = None
    for key, _, months in SALES_SEASONS:
        cond = month.isin(*months)
        expr = F.when(cond, F.lit(key)) if expr is None else expr.when(cond, F.lit(key))
    return expr


def truck_season(date_col) -> Column:
    """Truck season key ('1'-'4') of a date; the last season catches the rest."""
    month = F.month(_c(date_col))
    expr = None
    fallback = None
    for key, _, months in TRUCK_SEASONS:
        if months is None:
            fallback = key
            continue
        cond = month.isin(*months)
        expr = F.when(cond, F.lit(key)) if expr is None else expr.when(cond, F.lit(key))
    return expr.otherwise(F.lit(fallback))


def semester(date_col) -> Column:
    """'s1' from 1 January to 15 July inclusive, else 's2' (NULL dates too)."""
    d = _c(date_col)
    month_day = F.month(d) * 100 + F.dayofmonth(d)
    (s1, _, lo, hi), (s2, _, _, _) = SEMESTERS
    return F.when(month_day.between(lo, hi), F.lit(s1)).otherwise(F.lit(s2))


def lab_time_band(ts_col) -> Column:
    """Time-of-day band (1-3) of a timestamp at minute precision; NULL stays NULL."""
    ts = _c(ts_col)
    minute = F.hour(ts) * 60 + F.minute(ts)
    expr = None
    for key, _, lo, hi in LAB_TIMES:
        cond = minute.between(lo, hi) if lo <= hi else (minute >= lo) | (minute <= hi)
        expr = F.when(cond, F.lit(key)) if expr is None else expr.when(cond, F.lit(key))
    return expr


def rating_label(col) -> Column:
    """Description of a star rating; values outside the list give NULL."""
    col = _c(col)
    expr = None
    for key, label in RATING_LABELS:
        expr = F.when(col == key, label) if expr is None else expr.when(col == key, label)
    return expr


def _minutes_text(m: int) -> str:
    return f"{m // 60:02d}:{m % 60:02d}"


def literal_table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A small table of literal rows, planned in the JVM (no Python rows shipped).

    ``schema`` is a DDL string such as ``"k int, name string"``; values are
    cast to its types.
    """
    if not rows:
        return spark.createDataFrame([], schema)
    fields = [f.strip().split(" ", 1) for f in schema.split(",")]
    structs = [F.struct(*[F.lit(v).cast(t.strip()).alias(n) for (n, t), v in zip(fields, row)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def credit_type_dim(spark: SparkSession) -> DataFrame:
    """Literal credit band dimension (3 rows)."""
    return literal_table(spark, [(b.key, b.label) for b in CREDIT_BANDS], "credit_type string, credit_desc string")


def season_dim(spark: SparkSession) -> DataFrame:
    """Literal sales season dimension (4 rows, keys 1-4)."""
    return literal_table(spark, [(k, d) for k, d, _ in SALES_SEASONS], "season_id int, season_desc string")


def truck_season_dim(spark: SparkSession) -> DataFrame:
    """Literal truck season dimension (4 rows, keys '1'-'4')."""
    return literal_table(spark, [(k, d) for k, d, _ in TRUCK_SEASONS], "season_id string, season_period string")


def semester_dim(spark: SparkSession) -> DataFrame:
    """Literal semester dimension with month-day bounds as 'MMdd' text."""
    rows = [("s1", "Semester 1", "0101", "0715"), ("s2", "Semester 2", "0716", "1231")]
    return literal_table(spark, rows, "sem_id string, sem_desc string, begin_md string, end_md string")


def lab_time_dim(spark: SparkSession) -> DataFrame:
    """Literal lab-time dimension with 'HH:mm' bounds."""
    rows = [(k, d, _minutes_text(lo), _minutes_text(hi)) for k, d, lo, hi in LAB_TIMES]
    return literal_table(spark, rows, "time_id int, time_desc string, begin_time string, end_time string")

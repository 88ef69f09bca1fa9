"""Period keys and display formats as built-in column expressions.

Everything here returns a ``Column`` so that it runs inside whole-stage
codegen; none of it needs Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def year_month_key(col) -> Column:
    """'yyyyMM' period key of a date, e.g. '201907'; sorts chronologically."""
    return F.date_format(_c(col), "yyyyMM")


def year_text(col) -> Column:
    """Four-digit year of a date as text."""
    return F.date_format(_c(col), "yyyy")


def month_text(col) -> Column:
    """Two-digit month of a date as text, with a leading zero."""
    return F.date_format(_c(col), "MM")


def month_unpadded(col) -> Column:
    """Month number of a date as text without a leading zero ('1' to '12')."""
    return F.month(_c(col)).cast("string")


def month_year_key(col) -> Column:
    """'MMyyyy' period key, e.g. '101995'; does not sort chronologically."""
    return F.date_format(_c(col), "MMyyyy")


def format_amount(col, scale: int = 0, currency: str = "") -> Column:
    """Show an amount rounded half away from zero with ',' between thousands.

    ``scale`` decimals are always printed (``0.50`` keeps its zero).  A
    negative amount puts the sign before the currency symbol ('-$1,234').
    NULL stays NULL.  Decimal inputs are formatted exactly.
    """
    rounded = F.round(_c(col), scale)
    body = F.format_number(F.abs(rounded), scale)
    prefix = F.when(rounded < 0, F.lit("-" + currency)).otherwise(F.lit(currency))
    return F.when(rounded.isNull(), F.lit(None).cast("string")).otherwise(F.concat(prefix, body))


def format_money(col, scale: int = 0) -> Column:
    """``format_amount`` with a leading '$'."""
    return format_amount(col, scale, "$")


def decode_value(col, pairs, default=None) -> Column:
    """Value switch in which NULL matches NULL (``DECODE``)."""
    col = _c(col)
    expr = None
    for key, value in pairs:
        cond = col.isNull() if key is None else col.eqNullSafe(F.lit(key))
        val = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    if expr is None:
        return F.lit(default)
    if default is not None:
        expr = expr.otherwise(default if isinstance(default, Column) else F.lit(default))
    return expr


# Date masks of the source SQL and the Spark patterns that read them.
DATE_MASKS = {
    "DD-MON-YYYY": "dd-MMM-yyyy",
    "DD-MON-YY": "dd-MMM-yy",
    "YYYYMM": "yyyyMM",
    "YYYY-MM-DD": "yyyy-MM-dd",
    "HH24:MI": "HH:mm",
}


def parse_date(col, mask: str) -> Column:
    """Read text in one of the source date masks as a date (or, for a time mask, a timestamp).

    Month names match in any case ('14-APR-2013', '14-Apr-2013').  A time of
    day without a date reads as that time on 1970-01-01, so only its hours
    and minutes are meaningful.  Text that does not match gives NULL.
    """
    pattern = DATE_MASKS[mask.upper()]
    text = _c(col)
    if "MMM" in pattern:
        text = F.initcap(F.lower(text))
    if "HH" in pattern:
        return F.try_to_timestamp(text, F.lit(pattern))
    return F.to_date(F.try_to_timestamp(text, F.lit(pattern)))

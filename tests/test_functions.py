"""Edge cases of the banding rules and display formats, on small rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.functions.bands import (credit_band, lab_time_band, observed_credit_band, rating_label,
                                      sales_season, semester, truck_season)
from starloom.functions.formats import (decode_value, format_amount, format_money,
                                        month_unpadded, month_year_key, year_month_key)


def _one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_credit_band_bounds(spark):
    values = [Decimal("1500.00"), Decimal("1500.01"), Decimal("3500.00"), Decimal("3500.01"), None]
    assert _one_col(spark, values, "decimal(9,2)", credit_band) == ["Low", "Med", "Med", "High", None]


def test_observed_bands_put_null_in_high(spark):
    values = [Decimal("100"), Decimal("2000"), None]
    kinds = _one_col(spark, values, "decimal(9,2)", lambda c: observed_credit_band(c)[0])
    assert kinds == ["Low", "Medium", "High"]


def test_seasons_of_december_and_null(spark):
    days = [dt.date(2020, 12, 1), dt.date(2020, 1, 31), dt.date(2020, 3, 1), dt.date(2020, 9, 30), None]
    assert _one_col(spark, days, "date", sales_season) == [1, 1, 2, 4, None]
    assert _one_col(spark, days, "date", truck_season) == ["4", "1", "2", "4", "4"]


def test_semester_bounds(spark):
    days = [dt.date(2020, 2, 29), dt.date(2021, 7, 15), dt.date(2021, 7, 16), dt.date(2021, 1, 1), None]
    assert _one_col(spark, days, "date", semester) == ["s1", "s1", "s2", "s1", "s2"]


def test_time_of_day_bands_at_minute_precision(spark):
    times = [dt.datetime(2024, 1, 1, 5, 59, 59), dt.datetime(2024, 1, 1, 6, 0), dt.datetime(2024, 1, 1, 12, 0, 59),
             dt.datetime(2024, 1, 1, 12, 1), dt.datetime(2024, 1, 1, 18, 0, 59), dt.datetime(2024, 1, 1, 18, 1),
             dt.datetime(2024, 1, 1, 0, 0), None]
    assert _one_col(spark, times, "timestamp_ntz", lab_time_band) == [3, 1, 1, 2, 2, 3, 3, None]


def test_rating_labels(spark):
    assert _one_col(spark, [0, 1, 2, 3, 4, 5, 6, None], "int", rating_label) == [
        "Unknown", "Poor", "Not Good", "Average", "Good", "Excellent", None, None]


def test_period_keys(spark):
    days = [dt.date(2019, 7, 4), dt.date(1995, 10, 1)]
    assert _one_col(spark, days, "date", year_month_key) == ["201907", "199510"]
    assert _one_col(spark, days, "date", month_year_key) == ["072019", "101995"]
    assert _one_col(spark, days, "date", month_unpadded) == ["7", "10"]


def test_money_rounds_half_away_from_zero_and_keeps_sign(spark):
    values = [Decimal("1234567.5"), Decimal("-1234.5"), Decimal("0.5"), Decimal("2.5"), None]
    assert _one_col(spark, values, "decimal(18,2)", lambda c: format_money(c, 0)) == [
        "$1,234,568", "-$1,235", "$1", "$3", None]
    assert _one_col(spark, [Decimal("0.5")], "decimal(18,2)", lambda c: format_money(c, 2)) == ["$0.50"]
    assert _one_col(spark, [Decimal("4821956934.43")], "decimal(22,2)", lambda c: format_money(c, 3)) == [
        "$4,821,956,934.430"]
    assert _one_col(spark, [Decimal("-2.5")], "decimal(18,2)", lambda c: format_amount(c, 0)) == ["-3"]


def test_decode_matches_null_to_null(spark):
    out = _one_col(spark, ["a", None, "b"], "string", lambda c: decode_value(c, [("a", "A"), (None, "none")], "other"))
    assert out == ["A", "none", "other"]

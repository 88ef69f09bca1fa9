"""Monthly demand for each product, forecast from its order history.

A product's level is the mean or the median of its last years' months, even or
following the seasons of all sales.  Which of these ways serves best is tried
on the last years before the forecast: each way predicts every one of them
from the years before it.  Sales can double from one year to the next, so the
way whose worst year compares best with the plain forecast is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.maintenance import latest_versions
from starloom.session import stable_path
from starloom.sources import read_table
from starloom.sources.sinks import write_table

FIRST_MONTH = "2023-01"
#: Years of history that a level may rest on.
YEARS = (1, 2, 3, 5)
#: Years before the forecast that are held back to choose by.
HELD_BACK = 3
#: The plain forecast repeats the mean month of the last year.
PLAIN = "mean_1_even"


def monthly_demand(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """(product_id, month, quantity): what was ordered of each known product in every month, ``month`` being a number.

    An order counts in its latest version, and a line once however often it was sent.
    """
    dated = latest_versions(orders).select("order_id", (F.year("order_date") * 12 + F.month("order_date") - 1).alias("month"))
    once = (lines.select("order_id", "line_item_id", "product_id", "quantity").distinct()
            .join(products.select("product_id"), "product_id", "left_semi"))
    return once.join(dated, "order_id").groupBy("product_id", "month").agg(F.sum("quantity").alias("quantity"))


def _median(months: Column) -> Column:
    ordered = F.sort_array(months)
    return F.get(ordered, F.floor((F.size(months) - 1) / 2).cast("int")).cast("double")


def _seasons(history: DataFrame, first: int) -> list[float]:
    """The share of each calendar month in all sales of the last three years, 1 for an even month."""
    rows = (history.where(F.col("month").between(first - 36, first - 1))
            .groupBy((F.col("month") % 12).alias("season")).agg(F.sum("quantity").alias("quantity")).collect())
    total = sum(max(r.quantity, 0) for r in rows)
    sold = {r.season: 12 * max(r.quantity, 0) / total for r in rows} if total else {}
    return [sold.get(season, 0.0) if total else 1.0 for season in range(12)]


def forecasts(history: DataFrame, first: int) -> DataFrame:
    """(product_id, month, and one column per way of forecasting) for twelve months from ``first`` on.

    Only months before ``first`` are used; every product ordered then has all twelve rows.
    """
    longest = 12 * max(YEARS)
    # a product has one row per month, so its list is bounded by the calendar
    sold = (history.where(F.col("month") < first).groupBy("product_id").agg(F.map_from_entries(F.collect_list(
        F.when(F.col("month") >= first - longest, F.struct(F.lit(first) - F.col("month"), "quantity")))).alias("sold")))
    months = F.transform(F.sequence(F.lit(1), F.lit(longest)), lambda ago: F.coalesce(F.get(F.array(F.try_element_at("sold", ago)), F.lit(0)), F.lit(0)))
    levels = sold.select("product_id", months.alias("months"))
    for years in YEARS:
        recent = F.slice("months", 1, 12 * years)
        mean = F.aggregate(recent, F.lit(0).cast("bigint"), lambda a, b: a + b) / (12 * years)
        levels = levels.withColumns({f"mean_{years}": F.greatest(mean, F.lit(0.0)), f"median_{years}": F.greatest(_median(recent), F.lit(0.0))})
    seasons = F.array(*map(F.lit, _seasons(history, first)))
    ahead = levels.withColumn("month", F.explode(F.sequence(F.lit(first), F.lit(first + 11))))
    season = F.get(seasons, F.col("month") % 12)
    names = [f"{kind}_{years}" for kind in ("mean", "median") for years in YEARS]
    return ahead.select("product_id", "month", *[F.col(n).alias(f"{n}_even") for n in names],
                        *[(F.col(n) * season).alias(f"{n}_seasonal") for n in names])


def total_errors(predicted: DataFrame, history: DataFrame) -> dict[str, float]:
    """The total absolute difference between each way's forecast and what was ordered."""
    ways = [c for c in predicted.columns if c not in ("product_id", "month")]
    actual = F.coalesce("quantity", F.lit(0))
    return predicted.join(history, ["product_id", "month"], "left").agg(*[
        F.coalesce(F.sum(F.abs(F.col(way) - actual)), F.lit(0.0)).alias(way) for way in ways]).first().asDict()


def best_way(history: DataFrame, first: int) -> str:
    """The way of forecasting whose worst of the last years, relative to the plain forecast, is best."""
    tried = [total_errors(forecasts(history, first - 12 * year), history) for year in range(1, HELD_BACK + 1)]
    worst = {way: max(errors[way] / errors[PLAIN] if errors[PLAIN] else 1 + errors[way] for errors in tried) for way in tried[0]}
    return min(worst, key=lambda way: (worst[way], way != PLAIN, way))


def _prepared(spark: SparkSession, root: str, first_month: str) -> tuple[DataFrame, int]:
    year, month = map(int, first_month.split("-"))
    path = stable_path(spark, "monthly_demand", root)
    write_table(monthly_demand(*[read_table(spark, root, t) for t in ("order_headers", "order_lines", "products")]), path, replace=True)
    return spark.read.parquet(path), year * 12 + month - 1


def product_demand_forecast(spark: SparkSession, root: str, first_month: str = FIRST_MONTH) -> DataFrame:
    """Each product's forecast demand for the twelve months from ``first_month`` on, written."""
    history, first = _prepared(spark, root, first_month)
    month = F.format_string("%04d%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    rows = forecasts(history, first).select("product_id", month.alias("order_time_id"),
                                            F.col(best_way(history, first)).alias("forecast_quantity"))
    path = stable_path(spark, "demand_forecast", f"{root}|{first_month}")
    write_table(rows, path, replace=True)
    return spark.read.parquet(path)


def demand_forecast_error(spark: SparkSession, root: str, first_month: str = FIRST_MONTH) -> DataFrame:
    """The forecast's total error against the orders that came, next to that of the plain forecast."""
    history, first = _prepared(spark, root, first_month)
    way, errors = best_way(history, first), total_errors(forecasts(history, first), history)
    return spark.range(1).select(F.lit(way).alias("way"), F.lit(errors[way]).alias("forecast_error"),
                                 F.lit(errors[PLAIN]).alias("plain_error"))

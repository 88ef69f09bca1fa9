"""Aircraft charter star and its subtotal, ranking and running-total reports.

Flights are deduplicated once (rows sharing a charter id are copies) with an
aggregate on the charter id, which combines copies map-side.  Reports filter
on ``flight_date`` (a pushed-down parquet predicate) rather than on the
derived period text, then aggregate; every window runs on the aggregated
rows, whose number is bounded by models x months.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.formats import format_amount, month_unpadded, year_month_key, year_text
from starloom.operators.olap import subtotals
from starloom.operators.windows import cumulative, moving, rank_rows, top_n, top_percent
from starloom.session import stable_path
from starloom.sources import read_table
from starloom.sources.sinks import table_counts, write_tables

# The slice of the subtotal reports: one licence, one model, three months.
SLICE_LICENSE = "COM"
SLICE_MODEL = "C-90A"
SLICE_FIRST_MONTH = "1995-10-01"
SLICE_END = "1996-01-01"

# Display labels of rolled-up keys.
SUBTOTAL_LABELS = {
    "time_month": ("month_agg", "All Months"),
    "pil_license": ("license_agg", "All Pilot Licenses"),
    "mod_code": ("model_agg", "All Models"),
}
SUBTOTAL_FLAGS = {"time_month": "month_agg", "pil_license": "license_agg", "mod_code": "model_agg"}


def flights_once(flights: DataFrame) -> DataFrame:
    """Each charter once; copies of a charter id are identical rows."""
    return flights.dropDuplicates(["charter_id"])


def with_periods(flights: DataFrame) -> DataFrame:
    """Add 'yyyyMM' time_id, 'yyyy' time_year and unpadded time_month."""
    return flights.withColumns({
        "time_id": year_month_key("flight_date"),
        "time_year": year_text("flight_date"),
        "time_month": month_unpadded("flight_date"),
    })


def _in_year(flights: DataFrame, year: int) -> DataFrame:
    return flights.where((F.col("flight_date") >= F.lit(f"{year}-01-01").cast("date"))
                         & (F.col("flight_date") < F.lit(f"{year + 1}-01-01").cast("date")))


def load_flights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "charter_flights")


# ---------------------------------------------------------------- star build

def charter_star(flights: DataFrame) -> dict[str, DataFrame]:
    """Fact, time, pilot and model tables of the charter star."""
    once = with_periods(flights_once(flights))
    return {
        "charter_fact": once.select("charter_id", "time_id", "mod_code", F.col("pilot_id").alias("emp_num"),
                                    "tot_fuel", "tot_char_hours", "revenue"),
        "time_dim": once.select("time_id", "time_year", "time_month").distinct(),
        "pilot_dim": once.groupBy(F.col("pilot_id").alias("emp_num"))
                         .agg(F.max("pil_license").alias("pil_license")),
        "model_dim": once.select("mod_code", F.col("mod_code").alias("mod_name")).distinct(),
    }


def charter_star_build(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the charter star (replacing earlier tables); one row count per table."""
    target = target or stable_path(spark, "charter_star", root)
    paths = write_tables(charter_star(load_flights(spark, root)), target)
    return table_counts(spark, paths)


# ---------------------------------------------------------------- subtotals over the slice

def fuel_slice_rows(flights: DataFrame) -> DataFrame:
    """Flights of the slice: licence COM, model C-90A, October to December 1995."""
    rows = (flights.where((F.col("pil_license") == SLICE_LICENSE) & (F.col("mod_code") == SLICE_MODEL)
                          & (F.col("flight_date") >= F.lit(SLICE_FIRST_MONTH).cast("date"))
                          & (F.col("flight_date") < F.lit(SLICE_END).cast("date"))))
    return with_periods(flights_once(rows)).select("time_month", "pil_license", "mod_code", "tot_fuel")


def _fuel() -> Column:
    return F.sum("tot_fuel").alias("total_fuel")


def fuel_slice(flights: DataFrame) -> DataFrame:
    """Fuel of the slice (licence COM, model C-90A, October to December 1995) by month."""
    return (fuel_slice_rows(flights).groupBy("time_month", "pil_license", "mod_code").agg(_fuel()))


def fuel_cube_flags(flights: DataFrame) -> DataFrame:
    """Every subtotal level of the fuel slice, with 0/1 flags for rolled-up keys."""
    keys = ["time_month", "pil_license", "mod_code"]
    out = subtotals(fuel_slice_rows(flights), keys, [_fuel()], kind="cube", flags=SUBTOTAL_FLAGS)
    return out.select(*keys, "total_fuel", "month_agg", "license_agg", "model_agg")


def _labelled(flights: DataFrame, kind: str, keys, fixed=()) -> DataFrame:
    out = subtotals(fuel_slice_rows(flights), keys, [_fuel()], kind=kind, fixed=fixed, labels=SUBTOTAL_LABELS)
    return out.select("time_month", "pil_license", "mod_code", "total_fuel",
                      "month_agg", "license_agg", "model_agg")


def fuel_cube_labelled(flights: DataFrame) -> DataFrame:
    """Every subtotal level of the fuel slice, rolled-up keys labelled 'All ...'."""
    return _labelled(flights, "cube", ["time_month", "pil_license", "mod_code"])


def fuel_rollup(flights: DataFrame) -> DataFrame:
    """The fuel slice rolled up from month to licence to model, labelled."""
    return _labelled(flights, "rollup", ["time_month", "pil_license", "mod_code"])


def fuel_partial_cube(flights: DataFrame) -> DataFrame:
    """The fuel slice by model with a cube over month and licence, labelled."""
    return _labelled(flights, "cube", ["time_month", "pil_license"], fixed=["mod_code"])


def fuel_partial_rollup(flights: DataFrame) -> DataFrame:
    """The fuel slice by model with a rollup over month then licence, labelled."""
    return _labelled(flights, "rollup", ["time_month", "pil_license"], fixed=["mod_code"])


# ---------------------------------------------------------------- rankings

def month_rank(flights: DataFrame) -> DataFrame:
    """Months ranked with the month compared as text and as a number."""
    months = with_periods(flights).select("time_year", "time_month").distinct()
    ranked = rank_rows(months, [("time_year", True), ("time_month", True)], "rank_as_text")
    ranked = rank_rows(ranked, [("time_year", True), (F.col("time_month").cast("int"), True)], "rank_as_number")
    return ranked.select("time_year", "time_month", F.col("rank_as_text").cast("int"),
                         F.col("rank_as_number").cast("int"))


def _hours_1996(flights: DataFrame) -> DataFrame:
    return (with_periods(flights_once(_in_year(flights, 1996)))
            .groupBy("mod_code", "time_id").agg(F.sum("tot_char_hours").alias("total_hours")))


def hours_rankings(flights: DataFrame) -> DataFrame:
    """Row number, rank and dense rank of model-months by charter hours, smallest first."""
    sums = _hours_1996(flights)
    out = rank_rows(sums, [("total_hours", True), ("mod_code", True), ("time_id", True)], "row_number",
                    method="row_number")
    out = rank_rows(out, [("total_hours", True)], "hours_rank")
    out = rank_rows(out, [("total_hours", True)], "hours_dense_rank", method="dense_rank")
    return out.select("mod_code", "time_id", "total_hours", *[F.col(c).cast("int") for c in
                                                               ("row_number", "hours_rank", "hours_dense_rank")])


def hours_rank_by_model(flights: DataFrame) -> DataFrame:
    """Months of 1996 ranked by charter hours within each model, smallest first."""
    out = rank_rows(_hours_1996(flights), [("total_hours", True)], "rank_by_model", partition=["mod_code"])
    return out.select("mod_code", "time_id", "total_hours", F.col("rank_by_model").cast("int"))


def _fuel_by_year_model(flights: DataFrame) -> DataFrame:
    return (with_periods(flights_once(flights))
            .groupBy("time_year", "mod_code").agg(F.sum("tot_fuel").alias("total")))


def fuel_rank_two_ways(flights: DataFrame) -> DataFrame:
    """Fuel per year and model, ranked within each year and within each model."""
    sums = _fuel_by_year_model(flights)
    out = rank_rows(sums, [("total", False)], "rank_by_year", partition=["time_year"])
    out = rank_rows(out, [("total", False)], "rank_by_model", partition=["mod_code"])
    return out.select("time_year", "mod_code", "total", F.col("rank_by_year").cast("int"),
                      F.col("rank_by_model").cast("int"))


def top_models_by_fuel(flights: DataFrame, n: int = 2) -> DataFrame:
    """Models with the ``n`` largest fuel totals, ties included."""
    sums = flights_once(flights).groupBy("mod_code").agg(F.sum("tot_fuel").alias("total_fuel"))
    top = top_n(sums, "total_fuel", n, "fuel_rank")
    return top.select("mod_code", F.col("mod_code").alias("mod_name"), "total_fuel",
                      F.col("fuel_rank").cast("int"))


def top_revenue_months(flights: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Months in the top tenth of revenue by ascending percent rank."""
    sums = (with_periods(flights_once(flights)).groupBy("time_id").agg(F.sum("revenue").alias("total")))
    return top_percent(sums, "total", threshold).select("time_id", "total", "percent_rank")


# ---------------------------------------------------------------- running totals

def _revenue_1995(flights: DataFrame) -> DataFrame:
    return (with_periods(flights_once(_in_year(flights, 1995)))
            .groupBy("time_id").agg(F.sum("revenue").alias("revenue")))


def cumulative_revenue(flights: DataFrame) -> DataFrame:
    """Monthly revenue of 1995 with its running total."""
    out = cumulative(_revenue_1995(flights), "revenue", ["time_id"], "_cum")
    return out.select("time_id", "revenue", format_amount("_cum", 0).alias("cumulative_rev"))


def moving_avg_revenue(flights: DataFrame) -> DataFrame:
    """Monthly revenue of 1995 with a three-month moving average."""
    out = moving(_revenue_1995(flights), "revenue", ["time_id"], "_mov", rows=3, agg="avg")
    return out.select("time_id", "revenue", format_amount("_mov", 0).alias("moving_3_month"))


def cumulative_fuel_two_ways(flights: DataFrame) -> DataFrame:
    """Fuel per year and model with running totals within each year and each model."""
    sums = _fuel_by_year_model(flights).withColumnRenamed("total", "total_fuel")
    out = cumulative(sums, "total_fuel", ["mod_code"], "_by_year", partition=["time_year"])
    out = cumulative(out, "total_fuel", ["time_year"], "_by_model", partition=["mod_code"])
    return out.select("time_year", "mod_code", "total_fuel",
                      format_amount("_by_year", 0).alias("cum_fuel_year"),
                      format_amount("_by_model", 0).alias("cum_fuel_model"))


# ---------------------------------------------------------------- runnable jobs

def _job(fn):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(load_flights(spark, root))
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


charter_fuel_slice = _job(fuel_slice)
charter_fuel_cube_flags = _job(fuel_cube_flags)
charter_fuel_cube_labelled = _job(fuel_cube_labelled)
charter_fuel_rollup = _job(fuel_rollup)
charter_fuel_partial_cube = _job(fuel_partial_cube)
charter_fuel_partial_rollup = _job(fuel_partial_rollup)
charter_month_rank = _job(month_rank)
charter_hours_rankings = _job(hours_rankings)
charter_hours_rank_by_model = _job(hours_rank_by_model)
charter_fuel_rank_two_ways = _job(fuel_rank_two_ways)
charter_top_models_by_fuel = _job(top_models_by_fuel)
charter_top_revenue_months = _job(top_revenue_months)
charter_cumulative_revenue = _job(cumulative_revenue)
charter_moving_avg_revenue = _job(moving_avg_revenue)
charter_cumulative_fuel_two_ways = _job(cumulative_fuel_two_ways)

"""Reference SQL (DuckDB dialect) for the charter star and its reports.

Each constant states what one job returns over ``charter_flights``; tests
compare it with the Spark job.
"""

FLIGHTS_CTE = """
flights AS (
  SELECT *, strftime(flight_date, '%Y%m') AS time_id, strftime(flight_date, '%Y') AS time_year,
         CAST(month(flight_date) AS VARCHAR) AS time_month
  FROM (SELECT DISTINCT * FROM charter_flights)
)"""

SLICE_CTE = f"""{FLIGHTS_CTE},
slice AS (
  SELECT time_month, pil_license, mod_code, tot_fuel FROM flights
  WHERE pil_license = 'COM' AND mod_code = 'C-90A' AND time_id BETWEEN '199510' AND '199512'
)"""


def _whole(expr: str) -> str:
    """Amount rounded half away from zero to whole units, with thousands separators."""
    return (f"CASE WHEN round({expr}, 0) < 0 THEN '-' || format('{{:,.0f}}', abs(round({expr}, 0))) "
            f"ELSE format('{{:,.0f}}', round({expr}, 0)) END")


_LABELS = """
       CASE WHEN grouping(time_month) = 1 THEN 'All Months' ELSE time_month END AS month_agg,
       CASE WHEN grouping(pil_license) = 1 THEN 'All Pilot Licenses' ELSE pil_license END AS license_agg,
       CASE WHEN grouping(mod_code) = 1 THEN 'All Models' ELSE mod_code END AS model_agg"""

CHARTER_FUEL_SLICE_SQL = f"""
WITH {SLICE_CTE}
SELECT time_month, pil_license, mod_code, CAST(sum(tot_fuel) AS DECIMAL(19,1)) AS total_fuel
FROM slice GROUP BY ALL"""

CHARTER_FUEL_CUBE_FLAGS_SQL = f"""
WITH {SLICE_CTE}
SELECT time_month, pil_license, mod_code, CAST(sum(tot_fuel) AS DECIMAL(19,1)) AS total_fuel,
       CAST(grouping(time_month) AS INTEGER) AS month_agg, CAST(grouping(pil_license) AS INTEGER) AS license_agg,
       CAST(grouping(mod_code) AS INTEGER) AS model_agg
FROM slice GROUP BY CUBE (time_month, pil_license, mod_code)"""

CHARTER_FUEL_CUBE_LABELLED_SQL = f"""
WITH {SLICE_CTE}
SELECT time_month, pil_license, mod_code, CAST(sum(tot_fuel) AS DECIMAL(19,1)) AS total_fuel, {_LABELS}
FROM slice GROUP BY CUBE (time_month, pil_license, mod_code)"""

CHARTER_FUEL_ROLLUP_SQL = f"""
WITH {SLICE_CTE}
SELECT time_month, pil_license, mod_code, CAST(sum(tot_fuel) AS DECIMAL(19,1)) AS total_fuel, {_LABELS}
FROM slice GROUP BY ROLLUP (time_month, pil_license, mod_code)"""

CHARTER_FUEL_PARTIAL_CUBE_SQL = f"""
WITH {SLICE_CTE}
SELECT time_month, pil_license, mod_code, CAST(sum(tot_fuel) AS DECIMAL(19,1)) AS total_fuel, {_LABELS}
FROM slice GROUP BY mod_code, CUBE (time_month, pil_license)"""

CHARTER_FUEL_PARTIAL_ROLLUP_SQL = f"""
WITH {SLICE_CTE}
SELECT time_month, pil_license, mod_code, CAST(sum(tot_fuel) AS DECIMAL(19,1)) AS total_fuel, {_LABELS}
FROM slice GROUP BY mod_code, ROLLUP (time_month, pil_license)"""

CHARTER_MONTH_RANK_SQL = f"""
WITH {FLIGHTS_CTE}, months AS (SELECT DISTINCT time_year, time_month FROM flights)
SELECT time_year, time_month,
       CAST(rank() OVER (ORDER BY time_year, time_month COLLATE "binary") AS INTEGER) AS rank_as_text,
       CAST(rank() OVER (ORDER BY time_year, CAST(time_month AS INTEGER)) AS INTEGER) AS rank_as_number
FROM months"""

_HOURS_1996 = f"""{FLIGHTS_CTE},
hours AS (SELECT mod_code, time_id, CAST(sum(tot_char_hours) AS DECIMAL(17,1)) AS total_hours
          FROM flights WHERE time_id BETWEEN '199601' AND '199612' GROUP BY ALL)"""

CHARTER_HOURS_RANKINGS_SQL = f"""
WITH {_HOURS_1996}
SELECT mod_code, time_id, total_hours,
       CAST(row_number() OVER (ORDER BY total_hours, mod_code, time_id) AS INTEGER) AS row_number,
       CAST(rank() OVER (ORDER BY total_hours) AS INTEGER) AS hours_rank,
       CAST(dense_rank() OVER (ORDER BY total_hours) AS INTEGER) AS hours_dense_rank
FROM hours"""

CHARTER_HOURS_RANK_BY_MODEL_SQL = f"""
WITH {_HOURS_1996}
SELECT mod_code, time_id, total_hours,
       CAST(rank() OVER (PARTITION BY mod_code ORDER BY total_hours) AS INTEGER) AS rank_by_model
FROM hours"""

_FUEL_YEAR_MODEL = f"""{FLIGHTS_CTE},
fuel AS (SELECT time_year, mod_code, CAST(sum(tot_fuel) AS DECIMAL(19,1)) AS total
         FROM flights GROUP BY ALL)"""

CHARTER_FUEL_RANK_TWO_WAYS_SQL = f"""
WITH {_FUEL_YEAR_MODEL}
SELECT time_year, mod_code, total,
       CAST(rank() OVER (PARTITION BY time_year ORDER BY total DESC NULLS LAST) AS INTEGER) AS rank_by_year,
       CAST(rank() OVER (PARTITION BY mod_code ORDER BY total DESC NULLS LAST) AS INTEGER) AS rank_by_model
FROM fuel"""

CHARTER_TOP_MODELS_BY_FUEL_SQL = f"""
WITH {FLIGHTS_CTE},
fuel AS (SELECT mod_code, CAST(sum(tot_fuel) AS DECIMAL(19,1)) AS total_fuel FROM flights GROUP BY ALL),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY total_fuel DESC NULLS LAST) AS INTEGER) AS fuel_rank FROM fuel)
SELECT mod_code, mod_code AS mod_name, total_fuel, fuel_rank FROM ranked WHERE fuel_rank <= 2"""

CHARTER_TOP_REVENUE_MONTHS_SQL = f"""
WITH {FLIGHTS_CTE},
rev AS (SELECT time_id, CAST(sum(revenue) AS DECIMAL(22,2)) AS total FROM flights GROUP BY ALL),
ranked AS (SELECT *, percent_rank() OVER (ORDER BY total) AS percent_rank FROM rev)
SELECT * FROM ranked WHERE percent_rank >= 0.9"""

_REVENUE_1995 = f"""{FLIGHTS_CTE},
rev AS (SELECT time_id, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue
        FROM flights WHERE time_id BETWEEN '199501' AND '199512' GROUP BY ALL)"""

CHARTER_CUMULATIVE_REVENUE_SQL = f"""
WITH {_REVENUE_1995},
cum AS (SELECT *, sum(revenue) OVER (ORDER BY time_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
        FROM rev)
SELECT time_id, revenue, {_whole('c')} AS cumulative_rev FROM cum"""

CHARTER_MOVING_AVG_REVENUE_SQL = f"""
WITH {_REVENUE_1995},
mov AS (SELECT *, sum(revenue) OVER w / count(revenue) OVER w AS m
        FROM rev WINDOW w AS (ORDER BY time_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT time_id, revenue, {_whole('m')} AS moving_3_month FROM mov"""

CHARTER_CUMULATIVE_FUEL_TWO_WAYS_SQL = f"""
WITH {_FUEL_YEAR_MODEL},
cum AS (SELECT time_year, mod_code, total AS total_fuel,
               sum(total) OVER (PARTITION BY time_year ORDER BY mod_code
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cy,
               sum(total) OVER (PARTITION BY mod_code ORDER BY time_year
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cm
        FROM fuel)
SELECT time_year, mod_code, total_fuel, {_whole('cy')} AS cum_fuel_year, {_whole('cm')} AS cum_fuel_model
FROM cum"""

CHARTER_STAR_BUILD_SQL = f"""
WITH {FLIGHTS_CTE}
SELECT 'charter_fact' AS table_name, count(*) AS row_count FROM flights
UNION ALL SELECT 'time_dim', count(*) FROM (SELECT DISTINCT time_id, time_year, time_month FROM flights)
UNION ALL SELECT 'pilot_dim', count(DISTINCT pilot_id) FROM flights
UNION ALL SELECT 'model_dim', count(DISTINCT mod_code) FROM flights"""

# Reference SQL of each charter job, by job name.
CHARTER_REFERENCE_SQL = {
    "charter_star_build": CHARTER_STAR_BUILD_SQL,
    "charter_fuel_slice": CHARTER_FUEL_SLICE_SQL,
    "charter_fuel_cube_flags": CHARTER_FUEL_CUBE_FLAGS_SQL,
    "charter_fuel_cube_labelled": CHARTER_FUEL_CUBE_LABELLED_SQL,
    "charter_fuel_rollup": CHARTER_FUEL_ROLLUP_SQL,
    "charter_fuel_partial_cube": CHARTER_FUEL_PARTIAL_CUBE_SQL,
    "charter_fuel_partial_rollup": CHARTER_FUEL_PARTIAL_ROLLUP_SQL,
    "charter_month_rank": CHARTER_MONTH_RANK_SQL,
    "charter_hours_rankings": CHARTER_HOURS_RANKINGS_SQL,
    "charter_hours_rank_by_model": CHARTER_HOURS_RANK_BY_MODEL_SQL,
    "charter_fuel_rank_two_ways": CHARTER_FUEL_RANK_TWO_WAYS_SQL,
    "charter_top_models_by_fuel": CHARTER_TOP_MODELS_BY_FUEL_SQL,
    "charter_top_revenue_months": CHARTER_TOP_REVENUE_MONTHS_SQL,
    "charter_cumulative_revenue": CHARTER_CUMULATIVE_REVENUE_SQL,
    "charter_moving_avg_revenue": CHARTER_MOVING_AVG_REVENUE_SQL,
    "charter_cumulative_fuel_two_ways": CHARTER_CUMULATIVE_FUEL_TWO_WAYS_SQL,
}

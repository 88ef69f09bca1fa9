"""Reference SQL (DuckDB dialect) for the sales, customer and staff jobs.

Each constant states in plain SQL what one job returns, over the source
tables registered as views under their own names.  Tests run the constant in
DuckDB and the job in Spark and compare the results; the SQL is a second,
independent statement of the rules, not the way the jobs run.
"""

CLEAN_ORDERS_CTE = """
clean_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT order_id AS orig_id, * EXCLUDE (order_id),
           CASE WHEN rn = 1 THEN order_id ELSE (SELECT max(order_id) FROM order_headers) + 1 END AS order_id,
           rn
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY customer_id, entered_at) AS rn
          FROM order_headers)
  )
  WHERE NOT coalesce(order_mode = 'direct' AND sales_rep_id IS NULL, false)
)"""

CLEAN_CUSTOMERS_CTE = """
clean_customers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn
    FROM (SELECT DISTINCT * FROM customer_accounts)
  ) WHERE rn = 1
)"""

CLEAN_STAFF_CTE = """
clean_staff AS (
  SELECT employee_id, employee_name,
         CASE WHEN manager_id = 210 OR employee_id = 100 THEN employee_id ELSE manager_id END AS manager_id,
         CASE WHEN employee_id = 178 THEN 80 ELSE department_id END AS department_id,
         job_id, hire_date,
         CASE WHEN employee_id = 106 THEN abs(salary) ELSE salary END AS salary
  FROM staff
)"""

SALES_DETAIL_CTE = """
sales_detail AS (
  SELECT o.order_id, o.order_mode, l.product_id, o.order_date,
         strftime(o.order_date, '%Y%m') AS order_time_id,
         n.n_regionkey AS region_id,
         CASE WHEN month(o.order_date) IN (12, 1, 2) THEN 1 WHEN month(o.order_date) IN (3, 4, 5) THEN 2
              WHEN month(o.order_date) IN (6, 7, 8) THEN 3 WHEN month(o.order_date) IN (9, 10, 11) THEN 4 END
           AS season_id,
         o.promotion_id, o.total_price
  FROM order_lines l
  JOIN clean_orders o ON l.order_id = o.order_id
  JOIN clean_customers c ON o.customer_id = c.customer_id
  JOIN nation n ON c.country_id = n.n_nationkey
  JOIN promotions p ON o.promotion_id = p.promotion_id
  WHERE o.order_date BETWEEN p.start_date AND p.end_date
)"""

SALES_FACT_CTE = """
sales_fact AS (
  SELECT order_mode, product_id, order_time_id, CAST(region_id AS INTEGER) AS region_id,
         CAST(season_id AS INTEGER) AS season_id, CAST(sum(total_price) AS DECIMAL(22,2)) AS total_sales
  FROM sales_detail
  GROUP BY ALL
)"""

EMPLOYEE_FACT_CTE = """
employee_fact AS (
  SELECT strftime(s.hire_date, '%Y%m') AS job_time_id, s.job_id, s.department_id, d.location_id,
         CAST(sum(s.salary) AS DECIMAL(20,2)) AS total_salary, count(*) AS number_of_employees
  FROM clean_staff s
  JOIN jobs j ON s.job_id = j.job_id
  JOIN departments d ON s.department_id = d.department_id
  JOIN locations loc ON d.location_id = loc.location_id
  GROUP BY ALL
)"""

CUSTOMER_FACT_CTE = """
customer_fact AS (
  SELECT c.country_id,
         CASE WHEN c.credit_limit <= 1500 THEN 'Low' WHEN c.credit_limit <= 3500 THEN 'Med'
              WHEN c.credit_limit > 3500 THEN 'High' END AS credit_type,
         count(*) AS no_of_customers
  FROM clean_customers c JOIN nation n ON c.country_id = n.n_nationkey
  GROUP BY ALL
)"""

PRODUCT_DIM_CTE = """
product_dim AS (
  SELECT p.product_id, p.product_description, p.product_name,
         1.0 / count(*) AS weight_factor,
         string_agg(CAST(i.warehouse_id AS VARCHAR), '_' ORDER BY i.warehouse_id) AS warehouse_list_agg
  FROM products p JOIN inventories i ON p.product_id = i.product_id
  GROUP BY p.product_id, p.product_description, p.product_name
)"""


def _money(expr: str, scale: int) -> str:
    """'$' and a rounded amount with thousands separators; '-$' when negative."""
    return (f"CASE WHEN round({expr}, {scale}) IS NULL THEN NULL "
            f"WHEN round({expr}, {scale}) < 0 THEN '-$' || format('{{:,.{scale}f}}', abs(round({expr}, {scale}))) "
            f"ELSE '$' || format('{{:,.{scale}f}}', round({expr}, {scale})) END")


CLEAN_ORDER_HEADERS_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT order_id, customer_id, order_mode, order_date, order_status, promotion_id, sales_rep_id,
       total_price, entered_at
FROM clean_orders"""

CLEAN_CUSTOMER_ACCOUNTS_SQL = f"WITH {CLEAN_CUSTOMERS_CTE} SELECT * FROM clean_customers"

CLEAN_STAFF_SQL = f"WITH {CLEAN_STAFF_CTE} SELECT * FROM clean_staff"

SALES_ORDER_FACT_SQL = f"""
WITH {CLEAN_ORDERS_CTE}, {CLEAN_CUSTOMERS_CTE}, {SALES_DETAIL_CTE}, {SALES_FACT_CTE}
SELECT * FROM sales_fact"""

CUSTOMER_CREDIT_FACT_SQL = f"WITH {CLEAN_CUSTOMERS_CTE}, {CUSTOMER_FACT_CTE} SELECT * FROM customer_fact"

EMPLOYEE_SALARY_FACT_SQL = f"WITH {CLEAN_STAFF_CTE}, {EMPLOYEE_FACT_CTE} SELECT * FROM employee_fact"

ORDER_TIME_DIM_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT DISTINCT strftime(order_date, '%Y%m') AS order_time_id, strftime(order_date, '%Y') AS year,
       strftime(order_date, '%m') AS month
FROM clean_orders WHERE order_date IS NOT NULL"""

JOB_TIME_DIM_SQL = f"""
WITH {CLEAN_STAFF_CTE}
SELECT DISTINCT strftime(hire_date, '%Y%m') AS job_time_id, strftime(hire_date, '%Y') AS year,
       strftime(hire_date, '%m') AS month
FROM clean_staff WHERE hire_date IS NOT NULL"""

ORDER_TYPE_DIM_SQL = f"WITH {CLEAN_ORDERS_CTE} SELECT DISTINCT order_mode FROM clean_orders"

PRODUCT_WEIGHTED_DIM_SQL = f"WITH {PRODUCT_DIM_CTE} SELECT * FROM product_dim"

OBSERVED_CREDIT_BANDS_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE}
SELECT DISTINCT
  CASE WHEN credit_limit <= 1500 THEN 'Low' WHEN credit_limit > 1500 AND credit_limit <= 3500 THEN 'Medium'
       ELSE 'High' END AS credit_type,
  CASE WHEN credit_limit <= 1500 THEN 'Credit <= 1500'
       WHEN credit_limit > 1500 AND credit_limit <= 3500 THEN '1500 < Credit <= 3500'
       ELSE 'Credit > 3500' END AS credit_desc
FROM clean_customers"""

GEOGRAPHY_FLAT_DIM_SQL = """
SELECT l.location_id, l.city, l.country_id, n.n_name AS country_name, n.n_regionkey AS region_id,
       r.r_name AS region_name
FROM locations l JOIN nation n ON l.country_id = n.n_nationkey JOIN region r ON n.n_regionkey = r.r_regionkey"""

PRODUCT_PRICE_HISTORY_DIM_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT DISTINCT l.product_id, p.start_date, p.end_date, p.pro_desc AS remarks, l.unit_price, p.discount,
       CAST(l.unit_price * CASE p.discount WHEN 'Full Price' THEN 1.0 WHEN '10% off' THEN 0.9
                                 WHEN '20% off' THEN 0.8 WHEN '30% off' THEN 0.7 END AS DECIMAL(18,4)) AS price
FROM order_lines l JOIN clean_orders o ON l.order_id = o.order_id
JOIN promotions p ON o.promotion_id = p.promotion_id"""

WEIGHTED_WAREHOUSE_SALES_SQL = f"""
WITH {CLEAN_ORDERS_CTE}, {CLEAN_CUSTOMERS_CTE}, {SALES_DETAIL_CTE}, {SALES_FACT_CTE}, {PRODUCT_DIM_CTE}
SELECT i.warehouse_id, f.order_time_id, sum(CAST(f.total_sales AS DOUBLE) * d.weight_factor) AS allocated_sales
FROM sales_fact f JOIN product_dim d ON f.product_id = d.product_id
JOIN inventories i ON f.product_id = i.product_id
GROUP BY ALL"""

REPORT_ONLINE_ORDERS_CUBE_SQL = f"""
WITH {CLEAN_ORDERS_CTE}, {CLEAN_CUSTOMERS_CTE}, {SALES_DETAIL_CTE}, {SALES_FACT_CTE},
seasons AS (SELECT * FROM (VALUES (1, 'Summer'), (2, 'Winter'), (3, 'Spring'), (4, 'Autumn')) s(season_id, season_desc)),
rows_ AS (SELECT substr(order_time_id, 1, 4) AS yr, s.season_desc
          FROM sales_fact f JOIN seasons s ON f.season_id = s.season_id WHERE f.order_mode = 'online')
SELECT CASE WHEN grouping(yr) = 1 THEN 'All Years' ELSE yr END AS years,
       CASE WHEN grouping(season_desc) = 1 THEN 'All Seasons' ELSE season_desc END AS season,
       count(*) AS online_orders
FROM rows_ GROUP BY CUBE (yr, season_desc)"""

REPORT_AVERAGE_SALES_ROLLUP_SQL = f"""
WITH {CLEAN_ORDERS_CTE}, {CLEAN_CUSTOMERS_CTE}, {SALES_DETAIL_CTE}, {SALES_FACT_CTE},
rows_ AS (SELECT substr(order_time_id, 1, 4) AS yr, r.r_name AS region_name, total_sales
          FROM sales_fact f JOIN region r ON f.region_id = r.r_regionkey),
agg AS (SELECT CASE WHEN grouping(yr) = 1 THEN 'All Years' ELSE yr END AS year,
               CASE WHEN grouping(region_name) = 1 THEN 'All Regions' ELSE region_name END AS region,
               sum(total_sales) / count(total_sales) AS avg_sales
        FROM rows_ GROUP BY ROLLUP (yr, region_name))
SELECT year, region, {_money('avg_sales', 0)} AS average_sales FROM agg"""

REPORT_SEASON_REGION_RANK_SQL = f"""
WITH {CLEAN_ORDERS_CTE}, {CLEAN_CUSTOMERS_CTE}, {SALES_DETAIL_CTE}, {SALES_FACT_CTE},
agg AS (SELECT f.season_id AS seasons, r.r_name AS regions, sum(total_sales) AS s
        FROM sales_fact f JOIN region r ON f.region_id = r.r_regionkey GROUP BY ALL)
SELECT seasons, regions, {_money('s', 3)} AS total_sales,
       CAST(rank() OVER (ORDER BY s DESC NULLS LAST) AS INTEGER) AS sales_rank
FROM agg"""

SEASON_REGION_SALES_END_TO_END_SQL = REPORT_SEASON_REGION_RANK_SQL

REPORT_HIGH_CREDIT_REGIONS_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE}, {CUSTOMER_FACT_CTE},
agg AS (SELECT r.r_name AS region_name, sum(no_of_customers) AS number_of_customers
        FROM customer_fact f JOIN nation n ON f.country_id = n.n_nationkey
        JOIN region r ON n.n_regionkey = r.r_regionkey
        WHERE credit_type = 'High' GROUP BY ALL)
SELECT region_name, CAST(number_of_customers AS BIGINT) AS number_of_customers,
       percent_rank() OVER (ORDER BY number_of_customers DESC) AS percent_rank
FROM agg"""

_TITLE_TOTALS = """
titles AS (SELECT f.department_id, j.job_title, sum(f.{measure}) AS s
           FROM employee_fact f JOIN departments d ON f.department_id = d.department_id
           JOIN jobs j ON f.job_id = j.job_id GROUP BY ALL)"""

REPORT_JOB_HEADCOUNT_RANK_SQL = f"""
WITH {CLEAN_STAFF_CTE}, {EMPLOYEE_FACT_CTE}, {_TITLE_TOTALS.format(measure='number_of_employees')}
SELECT department_id, job_title, CAST(s AS BIGINT) AS total_employees,
       CAST(rank() OVER (PARTITION BY department_id ORDER BY s DESC NULLS LAST) AS INTEGER) AS job_rank
FROM titles"""

REPORT_JOB_SALARY_RANK_SQL = f"""
WITH {CLEAN_STAFF_CTE}, {EMPLOYEE_FACT_CTE}, {_TITLE_TOTALS.format(measure='total_salary')}
SELECT department_id, job_title, {_money('s', 2)} AS total_salary_expense,
       CAST(rank() OVER (PARTITION BY department_id ORDER BY s DESC NULLS LAST) AS INTEGER) AS job_rank
FROM titles"""

REPORT_CUMULATIVE_CITY_SALARY_SQL = f"""
WITH {CLEAN_STAFF_CTE}, {EMPLOYEE_FACT_CTE},
cities AS (SELECT loc.city, n.n_name AS country, sum(f.total_salary) AS s
           FROM employee_fact f JOIN locations loc ON f.location_id = loc.location_id
           JOIN nation n ON loc.country_id = n.n_nationkey GROUP BY ALL),
cum AS (SELECT city, country, s,
               sum(s) OVER (PARTITION BY country ORDER BY city COLLATE "binary"
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
        FROM cities)
SELECT city, country, {_money('s', 0)} AS total_salary, {_money('c', 0)} AS cum_salary FROM cum"""

REPORT_MOVING_PRODUCT_SALES_SQL = f"""
WITH {CLEAN_ORDERS_CTE}, {CLEAN_CUSTOMERS_CTE}, {SALES_DETAIL_CTE}, {SALES_FACT_CTE}, {PRODUCT_DIM_CTE},
sums AS (SELECT d.product_name, w.warehouse_name, f.order_time_id, sum(f.total_sales) AS s
         FROM sales_fact f JOIN product_dim d ON f.product_id = d.product_id
         JOIN inventories i ON f.product_id = i.product_id
         JOIN warehouses w ON i.warehouse_id = w.warehouse_id GROUP BY ALL),
mov AS (SELECT *, sum(s) OVER (PARTITION BY product_name ORDER BY warehouse_name COLLATE "binary",
                                order_time_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS m
        FROM sums)
SELECT product_name, warehouse_name, order_time_id, {_money('s', 0)} AS total_sales,
       {_money('m', 0)} AS moving_3_month_sales
FROM mov"""

RECONCILE_SALES_FACT_SQL = f"""
WITH {CLEAN_ORDERS_CTE}, {CLEAN_CUSTOMERS_CTE}, {SALES_DETAIL_CTE}, {SALES_FACT_CTE},
d AS (SELECT order_time_id, count(*) AS detail_rows, coalesce(sum(total_price), 0) AS detail_total
      FROM sales_detail GROUP BY ALL),
f AS (SELECT order_time_id, coalesce(sum(total_sales), 0) AS fact_total FROM sales_fact GROUP BY ALL)
SELECT coalesce(d.order_time_id, f.order_time_id) AS order_time_id,
       CAST(coalesce(detail_rows, 0) AS BIGINT) AS detail_rows,
       CAST(coalesce(detail_total, 0) AS DECIMAL(22,2)) AS detail_total,
       CAST(coalesce(fact_total, 0) AS DECIMAL(22,2)) AS fact_total,
       CAST(coalesce(fact_total, 0) - coalesce(detail_total, 0) AS DECIMAL(23,2)) AS difference
FROM d FULL JOIN f ON d.order_time_id = f.order_time_id"""

REKEY_DUPLICATE_ORDERS_UNIQUE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY customer_id, entered_at) AS rn
  FROM order_headers),
moved AS (
  SELECT *, row_number() OVER (ORDER BY order_id, customer_id, entered_at) AS seq
  FROM ranked WHERE rn > 1)
SELECT order_id, customer_id, order_mode, order_date, order_status, promotion_id, sales_rep_id,
       total_price, entered_at FROM ranked WHERE rn = 1
UNION ALL
SELECT (SELECT max(order_id) FROM order_headers) + seq, customer_id, order_mode, order_date, order_status,
       promotion_id, sales_rep_id, total_price, entered_at FROM moved"""

STAFF_MANAGEMENT_CHAIN_SQL = f"""
WITH RECURSIVE {CLEAN_STAFF_CTE},
walk(employee_id, cur, steps, path_ok) AS (
  SELECT employee_id, employee_id, 0, true FROM clean_staff
  UNION ALL
  SELECT w.employee_id, s.manager_id, w.steps + 1, true
  FROM walk w JOIN clean_staff s ON s.employee_id = w.cur
  WHERE s.manager_id IS NOT NULL AND s.manager_id <> s.employee_id
    AND w.steps < (SELECT count(*) FROM clean_staff)
),
ends AS (
  SELECT w.employee_id, w.cur, w.steps
  FROM walk w JOIN clean_staff s ON s.employee_id = w.cur
  WHERE s.manager_id IS NULL OR s.manager_id = s.employee_id
)
SELECT s.employee_id, CAST(e.steps AS INTEGER) AS level, e.cur AS top_manager_id
FROM clean_staff s LEFT JOIN ends e ON s.employee_id = e.employee_id"""

CUSTOMER_ACCOUNTS_UPSERT_SQL = CLEAN_CUSTOMER_ACCOUNTS_SQL

INCREMENTAL_SALES_FACT_MERGE_SQL = SALES_ORDER_FACT_SQL

STREAM_SALES_FACT_REFRESH_SQL = SALES_ORDER_FACT_SQL

STREAM_DAILY_ORDER_TOTALS_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY entered_at DESC) AS rn
    FROM (SELECT DISTINCT * FROM order_headers)) WHERE rn = 1)
SELECT order_date, count(*) AS orders, CAST(sum(total_price) AS DECIMAL(22,2)) AS total_sales,
       count(*) FILTER (WHERE entered_at >= CAST(order_date AS TIMESTAMP) + INTERVAL 2 DAY) AS late_orders
FROM latest GROUP BY order_date"""

APPROX_CREDIT_LIMIT_QUARTILES_COUNTS_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE}
SELECT r.r_name AS region_name, count(*) AS customers
FROM clean_customers c JOIN nation n ON c.country_id = n.n_nationkey JOIN region r ON n.n_regionkey = r.r_regionkey
WHERE c.credit_limit IS NOT NULL GROUP BY ALL"""

APPROX_ONLINE_ORDERS_EXACT_SQL = f"""
WITH {CLEAN_ORDERS_CTE}, {CLEAN_CUSTOMERS_CTE}, {SALES_DETAIL_CTE}
SELECT strftime(order_date, '%Y') AS year, CAST(season_id AS INTEGER) AS season_id,
       count(DISTINCT order_id) AS exact_orders
FROM sales_detail WHERE order_mode = 'online' GROUP BY ALL"""

REPORT_CUSTOMER_CREDIT_CUBE_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE}, {CUSTOMER_FACT_CTE},
rows_ AS (SELECT r.r_name AS region_name, n.n_name AS country_name, f.credit_type, f.no_of_customers
          FROM customer_fact f JOIN nation n ON f.country_id = n.n_nationkey
          JOIN region r ON n.n_regionkey = r.r_regionkey)
SELECT CASE WHEN grouping(region_name) = 1 THEN 'All Regions' ELSE region_name END AS region,
       CASE WHEN grouping(country_name) = 1 THEN 'All Countries' ELSE country_name END AS country,
       CASE WHEN grouping(credit_type) = 1 THEN 'All Credit Types' ELSE credit_type END AS credit_band,
       CAST(sum(no_of_customers) AS BIGINT) AS customers
FROM rows_ GROUP BY CUBE (region_name, country_name, credit_type)"""

ORDER_CLEANING_COUNTS_SQL = """
SELECT count(*) - count(DISTINCT order_id) AS rows_rekeyed,
       count(*) FILTER (WHERE order_mode = 'direct' AND sales_rep_id IS NULL) AS rows_dropped
FROM order_headers"""

def _counted(tables: dict[str, str]) -> str:
    return "\nUNION ALL ".join(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({body})"
                              for name, body in tables.items())


_SHARED_TABLES = {
    "promotion_dim": "SELECT * FROM promotions",
    "order_type_dim": "SELECT DISTINCT order_mode FROM clean_orders",
    "order_time_dim": "SELECT DISTINCT strftime(order_date, '%Y%m') FROM clean_orders WHERE order_date IS NOT NULL",
    "product_dim": "SELECT * FROM product_dim",
    "credit_type_dim": "SELECT * FROM (VALUES (1), (2), (3)) v(x)",
    "job_type_dim": "SELECT DISTINCT job_id, job_title FROM jobs",
    "department_dim": "SELECT * FROM departments",
    "job_time_dim": "SELECT DISTINCT strftime(hire_date, '%Y%m') FROM clean_staff WHERE hire_date IS NOT NULL",
    "inventory_bridge": "SELECT * FROM inventories",
    "season_dim": "SELECT * FROM (VALUES (1), (2), (3), (4)) v(x)",
    "customer_fact": "SELECT * FROM customer_fact",
    "employee_fact": "SELECT * FROM employee_fact",
    "sales_fact": "SELECT * FROM sales_fact",
}

_WAREHOUSE_CTES = (f"{CLEAN_ORDERS_CTE}, {CLEAN_CUSTOMERS_CTE}, {CLEAN_STAFF_CTE}, {SALES_DETAIL_CTE}, "
                   f"{SALES_FACT_CTE}, {CUSTOMER_FACT_CTE}, {EMPLOYEE_FACT_CTE}, {PRODUCT_DIM_CTE}")

SALES_WAREHOUSE_V1_BUILD_SQL = f"""
WITH {_WAREHOUSE_CTES}
""" + _counted({**_SHARED_TABLES,
                "country_dim": "SELECT * FROM nation",
                "region_dim": "SELECT * FROM region",
                "location_dim": "SELECT DISTINCT location_id, city, country_id FROM locations",
                "warehouse_dim": "SELECT * FROM warehouses"})

SALES_WAREHOUSE_V2_BUILD_SQL = f"""
WITH {_WAREHOUSE_CTES}
""" + _counted({**_SHARED_TABLES,
                "location_dim": GEOGRAPHY_FLAT_DIM_SQL,
                "product_history_dim": PRODUCT_PRICE_HISTORY_DIM_SQL.replace(f"WITH {CLEAN_ORDERS_CTE}", ""),
                "warehouse_dim": "SELECT * FROM warehouses"})

# Reference SQL of each job that has one, by job name.
REPORT_SALES_BY_PROMOTION_SQL = f"""
WITH {CLEAN_ORDERS_CTE}, {CLEAN_CUSTOMERS_CTE}, {SALES_DETAIL_CTE}
SELECT p.discount, substr(d.order_time_id, 1, 4) AS year, CAST(sum(d.total_price) AS DECIMAL(22,2)) AS total_sales
FROM sales_detail d JOIN promotions p ON d.promotion_id = p.promotion_id
GROUP BY ALL"""

REPORT_WAREHOUSE_STOCK_VALUE_SQL = """
WITH stock AS (
  SELECT w.warehouse_id, w.warehouse_name, r.r_name AS region_name, sum(i.quantity_on_hand * p.list_price) AS v
  FROM inventories i JOIN products p ON i.product_id = p.product_id JOIN warehouses w ON i.warehouse_id = w.warehouse_id
  JOIN locations l ON w.location_id = l.location_id JOIN nation n ON l.country_id = n.n_nationkey
  JOIN region r ON n.n_regionkey = r.r_regionkey
  GROUP BY ALL
)
SELECT warehouse_id, warehouse_name, region_name, CAST(v AS DECIMAL(31,2)) AS stock_value,
       CAST((SELECT sum(v) FROM stock t WHERE t.region_name = s.region_name) AS DECIMAL(38,2)) AS region_stock_value
FROM stock s"""

CUSTOMER_HISTORY_DIM_SQL = """
WITH records AS (SELECT DISTINCT customer_id, country_id, credit_limit, updated_at FROM customer_accounts),
starts AS (
  SELECT * FROM records r
  WHERE NOT EXISTS (
    SELECT 1 FROM records b
    WHERE b.customer_id = r.customer_id AND b.country_id IS NOT DISTINCT FROM r.country_id
      AND b.credit_limit IS NOT DISTINCT FROM r.credit_limit
      AND b.updated_at = (SELECT max(updated_at) FROM records x
                          WHERE x.customer_id = r.customer_id AND x.updated_at < r.updated_at))
)
SELECT customer_id, updated_at AS valid_from, next_at AS valid_to, next_at IS NULL AS is_current, country_id, credit_limit,
       CASE WHEN credit_limit <= 1500 THEN 'Low' WHEN credit_limit <= 3500 THEN 'Med'
            WHEN credit_limit > 3500 THEN 'High' END AS credit_type
FROM (SELECT *, min(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at
                                      ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_at FROM starts)"""

SALES_REFERENCE_SQL = {
    "clean_order_headers": CLEAN_ORDER_HEADERS_SQL,
    "clean_customer_accounts": CLEAN_CUSTOMER_ACCOUNTS_SQL,
    "clean_staff": CLEAN_STAFF_SQL,
    "sales_order_fact": SALES_ORDER_FACT_SQL,
    "report_sales_by_promotion": REPORT_SALES_BY_PROMOTION_SQL,
    "report_warehouse_stock_value": REPORT_WAREHOUSE_STOCK_VALUE_SQL,
    "customer_history_dim": CUSTOMER_HISTORY_DIM_SQL,
    "customer_credit_fact": CUSTOMER_CREDIT_FACT_SQL,
    "employee_salary_fact": EMPLOYEE_SALARY_FACT_SQL,
    "order_time_dim": ORDER_TIME_DIM_SQL,
    "job_time_dim": JOB_TIME_DIM_SQL,
    "order_type_dim": ORDER_TYPE_DIM_SQL,
    "product_weighted_dim": PRODUCT_WEIGHTED_DIM_SQL,
    "observed_credit_bands": OBSERVED_CREDIT_BANDS_SQL,
    "geography_flat_dim": GEOGRAPHY_FLAT_DIM_SQL,
    "product_price_history_dim": PRODUCT_PRICE_HISTORY_DIM_SQL,
    "weighted_warehouse_sales": WEIGHTED_WAREHOUSE_SALES_SQL,
    "report_online_orders_cube": REPORT_ONLINE_ORDERS_CUBE_SQL,
    "report_average_sales_rollup": REPORT_AVERAGE_SALES_ROLLUP_SQL,
    "report_season_region_rank": REPORT_SEASON_REGION_RANK_SQL,
    "season_region_sales_end_to_end": SEASON_REGION_SALES_END_TO_END_SQL,
    "report_high_credit_regions": REPORT_HIGH_CREDIT_REGIONS_SQL,
    "report_job_headcount_rank": REPORT_JOB_HEADCOUNT_RANK_SQL,
    "report_job_salary_rank": REPORT_JOB_SALARY_RANK_SQL,
    "report_cumulative_city_salary": REPORT_CUMULATIVE_CITY_SALARY_SQL,
    "report_moving_product_sales": REPORT_MOVING_PRODUCT_SALES_SQL,
    "reconcile_sales_fact": RECONCILE_SALES_FACT_SQL,
    "rekey_duplicate_orders_unique": REKEY_DUPLICATE_ORDERS_UNIQUE_SQL,
    "report_customer_credit_cube": REPORT_CUSTOMER_CREDIT_CUBE_SQL,
    "order_cleaning_counts": ORDER_CLEANING_COUNTS_SQL,
    "sales_warehouse_v1_build": SALES_WAREHOUSE_V1_BUILD_SQL,
    "sales_warehouse_v2_build": SALES_WAREHOUSE_V2_BUILD_SQL,
    "staff_management_chain": STAFF_MANAGEMENT_CHAIN_SQL,
    "customer_accounts_upsert": CUSTOMER_ACCOUNTS_UPSERT_SQL,
    "incremental_sales_fact_merge": INCREMENTAL_SALES_FACT_MERGE_SQL,
}

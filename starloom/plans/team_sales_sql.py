"""Reference SQL (DuckDB dialect) for the sales of management teams."""

from starloom.plans.sales_sql import CLEAN_STAFF_CTE

SALES_BY_MANAGEMENT_TEAM_SQL = f"""
WITH RECURSIVE {CLEAN_STAFF_CTE},
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY entered_at DESC) AS rn
                          FROM order_headers) WHERE rn = 1),
own AS (SELECT s.employee_id, coalesce(sum(o.total_price), 0) AS sales
        FROM clean_staff s LEFT JOIN latest o ON o.sales_rep_id = s.employee_id GROUP BY s.employee_id),
walk(member, cur, met) AS (
  SELECT employee_id, employee_id, [employee_id] FROM clean_staff
  UNION ALL
  SELECT w.member, m.employee_id, list_append(w.met, m.employee_id)
  FROM walk w JOIN clean_staff s ON s.employee_id = w.cur JOIN clean_staff m ON m.employee_id = s.manager_id
  WHERE NOT list_contains(w.met, m.employee_id)
)
SELECT w.cur AS employee_id, CAST(any_value(mine.sales) AS DECIMAL(22,2)) AS own_sales, count(*) AS team_size,
       CAST(sum(own.sales) AS DECIMAL(32,2)) AS team_sales
FROM walk w JOIN own ON own.employee_id = w.member JOIN own mine ON mine.employee_id = w.cur
GROUP BY w.cur"""

TEAM_SALES_REFERENCE_SQL = {"sales_by_management_team": SALES_BY_MANAGEMENT_TEAM_SQL}

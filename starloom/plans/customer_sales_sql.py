"""Reference SQL (DuckDB dialect) for the revenue fact and the retention cohorts."""

from starloom.plans.sales_sql import CLEAN_CUSTOMERS_CTE

LATEST_ORDERS_CTE = """
latest_orders AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY entered_at DESC) AS rn FROM order_headers)
  WHERE rn = 1 AND NOT coalesce(order_mode = 'direct' AND sales_rep_id IS NULL, false)
)"""

NET_REVENUE_FACT_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE}, {LATEST_ORDERS_CTE},
lines AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, line_item_id ORDER BY product_id NULLS FIRST,
                                 quantity NULLS FIRST, unit_price NULLS FIRST) AS rn FROM order_lines)
  WHERE rn = 1
)
SELECT o.promotion_id, l.product_id, strftime(o.order_date, '%Y%m') AS order_time_id,
       CAST(n.n_regionkey AS INTEGER) AS region_id, CAST(sum(l.quantity) AS BIGINT) AS quantity,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(31,2)) AS gross_revenue,
       CAST(sum(l.quantity * l.unit_price * CASE p.discount WHEN 'Full Price' THEN 1.0 WHEN '10% off' THEN 0.9
                WHEN '20% off' THEN 0.8 WHEN '30% off' THEN 0.7 END) AS DECIMAL(38,4)) AS net_revenue
FROM lines l
JOIN latest_orders o ON l.order_id = o.order_id
JOIN clean_customers c ON o.customer_id = c.customer_id
JOIN nation n ON c.country_id = n.n_nationkey
JOIN promotions p ON o.promotion_id = p.promotion_id
WHERE o.order_date BETWEEN p.start_date AND p.end_date
GROUP BY ALL"""

CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH {LATEST_ORDERS_CTE},
active AS (SELECT DISTINCT customer_id, year(order_date) * 4 + quarter(order_date) - 1 AS q
           FROM latest_orders WHERE order_date IS NOT NULL),
firsts AS (SELECT customer_id, min(q) AS f FROM active WHERE customer_id IS NOT NULL GROUP BY customer_id),
sizes AS (SELECT f, count(*) AS n FROM firsts GROUP BY f),
grid AS (SELECT f, n, unnest(range(f, (SELECT max(q) FROM active) + 1)) AS q FROM sizes)
SELECT (g.f // 4) || 'Q' || (g.f % 4 + 1) AS cohort, CAST(g.q - g.f AS INTEGER) AS quarters_since, g.n AS cohort_size,
       count(a.customer_id) AS active_customers, count(a.customer_id) / g.n AS retention
FROM grid g
LEFT JOIN (SELECT s.f, a.q, a.customer_id FROM active a JOIN firsts s ON a.customer_id = s.customer_id) a
  ON a.f = g.f AND a.q = g.q
GROUP BY g.f, g.q, g.n"""

CUSTOMER_SALES_REFERENCE_SQL = {
    "net_revenue_fact": NET_REVENUE_FACT_SQL,
    "customer_retention_cohorts": CUSTOMER_RETENTION_COHORTS_SQL,
}

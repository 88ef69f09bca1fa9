"""DuckDB statements of the results in :mod:`starloom.plans.customer_value`."""

_ORDERS = """
latest AS (
    SELECT DISTINCT * FROM order_headers
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY entered_at DESC) = 1
), orders AS (
    SELECT * FROM latest WHERE NOT coalesce(order_mode = 'direct' AND sales_rep_id IS NULL, false)
)"""

CUSTOMER_SALES_CONCENTRATION_SQL = f"""
WITH {_ORDERS}, totals AS (
    SELECT customer_id, coalesce(sum(total_price), 0) AS total_sales FROM orders GROUP BY customer_id
)
SELECT customer_id, total_sales, rank() OVER (ORDER BY total_sales DESC) AS sales_rank,
       percent_rank() OVER (ORDER BY total_sales DESC) AS percent_rank,
       sum(total_sales) OVER running AS cumulative_sales,
       (sum(total_sales) OVER running)::DOUBLE / nullif((SELECT sum(total_sales) FROM totals), 0)::DOUBLE AS cumulative_share
FROM totals WINDOW running AS (ORDER BY total_sales DESC, customer_id ROWS UNBOUNDED PRECEDING)
"""

SALES_BY_CREDIT_AT_ORDER_SQL = f"""
WITH {_ORDERS}, records AS (
    SELECT DISTINCT customer_id, updated_at, country_id, credit_limit FROM customer_accounts
), placed AS (
    SELECT o.order_id, o.order_date, o.total_price, r.customer_id AS known, r.country_id, r.credit_limit
    FROM orders o LEFT JOIN records r ON r.customer_id = o.customer_id
    QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY
        coalesce(r.updated_at::DATE <= o.order_date, false) DESC,
        CASE WHEN r.updated_at::DATE <= o.order_date THEN -epoch_us(r.updated_at) ELSE epoch_us(r.updated_at) END) = 1
)
SELECT strftime(order_date, '%Y%m') AS order_time_id, coalesce(r_name, 'Unknown') AS region_name,
       CASE WHEN credit_limit IS NULL THEN 'Unknown' WHEN credit_limit <= 1500 THEN 'Low'
            WHEN credit_limit <= 3500 THEN 'Med' ELSE 'High' END AS credit_type,
       count(*) AS orders, sum(total_price) AS total_sales
FROM placed LEFT JOIN nation ON n_nationkey = country_id LEFT JOIN region ON r_regionkey = n_regionkey
GROUP BY ALL
"""

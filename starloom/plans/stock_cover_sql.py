"""The result of the stock cover job as a DuckDB statement."""

STOCK_COVER_BY_WAREHOUSE_SQL = """
WITH latest AS (
    SELECT order_id, arg_max(order_date, entered_at) AS order_date FROM order_headers GROUP BY order_id),
lines AS (SELECT DISTINCT order_id, line_item_id, product_id, quantity FROM order_lines),
ordered AS (
    SELECT product_id, sum(quantity) AS quantity FROM lines JOIN latest USING (order_id)
    WHERE order_date >= DATE '2022-01-01' AND order_date < DATE '2023-01-01' GROUP BY product_id),
shares AS (
    SELECT i.product_id, i.warehouse_id, i.quantity_on_hand, coalesce(o.quantity, 0)::BIGINT AS quantity,
           count(*) OVER (PARTITION BY i.product_id) AS n
    FROM inventories i LEFT JOIN ordered o USING (product_id))
SELECT product_id, warehouse_id, quantity_on_hand, quantity / (12.0 * n)::DOUBLE AS monthly_demand,
       CASE WHEN quantity > 0 THEN quantity_on_hand * 12.0 * n / quantity::DOUBLE END AS months_of_cover,
       greatest(0, ceil(quantity / (4 * n)::DOUBLE) - quantity_on_hand)::BIGINT AS shortage
FROM shares WHERE product_id IN (SELECT product_id FROM products)
"""

"""DuckDB statement of the result in :mod:`starloom.plans.baskets`."""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
    SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IN (SELECT product_id FROM products)
), counts AS (
    SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id
), pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders_together
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, other_product_id) AS position FROM pairs
)
SELECT r.product_id, position, other_product_id, orders_together, orders_together / c.orders AS share,
       orders_together / c.orders / (o.orders / (SELECT count(DISTINCT order_id) FROM baskets)) AS lift
FROM ranked r JOIN counts c ON c.product_id = r.product_id JOIN counts o ON o.product_id = r.other_product_id
WHERE position <= 10
"""

"""Reference SQL (DuckDB dialect) for the validation jobs and the quarantine."""

CHECK_REQUIRED_COLUMNS_SQL = """
SELECT 'order_headers' AS table_name, 'order_mode' AS column_name, count(*) FILTER (WHERE order_mode IS NULL) AS null_rows, count(*) AS total_rows FROM order_headers
UNION ALL SELECT 'order_headers', 'promotion_id', count(*) FILTER (WHERE promotion_id IS NULL), count(*) FROM order_headers
UNION ALL SELECT 'order_headers', 'total_price', count(*) FILTER (WHERE total_price IS NULL), count(*) FROM order_headers
UNION ALL SELECT 'order_lines', 'unit_price', count(*) FILTER (WHERE unit_price IS NULL), count(*) FROM order_lines
UNION ALL SELECT 'customer_accounts', 'country_id', count(*) FILTER (WHERE country_id IS NULL), count(*) FROM customer_accounts
UNION ALL SELECT 'customer_accounts', 'credit_limit', count(*) FILTER (WHERE credit_limit IS NULL), count(*) FROM customer_accounts
UNION ALL SELECT 'staff', 'department_id', count(*) FILTER (WHERE department_id IS NULL), count(*) FROM staff
UNION ALL SELECT 'staff', 'salary', count(*) FILTER (WHERE salary IS NULL), count(*) FROM staff
UNION ALL SELECT 'charter_flights', 'pil_license', count(*) FILTER (WHERE pil_license IS NULL), count(*) FROM charter_flights
UNION ALL SELECT 'charter_flights', 'tot_fuel', count(*) FILTER (WHERE tot_fuel IS NULL), count(*) FROM charter_flights"""


def _dup(table: str, key: list[str]) -> str:
    parts = " || '|' || ".join(f"coalesce(CAST({k} AS VARCHAR), 'NULL')" for k in key)
    nulls = " OR ".join(f"{k} IS NULL" for k in key)
    return (f"SELECT '{table}' AS table_name, {parts} AS key_value, count(*) AS occurrences, "
            f"count(DISTINCT {table}) AS distinct_rows FROM {table} "
            f"GROUP BY {', '.join(key)} HAVING count(*) > 1 OR bool_or({nulls})")


CHECK_DUPLICATE_KEYS_SQL = "\nUNION ALL ".join([
    _dup("order_headers", ["order_id"]),
    _dup("customer_accounts", ["customer_id"]),
    _dup("order_lines", ["order_id", "line_item_id"]),
    _dup("charter_flights", ["charter_id"]),
    _dup("staff", ["employee_id"]),
    _dup("inventories", ["product_id", "warehouse_id"]),
])


def _orphans(child: str, ccol: str, parent: str, pcol: str) -> str:
    return (f"SELECT '{child}.{ccol}' AS child, '{parent}.{pcol}' AS parent, "
            f"count(*) AS orphan_rows, count(DISTINCT c.{ccol}) AS orphan_values "
            f"FROM {child} c WHERE c.{ccol} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{ccol})")


CHECK_ORPHAN_REFERENCES_SQL = "\nUNION ALL ".join([
    _orphans("order_headers", "customer_id", "customer_accounts", "customer_id"),
    _orphans("order_headers", "promotion_id", "promotions", "promotion_id"),
    _orphans("order_headers", "sales_rep_id", "staff", "employee_id"),
    _orphans("order_lines", "order_id", "order_headers", "order_id"),
    _orphans("order_lines", "product_id", "products", "product_id"),
    _orphans("inventories", "product_id", "products", "product_id"),
    _orphans("staff", "department_id", "departments", "department_id"),
    _orphans("staff", "job_id", "jobs", "job_id"),
    _orphans("staff", "manager_id", "staff", "employee_id"),
    _orphans("departments", "location_id", "locations", "location_id"),
    _orphans("customer_accounts", "country_id", "nation", "n_nationkey"),
])

CHECK_COLUMN_BOUNDS_SQL = """
SELECT 'order_headers' AS table_name, 'order_mode' AS column_name, count(*) FILTER (WHERE length(order_mode) > 8) AS violations FROM order_headers
UNION ALL SELECT 'customer_accounts', 'cust_name', count(*) FILTER (WHERE length(cust_name) > 40) FROM customer_accounts
UNION ALL SELECT 'staff', 'job_id', count(*) FILTER (WHERE length(job_id) > 10) FROM staff
UNION ALL SELECT 'order_lines', 'quantity', count(*) FILTER (WHERE quantity < 1 OR quantity > 9999) FROM order_lines
UNION ALL SELECT 'order_lines', 'unit_price', count(*) FILTER (WHERE unit_price < 0) FROM order_lines
UNION ALL SELECT 'staff', 'salary', count(*) FILTER (WHERE salary < 0 OR salary > 999999.99) FROM staff
UNION ALL SELECT 'customer_accounts', 'credit_limit', count(*) FILTER (WHERE credit_limit < 0 OR credit_limit > 99999.99) FROM customer_accounts"""

QUARANTINE_INVALID_ORDERS_SQL = """
WITH flagged AS (
  SELECT o.order_id, o.entered_at, list_filter([
      CASE WHEN o.order_mode IS NULL OR o.order_mode NOT IN ('online', 'direct') THEN 'bad_mode' END,
      CASE WHEN o.order_mode = 'direct' AND o.sales_rep_id IS NULL THEN 'direct_without_rep' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM customer_accounts c WHERE c.customer_id = o.customer_id)
           THEN 'unknown_customer' END,
      CASE WHEN o.promotion_id IS NULL
             OR NOT EXISTS (SELECT 1 FROM promotions p WHERE p.promotion_id = o.promotion_id)
           THEN 'unknown_promotion' END,
      CASE WHEN o.sales_rep_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM staff s WHERE s.employee_id = o.sales_rep_id) THEN 'unknown_rep' END,
      CASE WHEN o.total_price IS NULL THEN 'missing_price' END], lambda x: x IS NOT NULL) AS reasons
  FROM order_headers o)
SELECT * FROM flagged WHERE len(reasons) > 0"""

# Reference SQL of each validation job, by job name.
CHECKS_REFERENCE_SQL = {
    "check_required_columns": CHECK_REQUIRED_COLUMNS_SQL,
    "check_duplicate_keys": CHECK_DUPLICATE_KEYS_SQL,
    "check_orphan_references": CHECK_ORPHAN_REFERENCES_SQL,
    "check_column_bounds": CHECK_COLUMN_BOUNDS_SQL,
    "quarantine_invalid_orders": QUARANTINE_INVALID_ORDERS_SQL,
}

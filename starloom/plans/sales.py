"""Sales, customer and staff warehouse: cleaning, dimensions and facts.

Each function takes source DataFrames (read with their declared schemas) and
returns a lazy DataFrame; the callers decide what to write.  Join order is
chosen for scale: small code tables (nations, regions, promotions) are joined
first so that they filter the large tables before the big shuffle joins, and
Spark's size-based planning (with adaptive execution measuring the real shuffle
sizes) decides which side is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.bands import credit_band, observed_credit_band, sales_season
from starloom.functions.formats import decode_value, year_month_key
from starloom.operators.dedupe import first_per_key, rekey_duplicates
from starloom.operators.dims import time_dim, weighted_group_dim
from starloom.operators.joins import allocate_through_bridge, join_validity, look_up, spread
from starloom.operators.mutation import delete_where, update_sequence

ORDER_WINNER = [("customer_id", True), ("entered_at", True)]

# Discount factor of each promotion label; other labels have no price.
DISCOUNT_FACTORS = (
    ("Full Price", "1.0"),
    ("10% off", "0.9"),
    ("20% off", "0.8"),
    ("30% off", "0.7"),
)

# Staff repairs: managers coded 210 ("reports to the board") and employee 100
# become self-managed; employee 106's salary sign and employee 178's lost
# department are fixed.
BOARD_MANAGER_CODE = 210
TOP_EMPLOYEE = 100
SALARY_SIGN_FIX = 106
LOST_DEPARTMENT_FIX = (178, 80)


# ---------------------------------------------------------------- cleaning

def clean_customer_accounts(customers: DataFrame) -> DataFrame:
    """One row per customer: the record with the latest ``updated_at``."""
    return first_per_key(customers, ["customer_id"], [("updated_at", False)])


def customer_countries(customers: DataFrame) -> DataFrame:
    """The country of each customer's latest record, for facts that need nothing else of it."""
    return (customers.select("customer_id", "country_id", "updated_at")
            .groupBy("customer_id").agg(F.max_by("country_id", "updated_at").alias("country_id")))


def customer_history(customers: DataFrame) -> DataFrame:
    """Each customer's versions of country and credit limit, with the time each one held.

    A record that changes neither continues the version before it.
    """
    by_time = Window.partitionBy("customer_id").orderBy("updated_at")
    state = F.struct("country_id", "credit_limit")
    records = customers.select("customer_id", "country_id", "credit_limit", "updated_at").distinct()
    versions = (records.withColumns({"_before": F.lag(state).over(by_time), "_nth": F.row_number().over(by_time)})
                .where((F.col("_nth") == 1) | ~state.eqNullSafe(F.col("_before"))))
    until = F.lead("updated_at").over(by_time)
    return versions.select("customer_id", F.col("updated_at").alias("valid_from"), until.alias("valid_to"),
                           until.isNull().alias("is_current"), "country_id", "credit_limit",
                           credit_band("credit_limit").alias("credit_type"))


def clean_order_headers(orders: DataFrame, max_order_id=None, rows: int | None = None) -> DataFrame:
    """Re-key repeated order ids and drop direct orders without a sales rep.

    Within an order id the row with the smallest customer, then the earliest
    entry, keeps the id; all other rows share ``max(order_id) + 1``.  Rows
    whose mode is exactly 'direct' and that lack a rep are removed; a NULL
    mode is kept.  The largest id and the number of rows are found here unless given.
    """
    rekeyed = rekey_duplicates(orders, "order_id", ORDER_WINNER, unique=False, max_key=max_order_id, rows=rows)
    return drop_direct_without_rep(rekeyed)


def drop_direct_without_rep(orders: DataFrame) -> DataFrame:
    return delete_where(orders, (F.col("order_mode") == "direct") & F.col("sales_rep_id").isNull())


def rekey_orders_unique(orders: DataFrame) -> DataFrame:
    """Give every repeated order row its own new id: max + 1, max + 2, ..."""
    return rekey_duplicates(orders, "order_id", ORDER_WINNER, unique=True)


def order_cleaning_counts(orders: DataFrame) -> DataFrame:
    """Rows re-keyed and dropped by :func:`clean_order_headers`, in one row."""
    return orders.agg(
        (F.count(F.lit(1)) - F.countDistinct("order_id")).alias("rows_rekeyed"),
        F.count_if((F.col("order_mode") == "direct") & F.col("sales_rep_id").isNull()).alias("rows_dropped"))


def clean_staff(staff: DataFrame) -> DataFrame:
    """Apply the known staff repairs."""
    emp = F.col("employee_id")
    dept_emp, dept = LOST_DEPARTMENT_FIX
    return update_sequence(staff, [
        ((F.col("manager_id") == BOARD_MANAGER_CODE) | (emp == TOP_EMPLOYEE), {"manager_id": emp}),
        (emp == SALARY_SIGN_FIX, {"salary": F.abs("salary")}),
        (emp == dept_emp, {"department_id": F.lit(dept).cast("bigint")}),
    ])


def clean_warehouses(warehouses: DataFrame) -> DataFrame:
    """Warehouses without the long, unused markup column."""
    return warehouses.drop("warehouse_spec")


# ---------------------------------------------------------------- dimensions

def countries(nation: DataFrame) -> DataFrame:
    """Country dimension from the nation code table (25 rows: broadcast)."""
    return F.broadcast(nation.select(F.col("n_nationkey").alias("country_id"),
                                     F.col("n_name").alias("country_name"),
                                     F.col("n_regionkey").alias("region_id")))


def regions(region: DataFrame) -> DataFrame:
    """Region dimension from the region code table (5 rows: broadcast)."""
    return F.broadcast(region.select(F.col("r_regionkey").alias("region_id"),
                                     F.col("r_name").alias("region_name")))


def order_time_dim(orders_clean: DataFrame) -> DataFrame:
    return time_dim(orders_clean, "order_date", "order_time_id")


def job_time_dim(staff_clean: DataFrame) -> DataFrame:
    return time_dim(staff_clean, "hire_date", "job_time_id")


def order_type_dim(orders_clean: DataFrame) -> DataFrame:
    """Distinct order modes exactly as stored; NULL is one member."""
    return orders_clean.select("order_mode").distinct()


def product_weighted_dim(products: DataFrame, inventories: DataFrame) -> DataFrame:
    """Products that are stocked, with 1 / stock rows and their warehouse list."""
    return weighted_group_dim(products, inventories, "product_id", "warehouse_id",
                              ["product_description", "product_name"],
                              "weight_factor", "warehouse_list_agg").select(
        "product_id", "product_description", "product_name", "weight_factor", "warehouse_list_agg")


def observed_credit_bands(customers_clean: DataFrame) -> DataFrame:
    """Only the credit bands that some customer falls into."""
    kind, desc = observed_credit_band("credit_limit")
    return customers_clean.select(kind.alias("credit_type"), desc.alias("credit_desc")).distinct()


def geography_flat_dim(locations: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Each location with its city, country and region in one row."""
    return (locations.select("location_id", "city", "country_id")
            .join(countries(nation), "country_id")
            .join(regions(region), "region_id")
            .select("location_id", "city", "country_id", "country_name", "region_id", "region_name"))


def location_dim(locations: DataFrame) -> DataFrame:
    return locations.select("location_id", "city", "country_id").distinct()


def job_type_dim(jobs: DataFrame) -> DataFrame:
    return jobs.select("job_id", "job_title").distinct()


def discounted_price(price: str, discount: str):
    """The price under a promotion's label; NULL for a label without a known discount."""
    factor = decode_value(discount, [(label, F.lit(value).cast("decimal(2,1)")) for label, value in DISCOUNT_FACTORS])
    return (F.col(price) * factor).cast("decimal(18,4)")


def product_price_history_dim(lines: DataFrame, orders_clean: DataFrame, promotions: DataFrame) -> DataFrame:
    """Distinct unit prices of each product under each promotion, discounted.

    Lines meet their orders with three columns, dealt out by their number, and
    the result is reduced to distinct (product, promotion, unit price) before
    promotions are attached.
    """
    priced = (spread(lines.select("order_id", "product_id", "unit_price"), lines.count(), "order_id")
              .join(orders_clean.select("order_id", "promotion_id"), "order_id")
              .select("product_id", "promotion_id", "unit_price").distinct()
              .join(promotions.select("promotion_id", "start_date", "end_date",
                                      F.col("pro_desc").alias("remarks"), "discount"), "promotion_id"))
    return (priced.select("product_id", "start_date", "end_date", "remarks", "unit_price", "discount")
            .distinct()
            .withColumn("price", discounted_price("unit_price", "discount")))


# ---------------------------------------------------------------- facts

def credit_customers(customers_clean: DataFrame, nation: DataFrame) -> DataFrame:
    """Customers with a known country and their credit band."""
    return (customers_clean.select("customer_id", "country_id", "credit_limit")
            .join(countries(nation).select("country_id"), "country_id")
            .withColumn("credit_type", credit_band("credit_limit")))


def customer_credit_fact(customers_clean: DataFrame, nation: DataFrame) -> DataFrame:
    """Number of customers by country and credit band (NULL band is a group)."""
    return (credit_customers(customers_clean, nation)
            .groupBy("country_id", "credit_type")
            .agg(F.count("customer_id").alias("no_of_customers")))


def employee_salary_fact(staff_clean: DataFrame, jobs: DataFrame, departments: DataFrame,
                         locations: DataFrame) -> DataFrame:
    """Salary cost and headcount by hire month, job, department and location."""
    depts = (departments.select("department_id", "location_id")
             .join(locations.select("location_id"), "location_id"))
    return (staff_clean.select("employee_id", "job_id", "department_id", "hire_date", "salary")
            .join(jobs.select("job_id"), "job_id")
            .join(depts, "department_id")
            .groupBy(year_month_key("hire_date").alias("job_time_id"), "job_id", "department_id",
                     "location_id")
            .agg(F.sum("salary").alias("total_salary"),
                 F.count("employee_id").alias("number_of_employees")))


def sales_detail_rows(orders_clean: DataFrame, lines: DataFrame, customers_clean: DataFrame,
                      nation: DataFrame, promotions: DataFrame, line_count: int | None = None) -> DataFrame:
    """Order lines joined to their order, customer, country and promotion.

    Only lines whose order date lies inside the promotion's dates (both ends
    included) are kept.  Orders are filtered by the (small) promotions table
    and matched to customers before the shuffle join with the much larger
    order lines, so that join moves as few rows as possible.  The lines are
    dealt out by their number, which bounds the memory of each task; they are
    counted here unless ``line_count`` is given.
    """
    promos = promotions.select("promotion_id", "start_date", "end_date")
    rows = lines.count() if line_count is None else line_count
    valid = join_validity(orders_clean.select("order_id", "customer_id", "order_mode", "order_date",
                                              "promotion_id", "total_price"),
                          promos, "promotion_id", "order_date", "start_date", "end_date")
    orders = (look_up(valid, customers_clean.select("customer_id", "country_id"), rows, "customer_id")
              .join(countries(nation).select("country_id", "region_id"), "country_id"))
    return (spread(lines.select("order_id", "product_id"), rows, "order_id")
            .join(orders, "order_id")
            .select("order_id", "order_mode", "product_id", "order_date",
                    year_month_key("order_date").alias("order_time_id"),
                    "region_id", sales_season("order_date").alias("season_id"),
                    "promotion_id", "total_price"))


SALES_FACT_KEYS = ["order_mode", "product_id", "order_time_id", "region_id", "season_id"]


def sales_fact_from_details(details: DataFrame) -> DataFrame:
    """Sum the order total over the joined lines (an order counts once per line)."""
    return details.groupBy(*SALES_FACT_KEYS).agg(F.sum("total_price").alias("total_sales"))


def sales_order_fact(orders_clean: DataFrame, lines: DataFrame, customers_clean: DataFrame,
                     nation: DataFrame, promotions: DataFrame, line_count: int | None = None) -> DataFrame:
    """Sales fact by order mode, product, month, region and season.

    Most order lines have a fact row nearly to themselves, so the sum is dealt
    out by the number of lines, as their join is; one count serves both.
    """
    rows = lines.count() if line_count is None else line_count
    details = sales_detail_rows(orders_clean, lines, customers_clean, nation, promotions, rows)
    return sales_fact_from_details(spread(details.select(*SALES_FACT_KEYS, "total_price"), rows, *SALES_FACT_KEYS))


def product_month_sales(fact: DataFrame) -> DataFrame:
    """Sales summed to product and month, before crossing a bridge.

    ``fact`` is the sales fact or the detail rows it sums; both have
    product_id, order_time_id and total_sales.
    """
    return fact.groupBy("product_id", "order_time_id").agg(F.sum("total_sales").alias("total_sales"))


def weighted_warehouse_sales(fact: DataFrame, product_dim: DataFrame, inventories: DataFrame) -> DataFrame:
    """Allocate sales to warehouses by each product's weight factor.

    The fact is first summed to product x month (the bridge only needs
    those keys), so the bridge join multiplies far fewer rows.
    """
    bridge = (inventories.select("product_id", "warehouse_id")
              .join(product_dim.select("product_id", "weight_factor"), "product_id"))
    allocated = allocate_through_bridge(product_month_sales(fact), bridge, "product_id", "total_sales",
                                        weight="weight_factor", out="_allocated")
    return (allocated.groupBy("warehouse_id", "order_time_id")
            .agg(F.sum("_allocated").alias("allocated_sales")))

"""Sales of every employee and of the whole team below them.

Sums travel up the management chains by pointer doubling: after k rounds each
employee holds the sums of everyone less than 2^k levels below, and points at
the manager 2^k levels above.  The number of distributed joins grows with the
logarithm of the longest chain.

People who manage each other in a circle all belong to each other's teams.
They are found first and treated as tops, and then share their sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.maintenance import latest_versions
from starloom.plans.sales import clean_staff
from starloom.session import ensure_checkpoint_dir
from starloom.sources import read_tables


def management_circles(links: DataFrame) -> DataFrame:
    """(employee_id, circle): who manages whom in a circle, named by its smallest id.

    ``links`` (employee_id, up) leads from employees to their managers.
    """
    people = links.count()
    live = links.withColumn("low", F.col("employee_id")).checkpoint()
    reach = 1
    while reach < people and not live.isEmpty():
        # chains that end have no further link, so only those into circles stay
        above = live.select(F.col("employee_id").alias("up"), F.col("up").alias("_up"), F.col("low").alias("_low"))
        live = (live.join(above, "up").select("employee_id", F.col("_up").alias("up"), F.least("low", "_low").alias("low"))
                .checkpoint())
        reach *= 2
    members = live.select(F.col("up").alias("employee_id")).distinct()
    return live.join(members, "employee_id", "left_semi").select("employee_id", F.col("low").alias("circle"))


def team_sales(staff: DataFrame, own_sales: DataFrame) -> DataFrame:
    """One row per employee: own_sales, team_size and team_sales, the employee included.

    ``own_sales`` is (employee_id, own_sales).  A chain ends at a manager who
    is missing, unknown or the employee.
    """
    ensure_checkpoint_dir(staff.sparkSession)
    known = staff.select(F.col("employee_id").alias("up"))
    links = (staff.where("manager_id <> employee_id").select("employee_id", F.col("manager_id").alias("up"))
             .join(known, "up", "left_semi").checkpoint())
    circles = management_circles(links).checkpoint()
    own = (staff.select("employee_id").join(own_sales, "employee_id", "left")
           .select("employee_id", F.coalesce("own_sales", F.lit(0)).cast("decimal(22,2)").alias("own_sales")))
    teams = (own.join(links.join(circles, "employee_id", "left_anti"), "employee_id", "left")
             .select("employee_id", "own_sales", "up", F.lit(1).cast("bigint").alias("size"),
                     F.col("own_sales").cast("decimal(32,2)").alias("sales")).checkpoint())
    while not teams.where("up IS NOT NULL").isEmpty():
        below = (teams.where("up IS NOT NULL").groupBy(F.col("up").alias("employee_id"))
                 .agg(F.sum("size").alias("_size"), F.sum("sales").alias("_sales")))
        above = teams.where("up IS NOT NULL").select(F.col("employee_id").alias("up"), F.col("up").alias("_up"))
        moved = teams.where("up IS NOT NULL").join(above, "up").select("employee_id", F.col("_up").alias("up"))
        teams = (teams.drop("up").join(below, "employee_id", "left").join(moved, "employee_id", "left")
                 .select("employee_id", "own_sales", "up", (F.col("size") + F.coalesce("_size", F.lit(0))).alias("size"),
                         (F.col("sales") + F.coalesce("_sales", F.lit(0))).cast("decimal(32,2)").alias("sales"))
                 .checkpoint())
    in_circle = teams.join(circles, "employee_id")
    shared = in_circle.groupBy("circle").agg(F.sum("size").alias("_size"), F.sum("sales").alias("_sales"))
    return (teams.join(circles.join(shared, "circle"), "employee_id", "left")
            .select("employee_id", "own_sales", F.coalesce("_size", "size").alias("team_size"),
                    F.coalesce("_sales", "sales").cast("decimal(32,2)").alias("team_sales")))


def sales_by_management_team(spark: SparkSession, root: str) -> DataFrame:
    """Own and team sales of every employee of the repaired staff, each order in its latest version."""
    r = read_tables(spark, root, ["staff", "order_headers"])
    orders = latest_versions(r["order_headers"].select("order_id", "sales_rep_id", "total_price", "entered_at"))
    own = (orders.where("sales_rep_id IS NOT NULL").groupBy(F.col("sales_rep_id").alias("employee_id"))
           .agg(F.sum("total_price").alias("own_sales")))
    return team_sales(clean_staff(r["staff"]), own)

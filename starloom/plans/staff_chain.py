"""Management chains: each employee's level and top manager.

The chain is followed by pointer doubling.  Every employee starts pointing
at its manager one step away; each round joins the table to itself so that
every pointer jumps to where its target points, doubling the distance
covered.  A chain of length L is resolved after about log2(L) rounds, so the
number of distributed joins grows with the logarithm of the depth, not with
the depth or the number of employees.  Each round is checkpointed to the
shared checkpoint folder so that the lineage stays one round long.

A chain that reaches a manager who is not an employee is broken; a chain
that never reaches a top employee within log2(n) + 1 rounds revisits an
employee (a cycle).  Both give NULL level and top manager.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.sales import clean_staff
from starloom.session import ensure_checkpoint_dir
from starloom.sources import read_table

# Pointer states: resolved (points at its top employee), pending, broken.
RESOLVED, PENDING, BROKEN = 0, 1, 2


def initial_pointers(staff: DataFrame) -> DataFrame:
    """(employee_id, ptr, dist, state): one step along the chain."""
    emp = staff.select("employee_id", "manager_id")
    known = emp.select(F.col("employee_id").alias("manager_id")).withColumn("_known", F.lit(True))
    top = F.col("manager_id").isNull() | (F.col("manager_id") == F.col("employee_id"))
    return (emp.join(known, "manager_id", "left")
            .select("employee_id",
                    F.when(top, F.col("employee_id")).otherwise(F.col("manager_id")).alias("ptr"),
                    F.when(top, F.lit(0)).otherwise(F.lit(1)).alias("dist"),
                    F.when(top, F.lit(RESOLVED))
                     .when(F.col("_known").isNull(), F.lit(BROKEN))
                     .otherwise(F.lit(PENDING)).alias("state")))


def jump(pointers: DataFrame) -> DataFrame:
    """One doubling round: every pending pointer jumps to its target's pointer.

    Resolved employees are not joined again, as most of them share one top
    manager.
    """
    target = pointers.select(F.col("employee_id").alias("ptr"), F.col("ptr").alias("_ptr2"),
                             F.col("dist").alias("_dist2"), F.col("state").alias("_state2"))
    pending = F.col("state") == PENDING
    jumped = (pointers.where(pending).join(target, "ptr")
              .select("employee_id", F.col("_ptr2").alias("ptr"), (F.col("dist") + F.col("_dist2")).alias("dist"),
                      F.col("_state2").alias("state")))
    return pointers.where(~pending).select("employee_id", "ptr", "dist", "state").unionByName(jumped)


def management_chain(staff: DataFrame) -> DataFrame:
    """One row per employee: level (steps to a top employee) and top_manager_id."""
    ensure_checkpoint_dir(staff.sparkSession)
    pointers = initial_pointers(staff).checkpoint(eager=True)
    n = pointers.count()
    rounds = int(math.ceil(math.log2(max(n, 2)))) + 1
    for _ in range(rounds):
        if pointers.where(F.col("state") == PENDING).isEmpty():
            break
        pointers = jump(pointers).checkpoint(eager=True)
    ok = F.col("state") == RESOLVED
    return pointers.select("employee_id",
                           F.when(ok, F.col("dist")).cast("int").alias("level"),
                           F.when(ok, F.col("ptr")).cast("bigint").alias("top_manager_id"))


def staff_management_chain(spark: SparkSession, root: str) -> DataFrame:
    """Management level and top manager of every employee of the repaired staff."""
    return management_chain(clean_staff(read_table(spark, root, "staff")))

"""Team sales on made-up staff and against reference SQL."""

import pytest

from oracle import compare, duck_connection
from starloom.plans.team_sales import sales_by_management_team, team_sales
from starloom.plans.team_sales_sql import SALES_BY_MANAGEMENT_TEAM_SQL


def test_chains_and_circles(spark):
    # 1 manages itself; 2 <- 3 <- 4 below it; 10, 11 and 12 form a circle with 13 <- 14 below 11; 20's manager is unknown
    staff = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 3), (5, None), (10, 11), (11, 12), (12, 10), (13, 11),
                                   (14, 13), (20, 99)], "employee_id long, manager_id long")
    own = spark.createDataFrame([(i, i) for i in (1, 2, 3, 4, 10, 11, 12, 13, 14, 99)], "employee_id long, own_sales long")
    got = {r.employee_id: (r.own_sales, r.team_size, r.team_sales) for r in team_sales(staff, own).collect()}
    assert got == {1: (1, 4, 10), 2: (2, 3, 9), 3: (3, 2, 7), 4: (4, 1, 4), 5: (0, 1, 0), 10: (10, 5, 60),
                   11: (11, 5, 60), 12: (12, 5, 60), 13: (13, 2, 27), 14: (14, 1, 14), 20: (0, 1, 0)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    ok, message = compare(sales_by_management_team(spark, root), duck_connection(root), SALES_BY_MANAGEMENT_TEAM_SQL)
    assert ok, message

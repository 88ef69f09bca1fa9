"""Every library job against its reference SQL in DuckDB, on the smallest
scale and on the odd tables (NULLs, repeated rows and repeated keys)."""

import os

import pytest

from oracle import compare, duck_connection
from starloom.plans import charter, checks, customer_sales, maintenance, sales_jobs, staff_chain
from starloom.plans.charter_sql import CHARTER_REFERENCE_SQL
from starloom.plans.checks_sql import CHECKS_REFERENCE_SQL
from starloom.plans.customer_sales_sql import CUSTOMER_SALES_REFERENCE_SQL
from starloom.plans.sales_sql import SALES_REFERENCE_SQL

JOBS = {
    **{name: getattr(charter, name) for name in CHARTER_REFERENCE_SQL},
    **{name: getattr(checks, name) for name in CHECKS_REFERENCE_SQL},
    **{name: getattr(customer_sales, name) for name in CUSTOMER_SALES_REFERENCE_SQL},
    "staff_management_chain": staff_chain.staff_management_chain,
    "incremental_sales_fact_merge": maintenance.incremental_sales_fact_merge,
    "customer_accounts_upsert": maintenance.customer_accounts_upsert,
}
for _name in SALES_REFERENCE_SQL:
    if hasattr(sales_jobs, _name):
        JOBS[_name] = getattr(sales_jobs, _name)

SQL = {**SALES_REFERENCE_SQL, **CHARTER_REFERENCE_SQL, **CHECKS_REFERENCE_SQL, **CUSTOMER_SALES_REFERENCE_SQL}
FOLDERS = ["sf0.001", "odd"]

_connections = {}


def _con(folder):
    if folder not in _connections:
        _connections[folder] = duck_connection(folder)
    return _connections[folder]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    ok, message = compare(JOBS[name](spark, root), _con(root), SQL[name])
    assert ok, message

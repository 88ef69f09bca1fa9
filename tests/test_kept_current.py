"""Tables kept current by new rows alone equal a count over everything."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from oracle import normalized
from starloom.plans import sales as S
from starloom.plans.arrival_checks import ArrivalChecks
from starloom.plans.customer_reach import CustomerSketches, customers_at_all_levels
from starloom.plans.maintenance import latest_versions
from starloom.sources import SCHEMAS, read_table
from starloom.streaming.customer_streams import CustomerHistoryTable, refresh_customer_history


def _counts_by_hand(orders, records):
    """(orders received, repeated, orphans, resolved, open) per month, from (id, customer, time) and (customer, time)."""
    first_record, expected, still_open = {}, {}, 0
    for customer, at in records:
        month = f"{at:%Y%m}"
        first_record[customer] = min(month, first_record.get(customer, month))
    for month in sorted({f"{o[2]:%Y%m}" for o in orders} | {f"{r[1]:%Y%m}" for r in records}):
        here = [o for o in orders if f"{o[2]:%Y%m}" == month]
        before = [o for o in orders if f"{o[2]:%Y%m}" < month]
        new = {o[0] for o in here} - {o[0] for o in before}
        orphans = sum(first_record.get(o[1], "999999") > month for o in here)
        resolved = sum(first_record.get(o[1]) == month for o in before)
        still_open += orphans - resolved
        expected[month] = (len(here), len(here) - len(new), orphans, resolved, still_open)
    return expected


def test_arrival_checks_month_by_month_equal_a_count_by_hand(spark, tmp_path):
    # made-up orders: one customer has a third of them, some customers come late or never
    rng = random.Random(5)
    at = lambda: dt.datetime(2021, 11, 1) + dt.timedelta(hours=rng.randrange(24 * 150))
    orders = [(rng.randrange(150), rng.choice((1, rng.randrange(20), rng.randrange(20))), at()) for _ in range(300)]
    records = [(rng.randrange(1, 15), at()) for _ in range(20)]
    order_table = spark.createDataFrame(orders, "order_id long, customer_id long, entered_at timestamp_ntz")
    record_table = spark.createDataFrame(records, "customer_id long, updated_at timestamp_ntz")
    expected = _counts_by_hand(orders, records)

    def until(checks, end):
        cut = F.lit(end).cast("timestamp_ntz")
        checks.check(order_table.where(F.col("entered_at") < cut), record_table.where(F.col("updated_at") < cut))

    for name, ends in (("steps", ("2021-12-01", "2022-01-01", "2022-03-01", "2022-03-01", "2023-01-01")), ("once", ("2023-01-01",))):
        checks = ArrivalChecks(spark, str(tmp_path / name))
        for end in ends:
            until(checks, end)
        assert {r[0]: tuple(r)[1:] for r in checks.report().collect()} == expected


def test_arrival_checks_without_rows(spark, tmp_path):
    checks = ArrivalChecks(spark, str(tmp_path / "none"))
    checks.check(spark.createDataFrame([], SCHEMAS["order_headers"]), spark.createDataFrame([], SCHEMAS["customer_accounts"]))
    assert checks.report().collect() == []


def test_merged_sketches_count_customers_at_every_level(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    t = {name: read_table(spark, root, name) for name in ("order_headers", "order_lines", "products", "customer_accounts", "nation", "region")}
    regions = S.countries(t["nation"]).join(S.regions(t["region"]), "region_id").select("country_id", "region_name")
    store = CustomerSketches(spark, str(tmp_path / "sketches"), t["order_lines"], t["products"],
                             S.customer_countries(t["customer_accounts"]), regions)
    cut = F.lit("2023-09-01").cast("timestamp_ntz")
    store.apply(t["order_headers"].where(F.col("entered_at") >= cut), 0)
    changed = store.apply(t["order_headers"].where(F.col("entered_at") < cut), 1)
    assert changed == sorted(changed)
    found = {tuple(r)[:3]: r.customers for r in customers_at_all_levels(store.current()).collect()}

    orders = S.drop_direct_without_rep(latest_versions(t["order_headers"]))
    bought = (t["order_lines"].join(orders, "order_id").join(t["products"], "product_id")
              .join(S.clean_customer_accounts(t["customer_accounts"]), "customer_id").join(regions, "country_id"))
    exact = {}
    for r in bought.select("customer_id", F.date_format("order_date", "yyyyMM"), F.col("category_id").cast("string"), "region_name").distinct().collect():
        for period in (r[1], r[1][:4], "All Years"):
            for category in (r[2], "All Categories"):
                for region in (r[3], "All Regions"):
                    exact.setdefault((period, category, region), set()).add(r[0])
    # fewer customers than a sketch holds hashes, so the counts are exact
    assert found == {key: len(customers) for key, customers in exact.items()}


def test_customer_history_from_a_stream_in_any_order(spark, tmp_path):
    # made-up records: customer 1 has a third of them; times with and without fractions; unknown values
    rng = random.Random(8)
    records = {}
    for _ in range(120):
        key = (rng.choice((1, rng.randrange(12), rng.randrange(12))), dt.datetime(2020, 1, rng.randrange(1, 29), 5, 0, 0, rng.choice((0, 120, 500000))))
        records[key] = (*key[:1], "n", "e", rng.choice((None, 1, 2)), rng.choice((None, 100, 2500)), key[1])
    rows = list(records.values()) + rng.sample(list(records.values()), 10)
    schema = "customer_id long, cust_name string, cust_email string, country_id int, credit_limit int, updated_at timestamp_ntz"
    accounts = spark.createDataFrame(rows, schema).withColumn("credit_limit", F.col("credit_limit").cast("decimal(9,2)"))
    expected = normalized(S.customer_history(accounts).collect())
    for name, seed in (("a", 1), ("b", 2)):
        rng.seed(seed)
        rng.shuffle(rows)
        incoming = str(tmp_path / name / "incoming")
        table = CustomerHistoryTable(spark, str(tmp_path / name / "table"), buckets=4)
        # two stops: the stream goes on where it ended, and records that come again change nothing
        for part in (rows[:60], rows[60:], rows[:20]):
            (spark.createDataFrame(part, schema).withColumn("credit_limit", F.col("credit_limit").cast("decimal(9,2)"))
             .coalesce(1).write.mode("append").parquet(incoming))
            history = refresh_customer_history(spark, incoming, table, str(tmp_path / name / "checkpoint"))
        assert normalized(history.collect()) == expected

"""The truck mart on a small made-up delivery log, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from starloom.plans.trucks import delivery_cost_fact, store_cost_allocation, trip_weighted_dim


def _inputs(spark):
    trucks = spark.createDataFrame([("Heron", Decimal("1.10")), ("Ibis", Decimal("2.00"))],
                                   "truck_id string, cost_per_km decimal(5,2)")
    trips = spark.createDataFrame(
        [("N1", dt.date(2019, 1, 20), "Heron", 100), ("N2", dt.date(2019, 4, 2), "Ibis", 45),
         ("N3", dt.date(2019, 10, 5), "Heron", 30)],
        "trip_id string, trip_date date, truck_id string, total_km int")
    destinations = spark.createDataFrame(
        [("N1", "Q"), ("N1", "P"), *[("N2", store) for store in "TSRQ"]], "trip_id string, store_id string")
    return trucks, trips, destinations


def test_delivery_cost_fact(spark):
    trucks, trips, _ = _inputs(spark)
    fact = {r.trip_id: (r.season_id, r.total_delivery_cost) for r in delivery_cost_fact(trucks, trips).collect()}
    assert fact == {"N1": ("1", Decimal("110.00")), "N2": ("2", Decimal("90.00")), "N3": ("4", Decimal("33.00"))}


def test_weighted_trip_dimension(spark):
    _, trips, destinations = _inputs(spark)
    dim = {r.trip_id: (r.store_group_list, r.weight_factor) for r in trip_weighted_dim(trips, destinations).collect()}
    assert dim == {"N1": ("P_Q", 0.5), "N2": ("Q_R_S_T", 0.25)}


def test_cost_through_the_bridge(spark):
    trucks, trips, destinations = _inputs(spark)
    fact = delivery_cost_fact(trucks, trips)
    rows = store_cost_allocation(fact, trip_weighted_dim(trips, destinations), destinations).collect()
    assert sum(r.unweighted_cost for r in rows) == 2 * 110 + 4 * 90
    assert abs(sum(r.weighted_cost for r in rows) - 200) < 1e-9

"""Truck delivery mart: truck, trip, store and season dimensions, a delivery
cost fact, and a trip-store bridge with a weight factor per store.

Inputs are generic tables: ``trucks`` (truck_id, cost_per_km), ``trips``
(trip_id, trip_date, truck_id, total_km), ``destinations`` (trip_id,
store_id; the real pairs) and ``stores`` (store_id, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.bands import truck_season, truck_season_dim
from starloom.operators.dims import weighted_group_dim
from starloom.sources.sinks import write_tables


def delivery_cost_fact(trucks: DataFrame, trips: DataFrame) -> DataFrame:
    """Kilometres times cost per kilometre, by truck, season and trip (exact)."""
    return (trips.select("trip_id", "trip_date", "truck_id", "total_km")
            .join(trucks.select("truck_id", "cost_per_km"), "truck_id")
            .groupBy("truck_id", truck_season("trip_date").alias("season_id"), "trip_id")
            .agg(F.sum(F.col("total_km") * F.col("cost_per_km")).alias("total_delivery_cost")))


def trip_weighted_dim(trips: DataFrame, destinations: DataFrame) -> DataFrame:
    """Trips that deliver somewhere, with 1 / stores and their ordered store list."""
    return weighted_group_dim(trips, destinations.select("trip_id", "store_id"), "trip_id", "store_id",
                              ["trip_date", "total_km"], "weight_factor", "store_group_list").select(
        "trip_id", "trip_date", "total_km", "weight_factor", "store_group_list")


def store_cost_allocation(fact: DataFrame, trip_dim: DataFrame, destinations: DataFrame) -> DataFrame:
    """Delivery cost per store, repeated per store and allocated by weight.

    A destination without a store (NULL store id) is no store: it neither
    counts in the trip's weight nor receives cost.
    """
    return (fact.select("trip_id", "total_delivery_cost")
            .join(trip_dim.select("trip_id", "weight_factor"), "trip_id")
            .join(destinations.select("trip_id", "store_id").where(F.col("store_id").isNotNull()), "trip_id")
            .groupBy("store_id")
            .agg(F.sum("total_delivery_cost").alias("unweighted_cost"),
                 F.sum(F.col("total_delivery_cost") * F.col("weight_factor")).alias("weighted_cost")))


def build_truck_mart(trucks: DataFrame, trips: DataFrame, stores: DataFrame, target: str) -> dict[str, str]:
    """Write the truck, trip, store and season dimensions and the cost fact."""
    spark = trips.sparkSession
    return write_tables({
        "truck_dim": trucks,
        "trip_dim": trips.select("trip_id", "trip_date", "total_km"),
        "store_dim": stores,
        "season_dim": truck_season_dim(spark),
        "delivery_cost_fact": delivery_cost_fact(trucks, trips),
    }, target)

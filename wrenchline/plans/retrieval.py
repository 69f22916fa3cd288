"""Retrieval queries: owners, parts, models, stock sources and mechanics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchline.operators.lines import part_use, visit_hours
from wrenchline.operators.visits import top_with_ties


def _owners(db, cars: DataFrame) -> DataFrame:
    cust = db["customers"].select(F.col("id").alias("customer_id"), "name")
    return cars.join(cust, "customer_id", "inner").select("customer_id", "name")


def customers_missing_service(db, service_type: str = "A") -> DataFrame:
    """Owner of every car that never had a visit of ``service_type``, one row per car.

    Keeps SQL ``NOT IN`` semantics: when any visit of that type has a null
    plate, no car qualifies. The null check is a one-row aggregate
    evaluated once as a scalar subquery; the anti join itself shuffles both
    sides by plate.
    """
    typed = db["service_history"].where(F.col("service_type") == F.lit(service_type))
    plates = typed.select("license_plate_number")
    null_seen = plates.agg(
        F.max(F.col("license_plate_number").isNull().cast("int")).alias("has_null"))
    seen = plates.where(F.col("license_plate_number").isNotNull()).distinct()
    cars = db["cars"].join(seen, "license_plate_number", "left_anti")
    cars = cars.where(F.coalesce(null_seen.scalar(), F.lit(0)) == 0)
    return _owners(db, cars)


def customers_with_unserviced_car(db) -> DataFrame:
    """Owner of every car whose stored latest service type is the empty string."""
    cars = db["cars"].where(F.col("latest_service_type") == F.lit(""))
    return _owners(db, cars)


def most_used_parts(db, center_id: str = "S0001") -> DataFrame:
    """(part name, maker) used in the most service lines at one center, ties kept.

    Lines are counted per part without expanding visits (see ``part_use``),
    then summed per (name, maker) of the part.
    """
    visits = db["service_history"].where(F.col("service_center_id") == F.lit(center_id))
    parts = (db["parts"].select(F.col("id").alias("part_id"),
                                                  F.col("name").alias("part_name"), "maker"))
    counts = (part_use(db, visits).join(parts, "part_id", "inner")
              .groupBy("part_name", "maker").agg(F.sum("lines").alias("highest_car_count")))
    return top_with_ties(counts, "highest_car_count")


def most_repaired_models(db, base_type: str = "Repair") -> DataFrame:
    """(maker, model) with the most visits of types of ``base_type``, ties kept."""
    types = (db["service_types"].where(F.col("base_type") == F.lit(base_type))
        .select(F.col("derived_type").alias("service_type")))
    # Visits are counted per plate first (distinct ids: rows sharing an id are
    # resends), so only one row per car meets the car table.
    per_plate = (db["service_history"].join(types, "service_type", "left_semi")
                 .where(F.col("license_plate_number").isNotNull())
                 .groupBy("license_plate_number").agg(F.countDistinct("id").alias("__n")))
    cars = db["cars"].where(F.col("model").isNotNull()).select(
        "license_plate_number", "maker", "model")
    counts = (per_plate.join(cars, "license_plate_number")
              .groupBy("maker", "model").agg(F.sum("__n").alias("highest_car_count")))
    return top_with_ties(counts, "highest_car_count")


def best_stock_source(db, part_name: str = "Air Filter") -> DataFrame:
    """Centers holding ``part_name`` with the shortest window, then the largest stock; ties kept."""
    parts = (db["parts"].where(F.col("name") == F.lit(part_name))
        .select(F.col("id").alias("part_id"), F.col("name").alias("part_name"),
                F.col("maker").alias("part_maker")))
    stock = db["center_inventory"].join(parts, "part_id", "inner")
    fastest = top_with_ties(stock, "delivery_window", descending=False)
    largest = top_with_ties(fastest, "current_quantity", descending=True)
    return largest.select("service_center_id", "part_name", F.col("part_maker").alias("maker"),
                          "delivery_window", "current_quantity")


def mechanic_totals(db) -> DataFrame:
    """Service hours per (center, mechanic name as stored)."""
    hours = visit_hours(db, keep=("service_center_id", "mechanic_name"))
    return (hours.groupBy("service_center_id", F.col("mechanic_name").alias("name"))
            .agg(F.sum("hours").alias("total_service_hours")))


def busiest_mechanics(db, per_center: bool = False) -> DataFrame:
    """(center, name) whose hours equal the highest total of any center.

    With ``per_center`` a pair is kept only when it equals its own center's
    highest total (see ``busiest_mechanic_per_center``).
    """
    if per_center:
        return busiest_mechanic_per_center(db)
    totals = mechanic_totals(db)
    maxima = totals.groupBy("service_center_id").agg(
        F.max("total_service_hours").alias("best")).select("best").distinct()
    return totals.join(maxima, totals.total_service_hours == maxima.best,
                       "left_semi")


def busiest_mechanic_per_center(db) -> DataFrame:
    """For each center, the mechanic names with its highest total hours; ties kept."""
    return top_with_ties(mechanic_totals(db), "total_service_hours",
                         by=["service_center_id"])

"""Reports: daily cars, weekly hours, mileage, stock levels and warrantied repairs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wrenchline.functions.clock import month_start, week_start
from wrenchline.operators.lines import service_lines, visit_hours
from wrenchline.operators.visits import distinct_visits

DEFAULT_END_DATE = dt.date(2016, 11, 6)


def avg_daily_cars(db) -> DataFrame:
    """Mean number of visited cars (non-null plates) per day at each center."""
    # Distinct visit ids with a plate per day (rows sharing an id are resends).
    per_day = (db["service_history"].groupBy("service_center_id", "service_date")
               .agg(F.countDistinct(F.when(F.col("license_plate_number").isNotNull(),
                                           F.col("id"))).alias("cars")))
    return per_day.groupBy("service_center_id").agg(
        F.avg("cars").alias("average_daily_car_count"))


def weekly_hours(db, visits: DataFrame | None = None) -> DataFrame:
    """Service hours per (mechanic name as stored, Monday-start week)."""
    hours = visit_hours(db, visits, keep=("mechanic_name", "service_date"))
    return (hours.groupBy("mechanic_name", week_start(F.col("service_date")).alias("week_start"))
            .agg(F.sum("hours").alias("hours")))


def avg_weekly_hours(db) -> DataFrame:
    """Mean weekly service hours per mechanic name, over the weeks with lines."""
    return weekly_hours(db).groupBy("mechanic_name").agg(
        F.avg("hours").alias("average_weekly_service_hours"))


def _mileage_pairs(db) -> DataFrame:
    visits = distinct_visits(db["service_history"]).select(
        "license_plate_number", "service_type", "service_center_id")
    cars = db["cars"].where(F.col("latest_service_type").isNotNull()).select(
        "license_plate_number", F.col("latest_service_type").alias("service_type"),
        "last_recorded_mileage")
    return visits.join(cars, ["license_plate_number", "service_type"], "inner")


def avg_mileage_by_service(db) -> DataFrame:
    """Mean current mileage by latest service type, one weight per visit of that type."""
    return (_mileage_pairs(db)
            .groupBy(F.col("service_type").alias("latest_service_type"))
            .agg(F.avg("last_recorded_mileage").alias("average_recorded_mileage")))


def avg_mileage_by_center(db) -> DataFrame:
    """As ``avg_mileage_by_service``, split by the visits' service center."""
    return (_mileage_pairs(db)
            .groupBy("service_center_id", F.col("service_type").alias("latest_service_type"))
            .agg(F.avg("last_recorded_mileage").alias("average_recorded_mileage")))


def inventory_levels(db, center_id: str = "S0001") -> DataFrame:
    """One center's stock rows with the part's maker and name."""
    parts = (db["parts"].select(F.col("id").alias("part_id"),
                                                  F.col("maker").alias("part_maker"), "name"))
    stock = db["center_inventory"].where(F.col("service_center_id") == F.lit(center_id))
    return stock.join(parts, "part_id", "inner").select(
        "service_center_id", F.col("part_maker").alias("maker"), "name", "current_quantity",
        "minimum_inventory_threshold", "minimum_order_quantity")


def repair_triples(db, base_type: str = "Repair") -> DataFrame:
    """Distinct (plate, visit date, part) of lines of visits whose type has ``base_type``."""
    types = (db["service_types"].where(F.col("base_type") == F.lit(base_type))
        .select(F.col("derived_type").alias("service_type")))
    visits = db["service_history"].join(types, "service_type", "left_semi")
    lines = service_lines(db, visits, keep=("license_plate_number", "service_date"))
    return lines.select("license_plate_number", "service_date", "part_id").distinct()


def warrantied_repairs(db, end_date=DEFAULT_END_DATE, months: int = 1,
                       base_type: str = "Repair") -> DataFrame:
    """Repair parts whose warranty started before ``end_date`` and runs to within ``months``."""
    end = F.lit(end_date).cast("date")
    w = db["warranty_history"].where(
        (F.col("service_date") < end) & (F.col("expiration_date") >= F.add_months(end, -months)))
    keys = ["license_plate_number", "service_date", "part_id"]
    return repair_triples(db, base_type).join(w.select(*keys), keys, "left_semi")


def monthly_warrantied_repairs(db, base_type: str = "Repair") -> DataFrame:
    """``warrantied_repairs`` counted for every month start between the first and last visit.

    A repair triple with visit date d and expiry e qualifies at month start m
    exactly when d < m and m - 1 month <= e, i.e. for the months from the one
    after d's month up to the one after e's month. Each triple adds +1/-1 at
    the ends of that span; a running sum over the (small) month calendar gives
    every month's count without one pass per month.
    """
    keys = ["license_plate_number", "service_date", "part_id"]
    reach = (db["warranty_history"].where(F.col("expiration_date").isNotNull())
             .groupBy(*keys).agg(F.max("expiration_date").alias("expiration_date")))
    triples = repair_triples(db, base_type).join(reach, keys, "inner")
    first = F.add_months(month_start(F.col("service_date")), 1)
    past_last = F.add_months(month_start(F.col("expiration_date")), 2)
    deltas = (triples.where(first < past_last).select(F.explode(F.array(
        F.struct(first.alias("m"), F.lit(1).alias("d")),
        F.struct(past_last.alias("m"), F.lit(-1).alias("d")))).alias("e"))
        .groupBy(F.col("e.m").alias("month_start")).agg(F.sum("e.d").alias("delta")))
    span = db["service_history"].agg(
        month_start(F.min("service_date")).alias("lo"),
        month_start(F.max("service_date")).alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month")))
                           .alias("month_start"))
    # All month starts up to the last calendar month, so earlier deltas count.
    pts = calendar.join(deltas, "month_start", "full").fillna(0, ["delta"])
    running = pts.withColumn(
        "repair_count",
        F.sum("delta").over(Window.orderBy("month_start")
                            .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return running.join(calendar, "month_start", "left_semi").select(
        "month_start", F.col("repair_count").cast("long").alias("repair_count"))

"""Approximate aggregates: distinct cars, hour quantiles and frequent parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchline.functions.clock import month_start
from wrenchline.operators.lines import service_bridge, visits_with_car, visit_hours


def approx_distinct_cars_per_center_month(db) -> DataFrame:
    """Distinct cars per (center, month), counted exactly from distinct plates.

    Plates are made distinct before and after one exchange, so a busy center is spread over
    all tasks and its count stays a plain sum.
    """
    keys = ["service_center_id", "month_start"]
    plates = (db["service_history"].where(F.col("service_date").isNotNull())
              .select("service_center_id", month_start(F.col("service_date")).alias("month_start"),
                      "license_plate_number").distinct())
    return plates.groupBy(*keys).agg(F.count("license_plate_number").cast("double").alias("cars_estimate"))


def approx_visit_hours_quantiles(db, accuracy: int = 10000) -> DataFrame:
    """Per center: visits with lines, and approximate median and 90th percentile of hours."""
    h = visit_hours(db, keep=("service_center_id",))
    return h.groupBy("service_center_id").agg(
        F.count("*").alias("visits"),
        F.percentile_approx("hours", [0.5, 0.9], accuracy).alias("__q")).select(
        "service_center_id", "visits", F.col("__q")[0].alias("p50"),
        F.col("__q")[1].alias("p90"))


def approx_frequent_parts(db, share: float = 0.01) -> DataFrame:
    """Parts making up at least ``share`` of all service lines, with their line counts.

    Visits are first counted per (service type, maker, model): a handful of
    rows whatever the data size. Multiplying by the catalogue's lines per part
    for each such key then gives every part's line count exactly, without
    expanding visits into lines or shuffling them.
    """
    vc = visits_with_car(db)
    mix = vc.groupBy("service_type", F.col("car_maker").alias("maker"),
                     F.col("car_model").alias("model")).agg(F.count("*").alias("__visits"))
    bridge = (service_bridge(db["service_steps"], db["basic_services"])
              .where(F.col("part_id").isNotNull())
              .groupBy("service_type", "maker", "model", "part_id")
              .agg(F.count("*").alias("__per_visit")))
    per_part = (mix.join(bridge, ["service_type", "maker", "model"])
                .groupBy("part_id").agg(F.sum(F.col("__visits") * F.col("__per_visit"))
                                        .alias("__lines")))
    total = per_part.agg(F.sum("__lines").alias("__total"))
    return (per_part
            .where(F.col("__lines") >= F.lit(share) * total.scalar())
            .select("part_id", F.col("__lines").cast("double").alias("est_lines")))

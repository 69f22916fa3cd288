"""Reports for running the centers: returning customers, waived parts, overbooked mechanics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wrenchline.functions.clock import month_start
from wrenchline.operators.lines import fitted_parts, part_use, service_lines, visit_hours
from wrenchline.operators.pricing import priced_lines
from wrenchline.operators.sizing import deal_out
from wrenchline.operators.warranty import warranty_cover


def customer_retention(db) -> DataFrame:
    """Customers of each first-visit year who came back in each later year, and their share."""
    years = (db["service_history"].select("customer_id", F.year("service_date").alias("year"))
             .dropna().distinct())
    first = years.groupBy("customer_id").agg(F.min("year").alias("cohort_year"))
    counts = (years.join(first, "customer_id")
              .groupBy("cohort_year", (F.col("year") - F.col("cohort_year")).alias("years_later"))
              .agg(F.count("*").alias("customers")))
    size = counts.where("years_later = 0").select("cohort_year", F.col("customers").alias("__size"))
    return counts.join(size, "cohort_year").select(
        "cohort_year", "years_later", "customers", (F.col("customers") / F.col("__size")).alias("share"))


def warranty_waivers(db) -> DataFrame:
    """List value of parts given free under warranty, per center and month.

    Split by whether the car's own warranty covers the part or only another car's.
    """
    lines = service_lines(db, keep=("service_date", "license_plate_number", "service_center_id"))
    free = priced_lines(db, lines).where("covered")
    free = warranty_cover(free, db["warranty_history"], per_vehicle=True, out="own")
    value = F.col("price").cast("long") * F.col("quantity").cast("long")

    def total(chosen):
        return F.coalesce(F.sum(F.when(chosen, value)), F.lit(0).cast("long"))

    return free.groupBy("service_center_id", month_start(F.col("service_date")).alias("month_start")).agg(
        F.count("*").alias("lines"), total(F.col("own")).alias("own_waived"),
        total(~F.col("own")).alias("other_waived"))


def mechanic_overbooking(db) -> DataFrame:
    """Days on which a mechanic has several visits in work at one moment, and how many at most.

    A visit is in work from its start for its catalogue hours; its end does not count.
    Each visit gives a +1 and a -1 event, so no pairs of visits are formed.
    """
    day = ["service_center_id", "mechanic_name", "service_date"]
    work = visit_hours(db, keep=(*day, "starting_time")).dropna(subset=[*day, "starting_time"])
    work = work.withColumn("seconds", F.round(F.col("hours") * 3600).cast("long")).where("seconds >= 1")
    work = deal_out(work, db["service_history"].count(), *day)
    start, end = F.col("starting_time").cast("long"), F.col("starting_time") + F.col("seconds")
    events = work.select(*day, F.explode(F.array(
        F.struct(start.alias("at"), F.lit(1).alias("change")),
        F.struct(end.alias("at"), F.lit(-1).alias("change")))).alias("event")).select(*day, "event.*")
    moments = events.groupBy(*day, "at").agg(F.sum("change").alias("change"), F.sum(
        F.when(F.col("change") > 0, 1).otherwise(0)).alias("starts"))
    running = F.sum("change").over(Window.partitionBy(*day).orderBy("at"))
    return (moments.withColumn("at_once", running).groupBy(*day)
            .agg(F.sum("starts").alias("visits"), F.max("at_once").alias("most_at_once"))
            .where("most_at_once >= 2"))


def stock_movements(db) -> DataFrame:
    """Units received, shipped and used per center, part and month, with their running balance.

    A part is a maker and a name, as orders name parts.
    """
    orders = db["part_orders"].withColumn("month_start", month_start(F.col("actual_delivery_date")))
    units = F.coalesce(F.col("quantity"), F.lit(0)).cast("long")
    keys = ["service_center_id", "maker", "part_name", "month_start"]

    def moved(location: str, kind: str) -> DataFrame:
        return orders.select(F.col(location).alias("service_center_id"), "maker", F.col("part").alias("part_name"),
                             "month_start", F.lit(kind).alias("kind"), units.alias("units"))

    parts = db["parts"].select(F.col("id").alias("part_id"), "maker", F.col("name").alias("part_name"))
    used = (part_use(db, keep=("service_center_id", "service_date")).join(parts, "part_id")
            .select("service_center_id", "maker", "part_name", month_start(F.col("service_date")).alias("month_start"),
                    F.lit("used").alias("kind"), F.coalesce("units", F.lit(0)).cast("long").alias("units")))
    centers = db["service_centers"].select(F.col("id").alias("service_center_id"))
    every = (moved("destination_id", "received").unionByName(moved("source_id", "shipped")).unionByName(used)
             .dropna(subset=keys).join(centers, "service_center_id", "left_semi"))
    sums = [F.sum(F.when(F.col("kind") == k, F.col("units")).otherwise(0)).alias(k)
            for k in ("received", "shipped", "used")]
    months = every.groupBy(*keys).agg(*sums)
    balance = F.sum(F.col("received") - F.col("shipped") - F.col("used")).over(
        Window.partitionBy(*keys[:3]).orderBy("month_start"))
    return months.withColumn("net_to_date", balance)


def part_survival(db) -> DataFrame:
    """Share of each part still in use by age in months of 30 days, parts that were never replaced included.

    A part is fitted on a car once a day at most, and replaced when the car next gets the same part.
    Parts in use age until the last visit on record. The share is the product, over all ages at which
    parts were replaced, of one less the replaced among those that reached the age.
    """
    following = F.lead("service_date").over(
        Window.partitionBy("license_plate_number", "part_id").orderBy("service_date"))
    today = db["service_history"].agg(F.max("service_date")).scalar()
    ages = fitted_parts(db).withColumn("next", following).select("part_id", F.col("next").isNotNull().alias("over"), F.floor(
        F.datediff(F.coalesce("next", today), "service_date") / 30).cast("int").alias("age_months"))
    counts = ages.groupBy("part_id", "age_months").agg(F.count("*").alias("n"), F.count_if("over").alias("replaced"))
    part = Window.partitionBy("part_id")
    reached = F.sum("n").over(part.orderBy(F.desc("age_months")))
    left = F.product(1 - F.col("replaced") / F.col("at_risk")).over(part.orderBy("age_months"))
    return counts.withColumn("at_risk", reached).where("replaced > 0").select(
        "part_id", "age_months", "at_risk", "replaced", left.alias("survival"))

"""Operational analytics: maintenance due, repeat repairs, stock, orders, demand, spend."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wrenchline.functions.clock import month_start
from wrenchline.operators.lines import fitted_parts, part_use, service_lines, visit_hours
from wrenchline.operators.pricing import priced_lines
from wrenchline.operators.visits import distinct_visits

DEFAULT_AS_OF = dt.date(2016, 11, 5)
DEFAULT_ORDERS_AS_OF = dt.date(2024, 12, 31)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` treating null keys as equal (null center is a real group)."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys]
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def maintenance_due(db) -> DataFrame:
    """Cars whose mileage reached a maintenance threshold for their model without that visit."""
    types = db["service_types"].where(F.col("base_type").contains("Maintenance")).select(
        F.col("derived_type").alias("service_type"))
    thresholds = (db["service_steps"].where(F.col("mileage_threshold").isNotNull())
        .join(F.broadcast(types), "service_type", "left_semi")
        .groupBy("service_type", "maker", "model")
        .agg(F.min("mileage_threshold").alias("mileage_threshold")))
    cars = db["cars"].where(F.col("maker").isNotNull() & F.col("model").isNotNull()
                            & F.col("last_recorded_mileage").isNotNull())
    due = (cars.join(thresholds, ["maker", "model"], "inner")
           .where(F.col("last_recorded_mileage") >= F.col("mileage_threshold")))
    had = db["service_history"].select("license_plate_number", "service_type").distinct()
    return due.join(had, ["license_plate_number", "service_type"], "left_anti").select(
        "license_plate_number", "service_type", "mileage_threshold", "last_recorded_mileage",
        "customer_id")


def repeat_repairs(db, window_days: int = 30, base_type: str = "Repair") -> DataFrame:
    """Repair visits repeating the same diagnosis on the same car within ``window_days``."""
    types = (db["service_types"].where(F.col("base_type") == F.lit(base_type))
                               .select(F.col("derived_type").alias("service_type")))
    repairs = (distinct_visits(db["service_history"])
               .where(F.col("license_plate_number").isNotNull()
                      & F.col("service_date").isNotNull())
               .join(types, "service_type", "left_semi")
               .select("id", "license_plate_number", "service_type", "service_date"))
    w = Window.partitionBy("license_plate_number", "service_type").orderBy("service_date", "id")
    prev = (repairs.withColumn("previous_service_id", F.lag("id").over(w))
            .withColumn("__prev_date", F.lag("service_date").over(w)))
    return (prev.where(F.col("previous_service_id").isNotNull())
            .withColumn("days_since", F.datediff("service_date", "__prev_date"))
            .where(F.col("days_since") <= window_days)
            .select(F.col("id").alias("service_id"), "license_plate_number", "service_type",
                    "service_date", "previous_service_id", "days_since"))


def reorder_suggestions(db) -> DataFrame:
    """Stock rows below their minimum threshold, with the quantity to order."""
    parts = (db["parts"].select(F.col("id").alias("part_id"),
                                                  F.col("name").alias("part_name")))
    low = db["center_inventory"].where(
        F.col("current_quantity") < F.col("minimum_inventory_threshold"))
    return low.join(parts, "part_id", "left").select(
        "service_center_id", "part_id", "maker", "part_name", "current_quantity",
        "minimum_inventory_threshold", F.col("minimum_order_quantity").alias("order_quantity"))


def supplier_delivery_delays(db, as_of=DEFAULT_ORDERS_AS_OF) -> DataFrame:
    """Per order source: orders, late orders and mean delay against the promised date."""
    o = db["part_orders"].distinct()
    actual, expected = F.col("actual_delivery_date"), F.col("expected_delivery_date")
    late = (actual > expected) | (actual.isNull() & (expected < F.lit(as_of).cast("date")))
    return o.groupBy("source_id").agg(
        F.countDistinct("id").alias("orders"),
        F.countDistinct(F.when(late, F.col("id"))).alias("late_orders"),
        F.avg(F.datediff(actual, expected).cast("double")).alias("avg_delay_days"))


def part_demand_by_month(db) -> DataFrame:
    """Lines and units of each part per center and calendar month.

    Counted from visits per (center, month, type, maker, model) and the
    catalogue's lines per visit (see ``part_use``): visits are never expanded.
    """
    visits = distinct_visits(db["service_history"]).withColumn(
        "month_start", month_start(F.col("service_date")))
    use = part_use(db, visits, keep=("service_center_id", "month_start"))
    return use.select("service_center_id", "part_id", "month_start", "lines", "units")


def forecast_part_demand(db, history_months: int = 3) -> DataFrame:
    """Next month's units per (center, part): the mean monthly units of the last months.

    The forecast month is the one after the latest visit month. Months without
    use count as zero, so a part that stopped being used decays towards zero.
    Also returns the last month's units and the same month a year earlier
    (seasonal reference) for reorder planners.
    """
    demand = part_demand_by_month(db).where(F.col("units").isNotNull())
    last = distinct_visits(db["service_history"]).agg(
        month_start(F.max("service_date")).alias("__last"))
    last_month = last.scalar()
    d = demand.withColumn("__last", last_month)
    target = F.add_months(F.col("__last"), 1)
    recent = F.col("month_start") > F.add_months(F.col("__last"), -history_months)
    return (d.groupBy("service_center_id", "part_id", target.alias("forecast_month"))
            .agg((F.sum(F.when(recent, F.col("units")).otherwise(0)) / F.lit(history_months))
                 .cast("double").alias("forecast_units"),
                 F.sum(F.when(F.col("month_start") == F.col("__last"), F.col("units"))
                       .otherwise(0)).alias("last_month_units"),
                 F.sum(F.when(F.col("month_start") == F.add_months(F.col("__last"), -11),
                              F.col("units")).otherwise(0)).alias("same_month_last_year_units"))
            .where((F.col("forecast_units") > 0) | (F.col("same_month_last_year_units") > 0)))


def warranties_expiring_soon(db, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per customer, warrantied parts on their cars ending within ``days`` after ``as_of``."""
    day = F.lit(as_of).cast("date")
    w = (db["warranty_history"].distinct()
         .where((F.col("service_date") <= day) & (F.col("expiration_date") >= day)
                & (F.col("expiration_date") < F.date_add(day, days))))
    cars = db["cars"].select("license_plate_number", "customer_id")
    parts = (db["parts"].select(F.col("id").alias("part_id"),
                                                  F.col("name").alias("part_name")))
    return (w.join(cars, "license_plate_number", "inner").join(parts, "part_id", "left")
            .select("customer_id", "license_plate_number", "part_id", "part_name",
                    "expiration_date"))


def mechanic_hours_rollup(db) -> DataFrame:
    """Hours per month by (center, mechanic), with center subtotals and chain totals."""
    hours = visit_hours(db, keep=("service_center_id", "mechanic_name", "service_date"))
    h = hours.withColumn("month_start", month_start(F.col("service_date")))
    g = h.groupingSets(
        [["service_center_id", "mechanic_name", "month_start"],
         ["service_center_id", "month_start"],
         ["month_start"]],
        "service_center_id", "mechanic_name", "month_start",
    ).agg(F.sum("hours").alias("hours"),
          F.grouping("service_center_id").alias("__gc"),
          F.grouping("mechanic_name").alias("__gm"))
    level = (F.when(F.col("__gm") == 0, "mechanic").when(F.col("__gc") == 0, "center")
             .otherwise("all"))
    return g.select(level.alias("level"), "service_center_id", "mechanic_name", "month_start",
                    "hours")


def center_monthly_kpis(db) -> DataFrame:
    """Visits, distinct cars, billed amount and catalogue hours per center and month."""
    visits = distinct_visits(db["service_history"]).where(F.col("service_date").isNotNull())
    base = (visits.groupBy("service_center_id",
                           month_start(F.col("service_date")).alias("month_start"))
            .agg(F.countDistinct("id").alias("visits"),
                 F.countDistinct("license_plate_number").alias("cars")))
    lines = service_lines(db, visits, keep=("service_center_id", "service_date",
                                            "license_plate_number"))
    revenue = (priced_lines(db, lines)
               .groupBy("service_center_id",
                        month_start(F.col("service_date")).alias("month_start"))
               .agg(F.sum("line_cost").alias("revenue")))
    hours = (visit_hours(db, visits, keep=("service_center_id", "service_date"))
             .groupBy("service_center_id",
                      month_start(F.col("service_date")).alias("month_start"))
             .agg(F.sum("hours").alias("hours")))
    keys = ["service_center_id", "month_start"]
    out = _null_safe_join(_null_safe_join(base, revenue, keys, "left"), hours, keys, "left")
    return out.select(*keys, "visits", "cars",
                      F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
                      F.coalesce(F.col("hours"), F.lit(0.0)).alias("hours"))


def customer_lifetime_spend(db) -> DataFrame:
    """Per customer: visits, first and last visit dates and total billed over all visits."""
    visits = distinct_visits(db["service_history"]).where(F.col("customer_id").isNotNull())
    base = visits.groupBy("customer_id").agg(
        F.countDistinct("id").alias("visits"), F.min("service_date").alias("first_visit"),
        F.max("service_date").alias("last_visit"))
    lines = service_lines(db, visits, keep=("customer_id", "service_date",
                                            "license_plate_number"))
    spend = priced_lines(db, lines).groupBy("customer_id").agg(
        F.sum("line_cost").alias("spend"))
    return base.join(spend, "customer_id", "left").select(
        "customer_id", "visits", "first_visit", "last_visit",
        F.coalesce(F.col("spend"), F.lit(0.0)).alias("spend"))


def service_interval_stats(db) -> DataFrame:
    """Mean days between a car's consecutive visit dates, per maker and model."""
    days = (db["service_history"].where(F.col("service_date").isNotNull())
            .select("license_plate_number", "service_date").distinct())
    cars = db["cars"].select("license_plate_number", "maker", "model")
    d = days.join(cars, "license_plate_number", "inner")
    w = Window.partitionBy("license_plate_number").orderBy("service_date")
    gaps = (d.withColumn("__gap", F.datediff("service_date",
                                             F.lag("service_date").over(w)))
            .where(F.col("__gap").isNotNull()))
    return gaps.groupBy("maker", "model").agg(
        F.countDistinct("license_plate_number").alias("cars"),
        F.count("*").alias("intervals"),
        F.avg(F.col("__gap").cast("double")).alias("avg_interval_days"))


def apply_car_state(cars: DataFrame, state: DataFrame) -> DataFrame:
    """Cars with latest type and date taken from ``state`` where it has the plate.

    ``state`` holds license_plate_number, service_type and service_date; all
    other car columns are kept as stored.
    """
    s = state.select(F.col("license_plate_number").alias("__plate"),
                     F.col("service_type").alias("__type"), F.col("service_date").alias("__date"))
    j = cars.join(s, F.col("license_plate_number") == F.col("__plate"), "left")
    hit = F.col("__plate").isNotNull()
    replaced = {"latest_service_type": "__type", "latest_service_date": "__date"}
    return j.select(*[F.when(hit, F.col(replaced[c])).otherwise(F.col(c)).alias(c)
                      if c in replaced else F.col(c) for c in cars.columns])


def latest_car_visits(visits: DataFrame) -> DataFrame:
    """Per plate, the type and date of its last visit by (service_date, id).

    A grouped max of a struct: partial aggregation keeps one row per plate per
    task before the shuffle, so a car with very many visits costs no more.
    """
    v = visits.where(F.col("license_plate_number").isNotNull() & F.col("service_date").isNotNull())
    best = v.groupBy("license_plate_number").agg(
        F.max(F.struct("service_date", "id", "service_type")).alias("s"))
    return best.select("license_plate_number", "s.service_date", "s.id", "s.service_type")


def refresh_car_state(db) -> DataFrame:
    """Cars with latest service type and date brought up to date from the visit history."""
    return apply_car_state(db["cars"], latest_car_visits(db["service_history"]))


def issue_warranties(db) -> DataFrame:
    """Warranties the visits imply: one per (car, part, visit day) of a warrantied part.

    The expiry is the visit day plus the part's warranty months (clamped to
    month end). Comparing this with the recorded warranty table shows
    warranties that were never recorded or recorded with another expiry.
    """
    parts = (db["parts"].where(F.col("warranty").isNotNull()).select(
        F.col("id").alias("part_id"), F.col("warranty").alias("__months")))
    return (fitted_parts(db).join(parts, "part_id", "inner")
            .select("license_plate_number", "part_id", "service_date",
                    F.add_months(F.col("service_date"), F.col("__months"))
                    .alias("expiration_date")))


def business_days_between(start: Column, end: Column) -> Column:
    """Weekdays (Monday to Friday) in ``(start, end]``; 0 when end is not after start.

    Whole weeks give five each; the remaining days are checked one by one
    against the start's day of week (Spark numbers Sunday 1 to Saturday 7).
    """
    n = F.datediff(end, start)
    full_weeks = F.floor(n / 7)
    rest = n - full_weeks * 7
    dow = F.dayofweek(start)
    tail = F.size(F.filter(F.sequence(F.lit(1), F.greatest(rest, F.lit(1))),
                           lambda k: (k <= rest) & ~(((dow + k - 1) % 7 + 1).isin(1, 7))))
    return F.when(n > 0, (full_weeks * 5 + tail).cast("int")).otherwise(F.lit(0))


def late_order_notices(db, as_of=DEFAULT_ORDERS_AS_OF) -> DataFrame:
    """A notice for each part order delivered late, or still open past its promised date.

    Lateness is counted in business days from the promised date to the
    delivery (or to ``as_of`` for open orders), so an order that is late over a
    weekend only has 0. Exact resends count once.
    """
    o = db["part_orders"].distinct().where(F.col("expected_delivery_date").isNotNull())
    day = F.lit(as_of).cast("date")
    open_ = F.col("actual_delivery_date").isNull()
    until = F.coalesce(F.col("actual_delivery_date"), day)
    late = o.withColumn("business_days_late",
                        business_days_between(F.col("expected_delivery_date"), until))
    late = late.where(until > F.col("expected_delivery_date"))
    return late.select(
        F.col("id").alias("order_id"), "source_id", "destination_id", "expected_delivery_date",
        "actual_delivery_date", open_.alias("still_open"), "business_days_late",
        F.format_string("Order %s of %s %s from %s is %d business days late%s", F.col("id"),
                        F.coalesce(F.col("maker"), F.lit("")), F.coalesce(F.col("part"), F.lit("")),
                        F.coalesce(F.col("source_id"), F.lit("unknown source")),
                        F.col("business_days_late"),
                        F.when(open_, F.lit(" and not yet delivered")).otherwise(F.lit("")))
        .alias("order_message"))

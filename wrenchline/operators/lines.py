"""Expanding visits into catalogue service lines.

A visit's work is looked up in two small catalogue tables: ``service_steps``
names the basic services of each service type (maintenance steps for one
maker and model, repair steps for any car), and ``basic_services`` gives the
part, quantity, hours and labor type of a basic service on a maker and model.
Both are resolved once into a bridge keyed by (service_type, maker, model),
which is broadcast to the visit join so the large visit table is scanned and
shuffled only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchline.operators.sizing import deal_out
from wrenchline.operators.visits import distinct_visits

# Roughly, for the size of tasks.
LINES_PER_VISIT = 4
LINE_COLUMNS = ("basic_service", "part_id", "quantity", "required_hours", "labor_charge_type")


def service_bridge(steps: DataFrame, basic_services: DataFrame) -> DataFrame:
    """One row per (service_type, maker, model, step) with the step's basic-service details.

    A step applies when its maker and model are both null (any car) or both
    equal the basic service's maker and model.
    """
    s = steps.select("service_type", F.col("maker").alias("s_maker"),
                     F.col("model").alias("s_model"), "basic_service")
    b = basic_services.select(
        F.col("name").alias("basic_service"), "maker", "model", "part_id", "quantity",
        F.col("required_hours").cast("double").alias("required_hours"), "labor_charge_type")
    any_car = s.where(F.col("s_maker").isNull() & F.col("s_model").isNull())
    one_model = s.where(F.col("s_maker").isNotNull() & F.col("s_model").isNotNull())
    generic = any_car.join(b, "basic_service").drop("s_maker", "s_model")
    specific = one_model.join(
        b, (one_model.basic_service == b.basic_service) & (one_model.s_maker == b.maker)
        & (one_model.s_model == b.model)).select(
        "service_type", b.basic_service, "maker", "model", "part_id", "quantity",
        "required_hours", "labor_charge_type")
    return generic.unionByName(specific)


def visits_with_car(db, visits: DataFrame | None = None) -> DataFrame:
    """Distinct visits joined to their car's maker and model (exact plate match).

    Resends are removed after the join: plates are unique among cars, so the
    result is the same, and when the join shuffles visits by plate the
    distinct (whose columns include the plate) reuses that partitioning
    instead of shuffling the visit table a second time. The whole table is
    dealt to tasks of even size, which hold their visits to find the resends.
    """
    v = visits
    if v is None:
        v = db["service_history"].where(F.col("license_plate_number").isNotNull())
        v = deal_out(v, db["service_history"].count(), "license_plate_number")
    cars = db["cars"].select("license_plate_number", F.col("maker").alias("car_maker"),
                             F.col("model").alias("car_model"))
    joined = v.where(F.col("license_plate_number").isNotNull()).join(
        cars, "license_plate_number", "inner")
    return distinct_visits(joined)


def service_lines(db, visits: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (visit, matching catalogue step), nulls kept.

    Columns: service_id, service_type, maker, model, basic_service, part_id,
    quantity, required_hours (double), labor_charge_type, plus any visit
    columns named in ``keep``.
    """
    bridge = service_bridge(db["service_steps"], db["basic_services"])
    vc = visits_with_car(db, visits)
    lines = vc.join(
        bridge,
        (vc.service_type == bridge.service_type) & (vc.car_maker == bridge.maker)
        & (vc.car_model == bridge.model),
        "inner")
    return lines.select(
        vc.id.alias("service_id"), vc.service_type, F.col("car_maker").alias("maker"),
        F.col("car_model").alias("model"), *[bridge[c] for c in LINE_COLUMNS],
        *[vc[c] for c in keep])


def fitted_parts(db) -> DataFrame:
    """Distinct (license_plate_number, part_id, service_date) of all service lines with a date.

    Lines are dealt by car before repeated ones are sought, so each car's history stands in one task.
    """
    lines = service_lines(db, keep=("license_plate_number", "service_date")).select(
        "license_plate_number", "part_id", "service_date").where("part_id is not null and service_date is not null")
    return deal_out(lines, LINES_PER_VISIT * db["service_history"].count(), "license_plate_number").distinct()


def visit_hours(db, visits: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Total catalogue hours per visit, for visits with at least one line.

    Hours are summed per (service_type, maker, model) in the small bridge
    before the join, so the visit table is never fanned out into lines.
    """
    bridge = service_bridge(db["service_steps"], db["basic_services"])
    per_type = (bridge.groupBy("service_type", "maker", "model").agg(
            F.sum("required_hours").alias("hours")))
    vc = visits_with_car(db, visits)
    j = vc.join(
        per_type,
        (vc.service_type == per_type.service_type) & (vc.car_maker == per_type.maker)
        & (vc.car_model == per_type.model), "inner")
    return j.select(vc.id.alias("service_id"), "hours", *[vc[c] for c in keep])


def part_use(db, visits: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Service lines with a part, counted per (``keep``..., part_id) without expanding visits.

    Visits are first counted per (``keep``..., service_type, maker, model), a
    small table whatever the data volume (partial aggregation before the
    shuffle). The catalogue gives, per (service_type, maker, model, part), the
    lines per visit and their summed quantity; multiplying and summing gives
    ``lines`` and ``units`` (null when every quantity is null), exactly as
    counting the expanded lines would.
    """
    vc = visits_with_car(db, visits)
    mix = vc.groupBy(*keep, "service_type", F.col("car_maker").alias("maker"),
                     F.col("car_model").alias("model")).agg(F.count("*").alias("__visits"))
    per_visit = (service_bridge(db["service_steps"], db["basic_services"])
        .where(F.col("part_id").isNotNull())
        .groupBy("service_type", "maker", "model", "part_id")
        .agg(F.count("*").alias("__lines"), F.sum("quantity").alias("__units")))
    j = mix.join(per_visit, ["service_type", "maker", "model"], "inner")
    return j.groupBy(*keep, "part_id").agg(
        F.sum(F.col("__visits") * F.col("__lines")).alias("lines"),
        F.sum(F.col("__visits") * F.col("__units")).alias("units"))

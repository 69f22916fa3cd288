"""Edge cases of the shared operators and queries on small hand-built tables."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import make_db
from wrenchline.functions.clock import clock_text, end_seconds
from wrenchline.plans import reports, retrieval, validation

D = dt.date


def visit(id, plate, type_, day, customer="C1", center="S0001", start=8 * 3600,
          mechanic="Ann Lee"):
    return dict(id=id, license_plate_number=plate, service_type=type_, service_date=day,
                customer_id=customer, service_center_id=center, starting_time=start,
                mechanic_name=mechanic, recorded_at=dt.datetime(2020, 1, 1))


def car(plate, customer="C1", maker="Mk", model="Md", latest=None, mileage=1000):
    return dict(license_plate_number=plate, maker=maker, model=model, customer_id=customer,
                latest_service_type=latest, last_recorded_mileage=mileage)


CATALOGUE = dict(
    service_types=[dict(derived_type="A", base_type="Maintenance"),
                   dict(derived_type="Broken light", base_type="Repair")],
    service_steps=[dict(service_type="A", maker="Mk", model="Md", basic_service="Oil"),
                   dict(service_type="Broken light", basic_service="Lamp")],
    basic_services=[
        dict(name="Oil", maker="Mk", model="Md", labor_charge_type="low", required_hours=0.5,
             part_id="P0001", quantity=2),
        dict(name="Lamp", maker="Mk", model="Md", labor_charge_type="high", required_hours=1.0,
             part_id="P0002", quantity=1)],
    parts=[dict(id="P0001", name="Oil", maker="Mk", price=10, warranty=None),
           dict(id="P0002", name="Lamp", maker="Mk", price=100, warranty=12)],
    customers=[dict(id="C1", name="Ann"), dict(id="C2", name="Bob")],
)


def test_end_time_wraps_at_midnight(spark):
    df = spark.createDataFrame([(23 * 3600 + 1800, 1.25), (None, 1.0), (3600, None)],
                               "s int, h double")
    got = [r[0] for r in df.select(clock_text(end_seconds(F.col("s"), F.col("h")))).collect()]
    assert got == ["00:45:00", None, None]


def test_missing_service_one_row_per_car_and_null_plate_empties(spark):
    db = make_db(spark, cars=[car("AAA-1111"), car("AAA-2222"), car("AAA-3333", "C2")],
                 service_history=[visit("H0001", "AAA-3333", "A", D(2020, 1, 1), "C2")],
                 **CATALOGUE)
    rows = sorted(tuple(r) for r in retrieval.customers_missing_service(db).collect())
    assert rows == [("C1", "Ann"), ("C1", "Ann")]
    db2 = make_db(spark, cars=[car("AAA-1111")],
                  service_history=[visit("H0002", None, "A", D(2020, 1, 1))], **CATALOGUE)
    assert retrieval.customers_missing_service(db2).count() == 0


def test_unserviced_car_needs_empty_string(spark):
    db = make_db(spark, cars=[car("AAA-1111", latest=""), car("AAA-2222", latest=None),
                              car("AAA-3333", latest=" ")], **CATALOGUE)
    assert retrieval.customers_with_unserviced_car(db).count() == 1


def test_best_stock_prefers_short_window_then_stock(spark):
    inv = [dict(maker="Mk", part_id="P0001", service_center_id="S1", delivery_window=1,
                current_quantity=5),
           dict(maker="Mk", part_id="P0001", service_center_id="S2", delivery_window=3,
                current_quantity=500),
           dict(maker="Mk", part_id="P0001", service_center_id="S3", delivery_window=None,
                current_quantity=900),
           dict(maker="Mk", part_id="P0001", service_center_id="S4", delivery_window=1,
                current_quantity=7)]
    db = make_db(spark, center_inventory=inv, **CATALOGUE)
    got = [r.service_center_id for r in retrieval.best_stock_source(db, "Oil").collect()]
    assert got == ["S4"]


def test_busiest_mechanics_any_center_vs_own_center(spark):
    visits = ([visit(f"H10{i}", "AAA-1111", "Broken light", D(2020, 1, i + 1), center="X",
                     mechanic="Ann") for i in range(5)]
              + [visit(f"H20{i}", "AAA-1111", "Broken light", D(2020, 2, i + 1), center="X",
                       mechanic="Bob") for i in range(3)]
              + [visit(f"H30{i}", "AAA-1111", "Broken light", D(2020, 3, i + 1), center="Y",
                       mechanic="Cy") for i in range(3)])
    db = make_db(spark, cars=[car("AAA-1111")], service_history=visits, **CATALOGUE)
    assert retrieval.busiest_mechanics(db).count() == 3
    assert retrieval.busiest_mechanic_per_center(db).count() == 2


def test_weekly_hours_split_sunday_and_monday(spark):
    visits = [visit("H0001", "AAA-1111", "A", D(2024, 6, 9)),
              visit("H0002", "AAA-1111", "A", D(2024, 6, 10))]
    db = make_db(spark, cars=[car("AAA-1111")], service_history=visits, **CATALOGUE)
    weeks = reports.weekly_hours(db).collect()
    assert len(weeks) == 2


def test_mileage_counts_each_visit_of_latest_type(spark):
    db = make_db(spark, cars=[car("AAA-1111", latest="A", mileage=100),
                              car("AAA-2222", latest="A", mileage=400)],
                 service_history=[visit("H0001", "AAA-1111", "A", D(2020, 1, 1)),
                                  visit("H0002", "AAA-1111", "A", D(2020, 2, 1)),
                                  visit("H0003", "AAA-2222", "A", D(2020, 2, 1))], **CATALOGUE)
    assert reports.avg_mileage_by_service(db).first().average_recorded_mileage == 200.0


def test_warrantied_repairs_boundaries(spark):
    end = D(2016, 11, 6)
    visits = [visit("H0001", "AAA-1111", "Broken light", end),
              visit("H0002", "AAA-1111", "Broken light", D(2016, 1, 5))]
    warranty = [dict(license_plate_number="AAA-1111", part_id="P0002", service_date=end,
                     expiration_date=D(2017, 11, 6)),
                dict(license_plate_number="AAA-1111", part_id="P0002",
                     service_date=D(2016, 1, 5), expiration_date=D(2016, 10, 6))]
    db = make_db(spark, cars=[car("AAA-1111")], service_history=visits,
                 warranty_history=warranty, **CATALOGUE)
    got = [(r.service_date, r.part_id) for r in reports.warrantied_repairs(db, end).collect()]
    assert got == [(D(2016, 1, 5), "P0002")]


def test_key_checks_treat_null_parts_as_passing_references(spark):
    db = make_db(spark, service_steps=[dict(service_type="A", maker=None, model="Md",
                                            basic_service="Oil")],
                 service_types=[dict(derived_type="A", base_type="Maintenance")])
    fk = validation.check_foreign_keys(db).where("table_name = 'service_steps'")
    assert fk.count() == 0
    strict = validation.check_required_fields(db, strict=True).where(
        "table_name = 'service_types'")
    assert strict.count() == 0


def test_required_group_fails_only_when_all_null(spark):
    db = make_db(spark, parts=[dict(id="P0001", name=None, price=5),
                               dict(id="P0002", name=None, price=None)])
    got = validation.check_required_fields(db, tables=["parts"]).collect()
    assert [r.row_key for r in got] == [["P0002"]]
    strict = validation.check_required_fields(db, strict=True, tables=["parts"]).count()
    assert strict == 3


def test_manager_pay_rule_and_own_row(spark):
    staff = [dict(id="100000001", name="M", email_address="m@crew.example",
                  phone_number="555-555-5555", service_center_id="S1", role="Manager",
                  compensation=-5),
             dict(id="100000002", name="K", email_address="k@crew.example",
                  phone_number="5555555555", service_center_id="S1", role="Mechanics",
                  compensation=-5)]
    db = make_db(spark, employees=staff)
    got = [(r.row_key[0], r.rule) for r in validation.validate_employees(db).collect()]
    assert got == [("100000002", "negative_pay")]


def test_first_rule_only_for_parts(spark):
    db = make_db(spark, parts=[dict(id="X1", name="a", price=-1, warranty=-1)])
    got = [r.rule for r in validation.validate_parts(db).collect()]
    assert got == ["id_format"]


def test_warranty_month_end_clamp(spark):
    db = make_db(spark, parts=[dict(id="P0001", name="a", price=1, warranty=1)],
                 service_history=[visit("H0001", "AAA-1111", "A", D(2021, 1, 31))],
                 warranty_history=[dict(license_plate_number="AAA-1111", part_id="P0001",
                                        service_date=D(2021, 1, 31),
                                        expiration_date=D(2021, 2, 28))])
    assert validation.validate_warranties(db).count() == 0


def test_location_distributor_and_notice_rules(spark):
    db = make_db(spark, service_centers=[dict(id="S0001"), dict(id="X1")],
                 part_orders=[dict(id="O0001", source_id="D0007", destination_id="S0001"),
                              dict(id="O0002", source_id="Q12", destination_id=None)])
    got = sorted((r.table_name, r.rule) for r in validation.validate_locations(db).collect())
    assert got == [("part_orders", "source_id_format"), ("service_centers", "location_format")]
    stock = [("Mk", "P0001", "D0001", -1), ("Mk", "P0001", "D0001", None), ("Mk", "P0009", "D0001", 2),
             ("Mk", "P0001", "D0009", 2)]
    db = make_db(spark, distributors=[("D0001", "One")], parts=[dict(id="P0001")], distributor_inventory=stock)
    assert sorted((r.rule, r.value) for r in validation.validate_distributor_stock(db).collect()) == [
        ("missing_distributors", "D0009"), ("missing_parts", "P0009"), ("negative_window", "-1")]
    notices = spark.createDataFrame(
        [("xN0001", None, "late", "S0001"), ("M1", None, None, "S9"), ("N0002", None, None, None), ("N0003", None, "", "S9"),
         ("N0004", None, "late", None)],
        "id string, starting_date date, order_message string, service_center_id string")
    centers = make_db(spark, service_centers=[dict(id="S0001")])["service_centers"]
    assert {(r.row_key[0], r.rule, r.value) for r in validation.notification_rules(notices, centers).collect()} == {
        ("M1", "id_format", "M1"), ("N0002", "required_missing", None), ("N0003", "missing_service_centers", "S9")}


def test_shuffle_partitions_follow_input_size():
    from wrenchline.session import cluster_conf, shuffle_partitions_for
    assert shuffle_partitions_for(10, 8) == 8
    assert shuffle_partitions_for(10 * 1024 ** 3, 64) == 80
    assert shuffle_partitions_for(100 * 10 ** 12, 4000) == 93133
    assert cluster_conf(10, 8)["spark.sql.shuffle.partitions"] == "8"

"""Results worked out by hand on a few rows; all people and orders are made up for the tests."""

import datetime as dt

from helpers import make_db
from test_plans import plan_text

from wrenchline.operators import sizing
from wrenchline.plans import analytics, changes, reports, retrieval, validation


def test_an_order_late_over_a_weekend_gets_a_notice_with_no_business_days(spark):
    friday, sunday = dt.date(2024, 3, 1), dt.date(2024, 3, 3)
    order = {"id": "O000000000001", "expected_delivery_date": friday, "part": "Belt", "maker": "Ada", "source_id": "D0001"}
    db = make_db(spark, part_orders=[order | {"actual_delivery_date": sunday},
                                     order | {"id": "O000000000002", "actual_delivery_date": friday}])
    got = [(r.order_id, r.business_days_late) for r in analytics.late_order_notices(db).collect()]
    assert got == [("O000000000001", 0)]


def test_a_stored_manager_blocks_a_new_one_with_a_smaller_id(spark):
    person = {"name": "Kim", "service_center_id": "S0001", "role": "Manager", "email_address": "kim@crew.example",
              "phone_number": "111-222-3333", "compensation": 1}
    db = make_db(spark, employees=[person | {"id": "500000000"}])
    new = make_db(spark, employees=[person | {"id": "100000000"}, person | {"id": "100000001", "service_center_id": "S0002"},
                                    person | {"id": "100000002", "service_center_id": "S0002"}])
    broken = validation.employee_rules(new["employees"], db["employees"]).where("broken.rule = 'second_manager'")
    assert broken.count() == 2


def values(df):
    return sorted(tuple(r) for r in df.collect())


def test_counts_of_visits_parts_and_models(spark):
    monday, tuesday = dt.date(2024, 3, 4), dt.date(2024, 3, 5)
    visit = {"license_plate_number": "AAA-1111", "service_type": "Noise", "service_date": monday, "service_center_id": "S0001"}
    db = make_db(
        spark, service_types=[("Noise", "Repair"), ("A", "Maintenance")],
        cars=[{"license_plate_number": p, "maker": "Mk", "model": m, "latest_service_type": "Noise", "last_recorded_mileage": n}
              for p, m, n in (("AAA-1111", "One", 100), ("BBB-2222", "Two", 400), ("CCC-3333", "Three", None))],
        service_steps=[{"service_type": "Noise", "basic_service": s} for s in ("Belt", "Lamp")],
        basic_services=[{"name": s, "maker": "Mk", "model": "One", "part_id": p} for s, p in (("Belt", "P1"), ("Lamp", "P2"))],
        parts=[{"id": "P1", "name": "Belt", "maker": "Mk"}, {"id": "P2", "name": "Lamp", "maker": "Mk"}],
        service_history=[visit | {"id": "H1"}, visit | {"id": "H1"}, visit | {"id": "H2", "license_plate_number": None},
                         visit | {"id": "H3", "service_date": tuesday}, visit | {"id": "H4", "service_date": tuesday},
                         visit | {"id": "H5", "license_plate_number": "BBB-2222", "service_center_id": "S0002"},
                         visit | {"id": "H6", "license_plate_number": "BBB-2222", "service_type": "A"}])
    # Three visits of the first car with both parts each: the parts tie.
    assert values(retrieval.most_used_parts(db)) == [("Belt", "Mk", 3), ("Lamp", "Mk", 3)]
    assert values(retrieval.most_repaired_models(db)) == [("Mk", "One", 3)]
    # On Monday two visits with a plate, on Tuesday two.
    assert values(reports.avg_daily_cars(db)) == [("S0001", 2.0), ("S0002", 1.0)]
    assert values(reports.avg_mileage_by_center(db)) == [("S0001", "Noise", 100.0), ("S0002", "Noise", 400.0)]


def broken(df):
    return sorted((r.row_key[0], r.rule, r.value) for r in df.collect())


def test_business_rules_name_the_first_broken_one(spark):
    order = {"part": "Belt", "maker": "Mk", "quantity": 1}
    db = make_db(
        spark, service_centers=[{"id": "S1", "telephone_number": "1-555-010-0000"}, {"id": "S2", "telephone_number": "555"}, {"id": "S3"}],
        customers=[{"id": "0001", "email_address": "a@b.example", "phone_number": "5550100000"}, {"id": "12"},
                   {"id": "0003", "email_address": "none", "phone_number": "1"}, {"id": "0004", "phone_number": "1"},
                   {"id": "0005", "email_address": "a@b.example"}, {"id": "0006", "email_address": "A@b.example"}],
        cars=[{"license_plate_number": "AAA-1111", "manufacture_year": 1886, "last_recorded_mileage": 0},
              {"license_plate_number": "AAA 1111", "manufacture_year": 1}, {"license_plate_number": "BBB-1111", "manufacture_year": 2023},
              {"license_plate_number": "CCC-1111", "last_recorded_mileage": -1}],
        employees=[{"id": "100000001", "name": "Bo Kim"}], parts=[{"id": "P0001", "name": "Belt", "maker": "Mk"}],
        service_history=[{"id": "H0001", "mechanic_name": "Bo Kim"}, {"id": "H1", "mechanic_name": "Al"},
                         {"id": "H0002", "mechanic_name": "bo kim"}, {"id": "H0003"}],
        part_orders=[order | {"id": "O0001"}, order | {"id": "O1", "quantity": 0}, order | {"id": "O0002", "part": "Lamp"},
                     order | {"id": "O0003", "quantity": 0}, order | {"id": "O0004", "quantity": None}],
        center_inventory=[("Mk", p, "S1", *numbers) for p, numbers in (
            ("P1", (0, 0, 0, 1)), ("P2", (-1, -1, 0, 1)), ("P3", (-1, 0, 0, 0)), ("P4", (-1, None, None, None)))],
        service_types=[("A", "Maintenance"), ("Noise", "Repair")],
        basic_services=[{"name": "Belt", "labor_charge_type": "mid"}, {"name": "Lamp", "required_hours": -1.0, "quantity": -1}],
        service_steps=[{"service_type": "A", "basic_service": "Belt"}, {"service_type": "Noise", "basic_service": "Belt"},
                       {"service_type": "Noise", "maker": "Mk", "basic_service": "Lamp"}],
        customer_passwords=[("0001", "made-up!pass$"), ("0003", "short"), ("0009", "made-up!pass"), ("0004", None)],
        employee_passwords=[("100000001", "pa$$")])
    assert broken(validation.validate_service_centers(db)) == [("S2", "phone_format", "555")]
    assert broken(validation.validate_customers(db)) == [("0003", "email_format", "none"), ("0004", "phone_format", "1"),
                                                         ("12", "id_format", "12")]
    assert broken(validation.check_unique_emails(db)) == [(i, "duplicate_email", "a@b.example") for i in ("0001", "0005")]
    assert broken(validation.validate_cars(db)) == [("AAA 1111", "plate_format", "AAA 1111"), ("BBB-1111", "year_range", "2023"),
                                                    ("CCC-1111", "negative_mileage", "-1")]
    assert {x[:2] for x in broken(validation.validate_visits(db))} == {
        ("H0002", "unknown_mechanic"), ("H0003", "unknown_mechanic"), ("H1", "id_format")}
    assert broken(validation.validate_orders(db)) == [("O0002", "unknown_part", "Mk|Lamp"), ("O0003", "quantity", "0"),
                                                      ("O1", "id_format", "O1")]
    assert {(r.row_key[1], r.rule) for r in validation.validate_center_inventory(db).collect()} == {
        ("P2", "negative_quantity"), ("P3", "minimum_order"), ("P4", "negative_window")}
    assert sorted((r.table_name, r.row_key[0], r.rule) for r in validation.validate_catalogue(db).collect()) == [
        ("basic_services", "Belt", "labor_type"), ("basic_services", "Lamp", "negative_hours"),
        ("service_steps", "A", "base_type"), ("service_steps", "Noise", "base_type")]
    assert broken(validation.validate_credentials(db)) == [
        ("0003", "password_format", "5"), ("0004", "required_missing", None), ("0009", "missing_customers", "0009"),
        ("100000001", "password_format", "4")]
    # The audit repeats every finding once.
    found = validation.audit_tables(db)
    assert found.where("rule = 'password_format'").count() == 2 and found.count() == found.distinct().count()


def test_large_tables_are_checked_in_even_shares(spark, monkeypatch):
    # All rows are made up for the test, repeated, null and unknown values included.
    db = make_db(
        spark, service_centers=[{"id": "S0001"}],
        customers=[{"id": f"{i:04}", "email_address": f"c{i % 9}@b.example" if i % 5 else None, "service_center_id": f"S000{i % 2}"}
                   for i in range(12)] + [{"id": "0003"}],
        cars=[{"license_plate_number": f"AAA-{i % 10:04}", "customer_id": f"{i:04}" if i % 4 else None} for i in range(15)],
        customer_passwords=[(f"{i:04}", "made-up!pass") for i in range(8, 16)] + [(None, "made-up!pass")])

    checks = (validation.check_primary_keys, validation.check_unique_emails, validation.check_foreign_keys,
              validation.validate_credentials)
    whole = [sorted(map(str, check(db).collect())) for check in checks]
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 4)
    for check, rows in zip(checks, whole):
        shared = check(db)
        assert "REPARTITION_BY_NUM" in plan_text(shared) and sorted(map(str, shared.collect())) == rows != []


def test_orders_are_placed_or_refused_as_a_batch(spark):
    order = {"part": "Belt", "maker": "Mk", "quantity": 1, "destination_id": "S0001", "source_id": "D0001"}
    db = make_db(spark, parts=[{"id": "P0001", "name": "Belt", "maker": "Mk"}], service_centers=[{"id": "S0001"}],
                 part_orders=[order | {"id": "O0001"}])
    rows = {"O0002": {}, "O0001": {}, "X": {}, "O0003": {"part": "Lamp"}, "O0004": {"quantity": 0},
            "O0005": {"destination_id": "S0009"}, "O0006": {"source_id": "somewhere"}}
    batch = make_db(spark, part_orders=[order | {"id": i} | odd for i, odd in rows.items()])["part_orders"]
    refused = changes.place_orders(db, batch)
    assert {r.id: r.rule for r in refused.report.collect()} == {
        "O0002": None, "O0001": "duplicate_key", "X": "id_format", "O0003": "unknown_part", "O0004": "quantity",
        "O0005": "missing_service_centers", "O0006": "unknown_source"}
    assert not refused.accepted and refused.tables["part_orders"].count() == 1
    placed = changes.place_orders(db, batch.where("id = 'O0002'"))
    assert placed.accepted and placed.tables["part_orders"].count() == 2

"""Batch changes: accept, reject and quarantine paths; deletes with cascade and blockers."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import make_db
from wrenchline.jobs import store_change
from wrenchline.plans import changes, validation

D = dt.date

BASE = dict(
    service_centers=[dict(id="S0001", name="North"), dict(id="S0002", name="South")],
    employees=[dict(id="100000001", name="Ann Lee", email_address="ann@crew.example",
                    phone_number="555-555-0001", service_center_id="S0001", role="Manager",
                    compensation=10),
               dict(id="100000002", name="Bo Kim", email_address="bo@crew.example",
                    phone_number="5555550002", service_center_id="S0001", role="Mechanics",
                    compensation=10)],
    customers=[dict(id="0001", name="Cy", email_address="cy@a.example",
                    phone_number="555-555-1000", service_center_id="S0001")],
    cars=[dict(license_plate_number="AAA-1111", maker="Mk", model="Md", customer_id="0001")],
    service_types=[dict(derived_type="A", base_type="Maintenance")],
    parts=[dict(id="P0001", name="Oil", maker="Mk", price=10, warranty=12),
           dict(id="P0002", name="Lamp", maker="Mk", price=5, warranty=None)],
    basic_services=[dict(name="Oil change", maker="Mk", model="Md", labor_charge_type="low",
                         required_hours=0.5, part_id="P0001", quantity=1)],
    center_inventory=[dict(maker="Mk", part_id="P0002", service_center_id="S0002",
                           current_quantity=3)],
    warranty_history=[dict(license_plate_number="AAA-1111", part_id="P0002",
                           service_date=D(2020, 1, 1), expiration_date=D(2021, 1, 1))],
    service_history=[dict(id="H0001", license_plate_number="AAA-1111", service_type="A",
                          service_date=D(2020, 1, 1), customer_id="0001",
                          service_center_id="S0001", starting_time=3600,
                          mechanic_name="Bo Kim")],
)


def visits(spark, *rows):
    db = make_db(spark, service_history=list(rows))
    return db["service_history"]


def new_visit(id, mechanic="Bo Kim", plate="AAA-1111"):
    return dict(id=id, license_plate_number=plate, service_type="A", service_date=D(2021, 1, 1),
                customer_id="0001", service_center_id="S0001", starting_time=3600,
                mechanic_name=mechanic)


def test_schedule_accepts_clean_batch(spark):
    db = make_db(spark, **BASE)
    res = changes.schedule_services(db, visits(spark, new_visit("H0002"), new_visit("H0003")))
    assert res.accepted
    assert res.tables["service_history"].count() == 3
    assert all(r.accepted and r.rule is None for r in res.report.collect())


def test_schedule_one_bad_row_rejects_all_or_is_quarantined(spark):
    db = make_db(spark, **BASE)
    batch = visits(spark, new_visit("H0002"), new_visit("H0001"), new_visit("H0004", "Nobody"),
                   new_visit("H0005", plate="ZZZ-0000"))
    res = changes.schedule_services(db, batch)
    rules = {r.id: r.rule for r in res.report.collect()}
    assert rules == {"H0002": None, "H0001": "duplicate_key", "H0004": "unknown_mechanic",
                     "H0005": "missing_cars"}
    assert not res.accepted and res.tables["service_history"].count() == 1
    q = changes.schedule_services(db, batch, mode=changes.QUARANTINE)
    assert q.tables["service_history"].count() == 2
    assert {r.id for r in q.report.collect() if r.accepted} == {"H0002"}


def test_customer_profile_update_and_email_clash(spark):
    db = make_db(spark, **{**BASE, "customers": BASE["customers"] + [
        dict(id="0002", name="Di", email_address="di@a.example", service_center_id="S0002")]})
    ok = changes.update_customer_profiles(db, spark.createDataFrame(
        [("0001", "Cy Two", None, "cy2@a.example", "5555551234"),
         ("9999", "Ghost", None, None, None)],
        "id string, name string, address string, email_address string, phone_number string"))
    assert ok.accepted
    rows = {r.id: r for r in ok.tables["customers"].collect()}
    assert rows["0001"].name == "Cy Two" and rows["0001"].service_center_id == "S0001"
    assert set(rows) == {"0001", "0002"}
    clash = changes.update_customer_profiles(db, spark.createDataFrame(
        [("0001", "Cy", None, "di@a.example", None)],
        "id string, name string, address string, email_address string, phone_number string"))
    assert not clash.accepted
    assert [r.rule for r in clash.report.collect()] == ["duplicate_email"]


def test_passwords_never_echo_secrets(spark):
    # Made-up credentials for the test.
    creds = spark.createDataFrame([("100000001", "old-secret-1")], "id string, password string")
    new = spark.createDataFrame([("100000001", "no spaces allowed")], "id string, password string")
    _, violations, ok = changes.update_passwords(creds, new, "employee")
    assert not ok
    assert all("spaces" not in (r.value or "") for r in violations.collect())


def test_add_employees_second_manager_rejected(spark):
    db = make_db(spark, **BASE)
    staff = make_db(spark, employees=[dict(
        id="100000003", name="Eve", email_address="eve@crew.example",
        phone_number="555-555-0003", service_center_id="S0001", role="Manager",
        compensation=1)])["employees"]
    # Made-up credential for the test.
    pw = spark.createDataFrame([("100000003", "secret-pass-1")], "employee_id string, password string")
    res = changes.add_employees(db, staff, pw)
    assert not res.accepted
    assert {r.rule for r in res.report.collect()} >= {"second_manager"}


def test_delete_cascades_and_blocks(spark):
    db = make_db(spark, **BASE)
    keys = spark.createDataFrame([("P0002",), ("P9999",)], "id string")
    res = changes.delete_with_cascade(db, "parts", keys)
    assert res.accepted
    removed = sorted((r.table_name, tuple(r.row_key)) for r in res.report.collect())
    assert removed == [("center_inventory", ("Mk", "P0002", "S0002")), ("parts", ("P0002",)),
                       ("warranty_history", ("AAA-1111", "P0002", "2020-01-01"))]
    assert res.tables["center_inventory"].count() == 0
    blocked_keys = spark.createDataFrame([("P0001",)], "id string")
    blockers = changes.delete_blockers(db, "parts", blocked_keys).collect()
    assert [(r.table_name, r.rule) for r in blockers] == [("basic_services", "blocks_parts")]
    assert not changes.delete_with_cascade(db, "parts", blocked_keys).accepted


def test_append_validated_runs_table_rules(spark):
    db = make_db(spark, **BASE)
    rows = make_db(spark, parts=[dict(id="BAD", name="x", price=1),
                                 dict(id="P0003", name="y", price=2)])["parts"]
    res = changes.append_validated(db, "parts", rows, mode=changes.QUARANTINE)
    got = {r.id: (r.rule, r.accepted) for r in res.report.collect()}
    assert got == {"BAD": ("id_format", False), "P0003": (None, True)}
    assert validation.check_primary_keys(res.tables, ["parts"]).count() == 0


def test_taken_emails_and_null_keys_get_their_own_rule(spark):
    db = make_db(spark, **BASE)
    rows = make_db(spark, customers=[
        dict(id="0002", name="Di", email_address="cy@a.example"), dict(id="0003", name="Ed", email_address="ed@a.example"),
        dict(name="Flo"), dict(name="Gus"), dict(id="0001", name="Hal"),
        dict(id="0004", name="Ida", service_center_id="S0009")])["customers"]
    res = changes.append_validated(db, "customers", rows, mode=changes.QUARANTINE)
    assert sorted((r.id or "", r.rule or "") for r in res.report.collect()) == [
        ("", "null_key"), ("", "null_key"), ("0001", "duplicate_key"), ("0002", "duplicate_email"), ("0003", ""),
        ("0004", "missing_service_centers")]


def test_changes_are_stored_whether_accepted_or_not(spark):
    db = make_db(spark, **BASE)
    batch = visits(spark, new_visit("H0002"), new_visit("bad"))
    for mode, stored in ((changes.REJECT, 1), (changes.QUARANTINE, 2)):
        folder = store_change(changes.schedule_services(db, batch, mode), spark, "visits")
        assert spark.read.parquet(f"{folder}/service_history.parquet").count() == stored
        assert [(r.id, r.rule) for r in spark.read.parquet(f"{folder}/rejected").collect()] == [("bad", "id_format")]


def test_customers_register_with_passwords_and_can_replace_them(spark):
    # Made-up passwords for the test.
    db = make_db(spark, **BASE, customer_passwords=[("0001", "old-secret"), ("0007", "left-over")])
    batch = spark.createDataFrame(
        [("0007", "A", "a@a.example", "new-secret"), ("0008", "B", "b@a.example", "short"),
         ("0009", "C", "c@a.example", "new-secret")], "id string, name string, email_address string, password string")
    for c in ("address", "phone_number", "service_center_id"):
        batch = batch.withColumn(c, F.lit(None).cast("string"))
    res = changes.register_customers(db, batch)
    assert {r.id: r.rule for r in res.report.collect()} == {
        "0007": "duplicate_id", "0008": "password_format", "0009": None}
    assert "password" not in res.rejected.columns
    stored = res.tables["customer_passwords"]
    change = spark.createDataFrame([("0001", "a b"), ("0009", "other-secret"), ("0099", "other-secret")],
                                   "customer_id string, password string")
    new, report, rejected = changes.replace_customer_passwords(stored, change)
    assert {r.customer_id: (r.replaced, r.password_length) for r in report.collect()} == {
        "0001": (False, 10), "0007": (False, 9), "0009": (True, 12)}
    assert {r.customer_id: r.password for r in new.collect()}["0009"] == "other-secret"
    assert [tuple(r) for r in rejected.collect()] == [("0001", "password_format")]


def test_stored_repair_steps_offered_again_are_duplicates(spark):
    """Repair steps apply to any car: maker and model are null, and null equals null in their key."""
    repair = dict(service_type="Noise", basic_service="Oil change")
    one_model = dict(service_type="A", maker="Mk", model="Md", basic_service="Oil change")
    look_alikes = [dict(repair, maker="-", model="-"), dict(repair, maker="", model="")]
    types = BASE["service_types"] + [dict(derived_type="Noise", base_type="Repair Maintenance"),
                                       dict(derived_type="Rattle", base_type="Repair")]
    db = make_db(spark, **{**BASE, "service_types": types, "service_steps": [repair, one_model]})
    again = make_db(spark, service_steps=[repair, one_model, *look_alikes])["service_steps"]
    res = changes.append_validated(db, "service_steps", again, mode=changes.QUARANTINE)
    rules = {(r.service_type, r.maker): r.rule for r in res.report.collect()}
    assert rules == {("Noise", None): "duplicate_key", ("A", "Mk"): "duplicate_key",
                     ("Noise", "-"): "missing_basic_services", ("Noise", ""): "missing_basic_services"}
    assert validation.check_primary_keys(res.tables, ["service_steps"]).count() == 0
    twice = db["service_steps"].where("maker is null").withColumn("service_type", F.lit("Rattle"))
    res = changes.append_validated(db, "service_steps", twice.unionByName(twice), mode=changes.QUARANTINE)
    assert [r.rule for r in res.report.collect()] == ["duplicate_key"] * 2


def test_steps_with_a_null_maker_can_be_deleted_by_key(spark):
    steps = [dict(service_type="A", basic_service="Oil change"),
             dict(service_type="A", maker="Mk", model="Md", basic_service="Oil change")]
    db = make_db(spark, **{**BASE, "service_steps": steps})
    res = changes.delete_with_cascade(db, "service_steps", db["service_steps"].where("maker is null"))
    assert [r.maker for r in res.tables["service_steps"].collect()] == ["Mk"]


def test_few_values_are_looked_up_without_a_shuffle(spark):
    batch = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "id string")
    marked = changes._mark(batch, "id", spark.createDataFrame([("b",)], "id string"), "hit")
    assert sorted(tuple(r) for r in marked.fillna("").collect()) == [("", False), ("a", False), ("b", True), ("b", True)]
    assert "hashpartitioning" not in spark._jvm.PythonSQLUtils.explainString(marked._jdf.queryExecution(), "simple")

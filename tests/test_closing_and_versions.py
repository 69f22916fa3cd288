"""Closed months and table changes on small made-up tables."""

import datetime as dt
from collections import Counter

import pytest

from helpers import make_db
from wrenchline.plans import closing, versions

MONTH = dt.date(2024, 12, 1)


def test_a_month_closes_once_and_as_a_whole(spark, tmp_path):
    visit = dict(license_plate_number="AAA", service_type="Fix", service_center_id="S1")
    db = make_db(
        spark, cars=[dict(license_plate_number="AAA", maker="Mk", model="Md")],
        service_steps=[dict(service_type="Fix", basic_service="Belt")],
        parts=[dict(id="P1", name="Belt", maker="Mk", price=10, warranty=2)],
        basic_services=[dict(name="Belt", maker="Mk", model="Md", labor_charge_type="low", required_hours=1.0,
                             part_id="P1", quantity=2)],
        service_history=[visit | dict(id="H1", service_date=dt.date(2024, 12, 1)),
                         visit | dict(id="H2", service_date=dt.date(2024, 12, 31)),
                         visit | dict(id="H3", service_date=dt.date(2025, 1, 1))],
        center_inventory=[dict(maker="Mk", part_id="P1", service_center_id="S1", current_quantity=3,
                               minimum_inventory_threshold=0),
                          dict(maker="Mk", part_id="P1", service_center_id="S2", minimum_inventory_threshold=0)])
    report = closing.close_month(db, str(tmp_path), MONTH)
    # The belt of the first day still has its warranty on the last.
    assert {tuple(r) for r in report.collect()} == {("S1", 2, 2, 120.0, 4, 1), ("S2", 0, 0, 0.0, 0, 0)}
    after = closing.closed_tables(db, str(tmp_path), MONTH)
    assert {r.expiration_date for r in after["warranty_history"].collect()} == {dt.date(2025, 2, 1), dt.date(2025, 2, 28)}
    assert {r.service_center_id: r.current_quantity for r in after["center_inventory"].collect()} == {"S1": -1, "S2": None}
    with pytest.raises(ValueError, match="closed already"):
        closing.close_month(db, str(tmp_path), MONTH)


def test_changes_bring_a_copy_to_the_new_version(spark):
    old = [("1", "a", None), ("2", "b", ""), ("3", "c", "x"), ("3", "c", "x"), ("4", "d", "x")]
    new = [("5", "a", None), ("3", "c", "x"), ("2", "b", None), ("4", None, "y")]
    was, now = (make_db(spark, customers=[dict(id=i, name=n, address=a) for i, n, a in rows])["customers"]
                for rows in (old, new))
    found = versions.table_changes(was, now, "customers")
    assert {(r.row_key, r.change, tuple(r.changed_columns or [])) for r in found.collect()} == {
        ("1", "deleted", ()), ("5", "inserted", ()), ("2", "changed", ("address",)), ("4", "changed", ("name", "address"))}
    followed = versions.apply_changes(was, found, "customers").distinct()
    assert Counter(followed.collect()) == Counter(now.collect())
    assert versions.table_changes(was, was, "customers").count() == 0
    back = Counter(r.change for r in versions.table_changes(now, was, "customers").collect())
    assert back == Counter(deleted=1, inserted=1, changed=2)

"""Worked examples of the operations reports."""

import datetime as dt

from helpers import make_db
from wrenchline.plans import operations

DAY = dt.date(2020, 3, 5)


def shop(spark, visits, **tables):
    visit = dict(license_plate_number="AAA-1111", service_type="Fix", service_date=DAY, service_center_id="S0001",
                 mechanic_name="Bo")
    return make_db(
        spark, cars=[dict(license_plate_number=p, maker="Mk", model="Md") for p in ("AAA-1111", "BBB-2222")],
        service_steps=[dict(service_type="Fix", basic_service="Belt")], parts=[dict(id="P0001", name="Belt", maker="Mk", price=10)],
        basic_services=[dict(name="Belt", maker="Mk", model="Md", labor_charge_type="low", required_hours=1.0,
                             part_id="P0001", quantity=2)],
        service_history=[visit | v for v in visits], **tables)


def test_overlapping_visits_count_but_touching_ones_do_not(spark):
    db = shop(spark, [dict(id="H1", starting_time=0), dict(id="H1", starting_time=0), dict(id="H2", starting_time=1800),
                      dict(id="H3", starting_time=3600), dict(id="H4", starting_time=0, mechanic_name="Al"),
                      dict(id="H5", starting_time=3600, mechanic_name="Al"), dict(id="H6")])
    assert [tuple(r) for r in operations.mechanic_overbooking(db).collect()] == [("S0001", "Bo", DAY, 3, 2)]


def test_waived_parts_split_by_whose_warranty_covers_them(spark):
    db = shop(spark, [dict(id="H1"), dict(id="H2", license_plate_number="BBB-2222"),
                      dict(id="H3", service_date=dt.date(2023, 1, 1))],
              warranty_history=[dict(license_plate_number="AAA-1111", part_id="P0001", service_date=dt.date(2020, 1, 1),
                                     expiration_date=dt.date(2021, 1, 1))])
    assert [tuple(r) for r in operations.warranty_waivers(db).collect()] == [("S0001", dt.date(2020, 3, 1), 2, 20, 20)]

"""Merged customers and the fastest sources of orders, on small made-up tables."""

import datetime as dt
import random

from helpers import make_db
from wrenchline.jobs import store_change
from wrenchline.plans.merging import merge_customers_by_email
from wrenchline.plans.reordering import fastest_sources, reorder_from_forecast
from wrenchline.sources.tables import read_tables

CUSTOMERS = [("3", "a@x.example"), ("1", "a@x.example"), ("2", "A@x.example"), ("5", "b@x.example"), ("4", "b@x.example"),
             ("6", "a@x.example"), ("7", None), ("8", None)]


def test_references_move_to_the_customer_who_stays(spark):
    visits = [dict(id="H1", customer_id="3"), dict(id="H1", customer_id="3"), dict(id="H2", customer_id="6"),
              dict(id="H3", customer_id=None), dict(id="H4", customer_id="99")]
    db = make_db(spark, customers=[dict(id=i, email_address=e, name=i) for i, e in CUSTOMERS],
                 cars=[dict(license_plate_number=p, customer_id=c) for p, c in zip("ABCD", ["3", "3", "5", None])],
                 service_history=visits, customer_passwords=[("3", "x"), ("1", "y"), ("99", "z")])
    result = merge_customers_by_email(db)
    assert {tuple(r) for r in result.report.collect()} == {("3", "1", 2, 1), ("6", "1", 0, 1), ("5", "4", 1, 0)}
    stored = store_change(result, spark, "merge")
    after = read_tables(spark, stored)
    assert {r.id for r in after["customers"].collect()} == set("12478")
    assert {(r.license_plate_number, r.customer_id) for r in after["cars"].collect()} == {
        ("A", "1"), ("B", "1"), ("C", "4"), ("D", None)}
    assert sorted((r.id, r.customer_id or "") for r in after["service_history"].collect()) == [
        ("H1", "1"), ("H1", "1"), ("H2", "1"), ("H3", ""), ("H4", "99")]
    assert {r.customer_id for r in after["customer_passwords"].collect()} == {"1", "99"}
    assert merge_customers_by_email(after).report.count() == 0


def test_fastest_source_equals_a_search_through_all(spark):
    draw = random.Random(3)
    stock = [dict(maker=m, part_id=p, service_center_id=c, current_quantity=draw.choice([None, 0, 2, 5, 9]),
                  delivery_window=draw.choice([None, -1, 0, 1, 2, 3]))
             for m in "XY" for p in ("P1", "P2", "P3") for c in ("S1", "S2", "S3", "S4", "S5")]
    distant = [dict(maker="X", part_id=p, distributor_id=d, delivery_window=w)
               for p, d, w in (("P1", "D1", 2), ("P1", "D2", 2), ("P2", "D1", None), ("P2", "D2", -4))]
    db = make_db(spark, center_inventory=stock, distributor_inventory=distant)
    orders = [(c, p, q) for c in ("S1", "S2", "S3", "S9") for p in ("P1", "P2", "P3", "P4") for q in (1, 5, 9, 10)]
    got = fastest_sources(spark.createDataFrame(orders, "service_center_id string, part_id string, order_quantity long"), db)
    want = set()
    for c, p, q in orders:
        offers = [(s["delivery_window"], s["service_center_id"]) for s in stock if s["part_id"] == p
                  and s["service_center_id"] != c and (s["current_quantity"] or 0) >= q]
        offers += [(s["delivery_window"], s["distributor_id"]) for s in distant if s["part_id"] == p]
        window, source = min((o for o in offers if o[0] is not None and o[0] >= 0), default=(None, None))
        want.add((c, p, q, source, window))
    assert {tuple(r) for r in got.collect()} == want


def test_orders_cover_demand_and_threshold(spark):
    visit = dict(license_plate_number="AAA", service_type="Fix", service_center_id="S1")
    db = make_db(
        spark, cars=[dict(license_plate_number="AAA", maker="Mk", model="Md")],
        service_steps=[dict(service_type="Fix", basic_service="Belt")],
        basic_services=[dict(name="Belt", maker="Mk", model="Md", part_id="P1", quantity=2)],
        service_history=[visit | dict(id=f"H{m}", service_date=dt.date(2024, m, 1)) for m in (9, 10, 12)],
        center_inventory=[dict(maker="Mk", part_id="P2", service_center_id="S1", current_quantity=1,
                               minimum_inventory_threshold=2, minimum_order_quantity=6),
                          dict(maker="Mk", part_id="P1", service_center_id="S2", current_quantity=5, delivery_window=4)])
    got = {r.part_id: (round(r.forecast_units, 6), r.current_quantity, r.order_quantity, r.source_id, r.delivery_window)
           for r in reorder_from_forecast(db).collect()}
    assert got == {"P1": (1.333333, 0, 2, "S2", 4), "P2": (0.0, 1, 6, None, None)}

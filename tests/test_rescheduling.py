"""Double-booked visits move to free mechanics; notices are held against late orders."""

import datetime as dt
import random
from collections import defaultdict

import pyarrow as pa
from helpers import make_db
from test_operations import DAY, shop
from wrenchline.plans.notices import reconcile_late_notices
from wrenchline.plans.operations import mechanic_overbooking
from wrenchline.plans.rescheduling import reassign_days, reassign_overbooked_visits


def staff(*names, center="S0001", role="Mechanics"):
    return [dict(id=f"{center}{n}{role}", name=n, service_center_id=center, role=role) for n in names]


def moves(result):
    return sorted(tuple(r) for r in result.report.collect())


def test_clashing_visits_go_to_the_first_free_mechanic(spark):
    # One hour each. Al is busy when H2 runs, Cy is free; nobody is left for H3 and H4 stays, as H2 and H3 are gone.
    db = shop(spark, [dict(id="H1", starting_time=0), dict(id="H2", starting_time=1800), dict(id="H2", starting_time=1800),
                      dict(id="H3", starting_time=1800), dict(id="H4", starting_time=3600),
                      dict(id="H5", starting_time=5000, mechanic_name="Al"), dict(id="H6", starting_time=1400, mechanic_name="Al"),
                      dict(id="H7", mechanic_name="Al"), dict(id="H8", starting_time=0, service_center_id=None)],
              employees=staff("Al", "Bo", "Cy", "Cy", None) + staff("Di", center="S0002") + staff("Ed", role="Manager"))
    result = reassign_overbooked_visits(db)
    assert moves(result) == [("H2", "Bo", "Cy"), ("H3", "Bo", None)]
    after = {(r.id, r.mechanic_name) for r in result.tables["service_history"].collect()}
    assert {("H2", "Cy"), ("H3", "Bo"), ("H4", "Bo")} <= after and len(after) == 8
    assert result.tables["service_history"].count() == db["service_history"].count()


def test_one_call_takes_many_days():
    day = {"visits": [dict(service_id=i, mechanic_name="Bo", start=0, end=9) for i in ("H2", "H1", None)], "mechanics": ["Cy"]}
    (moved,) = reassign_days([pa.RecordBatch.from_pylist([day, day])])
    assert [tuple(r.values()) for r in moved.to_pylist()] == [("H2", "Bo", "Cy"), (None, "Bo", None)] * 2


def test_centers_without_staff_and_empty_tables_move_nobody(spark):
    db = shop(spark, [dict(id="H1", starting_time=0), dict(id="H2", starting_time=0)])
    assert moves(reassign_overbooked_visits(db)) == [("H2", "Bo", None)]
    assert moves(reassign_overbooked_visits(make_db(spark))) == []


def test_random_days_match_a_plain_search(spark):
    rng = random.Random(5)
    visits = [dict(id=f"H{i:03}", starting_time=rng.randrange(0, 20000, 600), mechanic_name=rng.choice("ABX"),
                   service_date=DAY + dt.timedelta(days=rng.randrange(4))) for i in range(60)]
    db = shop(spark, visits, employees=staff(*"ABCD"))
    days = defaultdict(list)
    for v in sorted(visits, key=lambda v: (v["starting_time"], v["id"])):
        days[v["service_date"]].append(v)
    want = []
    for day in days.values():
        booked, left = [], []

        def free(name, v, booked=booked):
            return all(n != name or abs(at - v["starting_time"]) >= 3600 for n, at in booked)

        for v in day:
            if free(v["mechanic_name"], v):
                booked.append((v["mechanic_name"], v["starting_time"]))
            else:
                left.append(v)
        for v in left:
            new = next((m for m in "ABCD" if free(m, v)), None)
            if new:
                booked.append((new, v["starting_time"]))
            want.append((v["id"], v["mechanic_name"], new))
    result = reassign_overbooked_visits(db)
    assert moves(result) == sorted(want)
    if all(new for _, _, new in want):
        assert mechanic_overbooking(result.tables).count() == 0


def test_notices_are_counted_by_what_they_say(spark):
    friday, monday, tuesday = dt.date(2024, 3, 1), dt.date(2024, 3, 4), dt.date(2024, 3, 5)
    order = dict(expected_delivery_date=friday, actual_delivery_date=tuesday, maker="Mk", part="Belt from Rome", quantity=4,
                 source_id="D0001", destination_id="S0001")
    db = make_db(spark, part_orders=[
        order | dict(id="O1"), order | dict(id="O2"), order | dict(id="O3", source_id=None),
        order | dict(id="O4", actual_delivery_date=monday), order | dict(id="O5", actual_delivery_date=None),
        order | dict(id="O6", expected_delivery_date=monday, actual_delivery_date=monday)])
    # Notices made up for the test.
    notices = spark.createDataFrame([
        (tuesday, "4 Belt from Rome from D0001 delayed by 2 business days", "S0001"),
        (tuesday, "4 BELT FROM ROME FROM D0001 DELAYED BY 2 BUSINESS DAYS", "S0001"),
        (monday, "4 Belt from d0001 delayed by 3 business days", "S0001"),
        (monday, "late", "S0001"), (monday, None, None)], "starting_date date, order_message string, service_center_id string")
    wrong, unreadable = reconcile_late_notices(db["part_orders"], notices)
    assert {tuple(r) for r in wrong.collect()} == {
        (tuesday, "S0001", None, 4, 2, 1, 0), (monday, "S0001", "D0001", 4, 1, 1, 0), (monday, "S0001", "D0001", 4, 3, 0, 1)}
    assert {r.order_message for r in unreadable.collect()} == {"late", None}

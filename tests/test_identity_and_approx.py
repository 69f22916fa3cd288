"""Linked customer groups against a brute-force union-find; approximate queries within bounds."""

import math
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from wrenchline.operators.lines import visit_hours
from wrenchline.plans import approx, identity
from wrenchline.plans.identity import linked_groups
from wrenchline.sources.tables import read_tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def db(request, spark, data_root):
    return read_tables(spark, os.path.join(data_root, request.param))


def brute_force_groups(customers):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = defaultdict(list)
    for cid, email, phone in customers:
        parent.setdefault(cid, cid)
        if email is not None:
            owners["e:" + email.strip().lower()].append(cid)
        if phone is not None:
            digits = re.sub(r"[^0-9]", "", phone)
            if len(digits) == 11 and digits.startswith("1"):
                digits = digits[1:]
            if len(digits) == 10:
                owners["p:" + digits].append(cid)
    for ids in owners.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for cid in parent:
        members[find(cid)].append(cid)
    out = {}
    for ids in members.values():
        if len(ids) > 1:
            for cid in ids:
                out[cid] = (min(ids), len(ids))
    return out


def test_duplicate_groups_match_union_find(db):
    customers = [tuple(r) for r in db["customers"].select(
        "id", "email_address", "phone_number").collect()]
    got = {r.customer_id: (r.group_id, r.group_size)
           for r in identity.customer_duplicate_groups(db).collect()}
    assert got == brute_force_groups(customers)


def test_long_chain_is_one_group(spark):
    from helpers import make_db
    # Made-up contacts for the test: customer i shares a phone with i+1 and an email with i-1.
    n = 40
    rows = [dict(id=f"{i:04d}", email_address=f"c{i // 2}@x.example" if i % 2 == 0 else
                 f"c{(i - 1) // 2}@x.example", phone_number=f"555000{(i + 1) // 2:04d}")
            for i in range(n)]
    got = identity.customer_duplicate_groups(make_db(spark, customers=rows)).collect()
    assert {r.group_id for r in got} == {"0000"} and len(got) == n


def test_distinct_cars_estimate_within_bounds(db):
    exact = Counter()
    for r in (db["service_history"].where(F.col("service_date").isNotNull())
              .groupBy("service_center_id", F.trunc("service_date", "month").alias("m"))
              .agg(F.countDistinct("license_plate_number").alias("n")).collect()):
        exact[(r.service_center_id, r.m)] = r.n
    got = {(r.service_center_id, r.month_start): r.cars_estimate
           for r in approx.approx_distinct_cars_per_center_month(db).collect()}
    assert got == exact


def test_hour_quantiles_rank_within_one_percent(db):
    hours = visit_hours(db, keep=("service_center_id",)).collect()
    per = defaultdict(list)
    for r in hours:
        per[r.service_center_id].append(r.hours)
    got = {r.service_center_id: r for r in approx.approx_visit_hours_quantiles(db).collect()}
    for center, all_values in per.items():
        assert got[center].visits == len(all_values)
        # Visits whose lines all lack hours have no hours to rank.
        values = sorted(v for v in all_values if v is not None)
        n = len(values)
        if n == 0:
            continue
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            slack = max(1, int(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got[center][col]]
            assert any(abs(rk - target) <= slack for rk in ranks)


def test_frequent_parts_thresholds(db):
    from wrenchline.operators.lines import service_lines
    counts = Counter(r.part_id for r in service_lines(db).where("part_id is not null")
                     .select("part_id").collect())
    n = sum(counts.values())
    got = {r.part_id: r.est_lines for r in approx.approx_frequent_parts(db).collect()}
    for part, c in counts.items():
        if c >= 0.01 * n:
            assert abs(got[part] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert part not in got


def test_a_long_chain_in_the_worst_order_is_one_group(spark):
    """Customers 0, 299, 298, ..., 1, each sharing a contact with the next."""
    order = [0, *range(299, 0, -1)]
    edges = [(f"{c:04d}", f"contact {i + k}") for i, c in enumerate(order) for k in (0, 1)]
    groups = linked_groups(spark.createDataFrame(edges, "customer_id string, contact string")).collect()
    assert len(groups) == 300 and {r.group_id for r in groups} == {"0000"}

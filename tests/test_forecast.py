"""Part demand forecast: the mean of the last three months' units, zero months included."""

import datetime as dt
import os
from collections import defaultdict

from pyspark.sql import functions as F

from wrenchline.plans import analytics
from wrenchline.sources.tables import read_tables


def add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.month - 1 + n, 12)
    return dt.date(d.year + y, m + 1, 1)


def test_forecast_is_recent_mean(spark, data_root):
    db = read_tables(spark, os.path.join(data_root, "sf0.001"))
    demand = analytics.part_demand_by_month(db).where(F.col("units").isNotNull()).collect()
    last = db["service_history"].agg(F.max("service_date")).first()[0].replace(day=1)
    window = {add_months(last, -k) for k in range(3)}
    want = defaultdict(float)
    for r in demand:
        if r.month_start in window:
            want[(r.service_center_id, r.part_id)] += r.units / 3
    got = {(r.service_center_id, r.part_id): r for r in
           analytics.forecast_part_demand(db).collect()}
    assert all(r.forecast_month == add_months(last, 1) for r in got.values())
    for k, v in want.items():
        if v > 0:
            assert abs(got[k].forecast_units - v) < 1e-9
    assert all(abs(r.forecast_units - want.get(k, 0.0)) < 1e-9 for k, r in got.items())

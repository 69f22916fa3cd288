"""Visits moved from double-booked mechanics to free ones."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wrenchline.operators.lines import visit_hours
from wrenchline.operators.sizing import deal_out
from wrenchline.plans.changes import ChangeResult
from wrenchline.session import stored
from wrenchline.sources.tables import Tables

DAY = ["service_center_id", "service_date"]


class Diary:
    """Booked times of one mechanic, which never overlap."""

    def __init__(self):
        self.times: list[tuple[int, int]] = []

    def book(self, start: int, end: int) -> bool:
        """Book the time if it is free; ``end`` itself stays free."""
        i = bisect_left(self.times, (start, end))
        if (i and self.times[i - 1][1] > start) or (i < len(self.times) and self.times[i][0] < end):
            return False
        self.times.insert(i, (start, end))
        return True


def reassign_day(visits: list[dict], mechanics: list[str]) -> Iterator[dict]:
    """The visits of one center's day that can't stay with their mechanic, and who takes them over."""
    visits = sorted(visits, key=lambda v: (v["start"], v["service_id"] is None, v["service_id"]))
    diaries = {name: Diary() for name in [*(v["mechanic_name"] for v in visits), *mechanics]}
    clashing = [v for v in visits if not diaries[v["mechanic_name"]].book(v["start"], v["end"])]
    staff = sorted(mechanics)
    for v in clashing:
        yield {"service_id": v["service_id"], "old_mechanic": v["mechanic_name"],
               "new_mechanic": next((m for m in staff if diaries[m].book(v["start"], v["end"])), None)}


def reassign_days(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``reassign_day`` for each row (visits, mechanics)."""
    schema = pa.schema([(c, pa.string()) for c in ("service_id", "old_mechanic", "new_mechanic")])
    for batch in batches:
        days = (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows))
        yield pa.RecordBatch.from_pylist([moved for day in days for moved in reassign_day(**day)], schema)


def reassign_overbooked_visits(db: Tables) -> ChangeResult:
    """Visits that overlap an earlier one of their mechanic go to a free mechanic of the same center.

    A visit is in work from its start for its catalogue hours. By start and id, each visit stays
    unless its mechanic is busy with one that stayed; each of the others then goes to the first mechanic by
    name who is free for all of it. If nobody is, it keeps its mechanic. Report: one row per visit that could
    not stay, with a null ``new_mechanic`` if nobody was free. Only days with a clash leave the JVM.
    """
    work = (visit_hours(db, keep=(*DAY, "mechanic_name", "starting_time"))
            .dropna(subset=[*DAY, "mechanic_name", "starting_time"])
            .withColumn("seconds", F.round(F.col("hours") * 3600).cast("long")).where("seconds >= 1")
            .select("service_id", *DAY, "mechanic_name", F.col("starting_time").cast("long").alias("start"),
                    (F.col("starting_time") + F.col("seconds")).alias("end")))
    work = deal_out(work, db["service_history"].count(), *DAY)
    before = Window.partitionBy(*DAY, "mechanic_name").orderBy("start", "service_id").rowsBetween(
        Window.unboundedPreceding, -1)
    clash = F.coalesce(F.max("end").over(before) > F.col("start"), F.lit(False))
    days = (work.withColumn("clash", clash).withColumn("clash", F.max("clash").over(Window.partitionBy(*DAY)))
            .where("clash").drop("clash"))
    staff = (db["employees"].where("role = 'Mechanics'").groupBy("service_center_id")
             .agg(F.collect_set("name").alias("mechanics")))
    days = (days.groupBy(*DAY).agg(F.collect_list(F.struct("service_id", "mechanic_name", "start", "end")).alias("visits"))
            .join(staff, "service_center_id", "left")
            .select("visits", F.coalesce("mechanics", F.array().cast("array<string>")).alias("mechanics")))
    report = stored(days.mapInArrow(reassign_days, "service_id string, old_mechanic string, new_mechanic string"),
                    "reassigned_visits")
    visits = db["service_history"]
    taken = report.where("new_mechanic is not null").select(F.col("service_id").alias("__id"), "new_mechanic")
    changed = visits.join(taken, F.col("id") == F.col("__id"), "left").select(*[
        F.coalesce("new_mechanic", c).alias(c) if c == "mechanic_name" else c for c in visits.columns])
    return ChangeResult(db.with_table("service_history", changed), report, True, ("service_history",))

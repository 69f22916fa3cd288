"""Jobs over the visit feed: running counts, car state, revenue, hours and invoices.

Each job keeps a ledger of distinct visits and, per micro-batch, recomputes
its result only for the keys the batch touched (center and day, car, mechanic
and week, customer), reading only the ledger months those keys live in. A
late visit therefore updates the row of its own day, and results do not
depend on how the feed was cut into batches.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from wrenchline.functions.clock import week_start
from wrenchline.operators.lines import service_lines, visit_hours
from wrenchline.operators.pricing import priced_lines
from wrenchline.plans.analytics import apply_car_state
from wrenchline.plans.invoices import invoices_for_visits
from wrenchline.schema import TABLES
from wrenchline.streaming.feed import (
    KeyedVersions,
    Ledger,
    feed_stream,
    months_of,
    null_safe_cond,
    run_batches,
)
from wrenchline.sources.tables import Tables

VISITS = TABLES["service_history"].schema


def _fields(*spec: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t) for n, t in spec])


@dataclass
class VisitJob:
    """Folders of one stream job: checkpoint, ledger and results."""

    spark: SparkSession
    work: str

    @property
    def checkpoint(self) -> str:
        return f"{self.work}/checkpoint"

    def ledger(self) -> Ledger:
        return Ledger(self.spark, f"{self.work}/ledger", VISITS, "service_date")

    def results(self, name: str, keys: list[str], schema: StructType) -> KeyedVersions:
        return KeyedVersions(self.spark, f"{self.work}/{name}", keys, schema)


def _touching(hist: DataFrame, touched: DataFrame, keys: list[str]) -> DataFrame:
    t = touched.select(*[F.col(k).alias(f"__t{i}") for i, k in enumerate(keys)]).distinct()
    return hist.join(t, null_safe_cond(keys, "__t"), "left_semi")


def _run(job: VisitJob, feed_path: str, process, max_files_per_trigger: int | None,
         stop_after_batches: int | None) -> None:
    stream = feed_stream(job.spark, feed_path, VISITS, max_files_per_trigger)
    run_batches(stream, process, job.checkpoint, stop_after_batches)


DAILY = _fields(("service_center_id", StringType()), ("service_date", DateType()),
                ("visits", LongType()), ("cars", LongType()))


def stream_daily_center_visits(job: VisitJob, feed_path: str,
                               max_files_per_trigger: int | None = None,
                               stop_after_batches: int | None = None) -> DataFrame:
    """Running visits and distinct cars per (center, day), late visits included."""
    keys = ["service_center_id", "service_date"]
    ledger, out = job.ledger(), job.results("daily", keys, DAILY)

    def process(batch: DataFrame, batch_id: int) -> None:
        new = ledger.add(batch, batch_id)
        hist = _touching(ledger.read(batch_id, months_of(new, "service_date")), new.select(*keys), keys)
        out.write(hist.groupBy(*keys).agg(F.countDistinct("id").alias("visits"),
                                          F.countDistinct("license_plate_number").alias("cars")),
                  batch_id)

    _run(job, feed_path, process, max_files_per_trigger, stop_after_batches)
    return out.read()


LATENESS = _fields(("service_center_id", StringType()), ("service_date", DateType()),
                   ("on_time_visits", LongType()), ("late_visits", LongType()))


def on_time(allowed_lateness_days: int):
    deadline = F.date_add(F.col("service_date"), 1 + allowed_lateness_days).cast("timestamp_ntz")
    return F.col("recorded_at") < deadline


def daily_visits_with_lateness_cutoff(job: VisitJob, feed_path: str,
                                      allowed_lateness_days: int = 30,
                                      max_files_per_trigger: int | None = None,
                                      stop_after_batches: int | None = None) -> DataFrame:
    """Per (center, day): visits recorded within the allowed lateness, and those left out.

    Late rows are also written to the side output ``<work>/late``.
    """
    keys = ["service_center_id", "service_date"]
    ledger, out = job.ledger(), job.results("lateness", keys, LATENESS)
    ok = on_time(allowed_lateness_days)

    def process(batch: DataFrame, batch_id: int) -> None:
        new = ledger.add(batch.where(F.col("service_date").isNotNull()), batch_id)
        new.where(~ok).select(*VISITS.fieldNames()).write.mode("overwrite").parquet(
            f"{job.work}/late/batch_id={batch_id}")
        hist = _touching(ledger.read(batch_id, months_of(new, "service_date")), new.select(*keys), keys)
        out.write(hist.groupBy(*keys).agg(
            F.countDistinct(F.when(ok, F.col("id"))).alias("on_time_visits"),
            F.countDistinct(F.when(~ok, F.col("id"))).alias("late_visits")), batch_id)

    _run(job, feed_path, process, max_files_per_trigger, stop_after_batches)
    return out.read()


CAR_STATE = _fields(("license_plate_number", StringType()), ("service_date", DateType()),
                    ("id", StringType()), ("service_type", StringType()))


def stream_car_state(job: VisitJob, feed_path: str, cars: DataFrame,
                     max_files_per_trigger: int | None = None,
                     stop_after_batches: int | None = None) -> DataFrame:
    """Each car's latest service type and date from the visit stream, applied to ``cars``.

    The latest visit is the max of (service_date, id); merging a batch with the
    stored state is associative, so only the touched cars' state is read.
    """
    keys = ["license_plate_number"]
    ledger, out = job.ledger(), job.results("car_state", keys, CAR_STATE)

    def process(batch: DataFrame, batch_id: int) -> None:
        new = ledger.add(batch, batch_id).where(
            F.col("license_plate_number").isNotNull() & F.col("service_date").isNotNull())
        prev = _touching(out.read(batch_id), new.select(*keys), keys)
        both = new.select(*CAR_STATE.fieldNames()).unionByName(prev)
        best = both.groupBy(*keys).agg(F.max(F.struct("service_date", "id", "service_type"))
                                       .alias("s"))
        out.write(best.select(*keys, "s.service_date", "s.id", "s.service_type"), batch_id)

    _run(job, feed_path, process, max_files_per_trigger, stop_after_batches)
    return apply_car_state(cars, out.read())


REVENUE = _fields(("service_center_id", StringType()), ("service_date", DateType()),
                  ("revenue", DoubleType()), ("lines", LongType()))


def stream_center_revenue(job: VisitJob, feed_path: str, db: Tables,
                          max_files_per_trigger: int | None = None,
                          stop_after_batches: int | None = None) -> DataFrame:
    """Running billed amount per (center, day); catalogue and warranties are static tables."""
    keys = ["service_center_id", "service_date"]
    ledger, out = job.ledger(), job.results("revenue", keys, REVENUE)

    def process(batch: DataFrame, batch_id: int) -> None:
        new = ledger.add(batch, batch_id)
        hist = _touching(ledger.read(batch_id, months_of(new, "service_date")), new.select(*keys), keys)
        lines = service_lines(db, hist.select(*VISITS.fieldNames()),
                              keep=("service_center_id", "service_date", "license_plate_number"))
        priced = priced_lines(db, lines)
        out.write(priced.groupBy(*keys).agg(F.sum("line_cost").alias("revenue"),
                                            F.count("*").alias("lines")), batch_id)

    _run(job, feed_path, process, max_files_per_trigger, stop_after_batches)
    return out.read()


WEEKLY = _fields(("mechanic_name", StringType()), ("week_start", DateType()),
                 ("hours", DoubleType()))


def stream_weekly_mechanic_hours(job: VisitJob, feed_path: str, db: Tables,
                                 max_files_per_trigger: int | None = None,
                                 stop_after_batches: int | None = None) -> DataFrame:
    """Running service hours per (mechanic name, Monday-start week)."""
    keys = ["mechanic_name", "week_start"]
    ledger, out = job.ledger(), job.results("weekly", keys, WEEKLY)

    def process(batch: DataFrame, batch_id: int) -> None:
        new = ledger.add(batch, batch_id).withColumn(
            "week_start", week_start(F.col("service_date")))
        # A week can span two months: read the months of each touched week's start and end.
        ends = new.select(F.explode(F.array("week_start", F.date_add("week_start", 6))).alias("day"))
        months = months_of(ends, "day")
        hist = ledger.read(batch_id, months).withColumn(
            "week_start", week_start(F.col("service_date")))
        hist = _touching(hist, new.select(*keys), keys)
        hours = visit_hours(db, hist.select(*VISITS.fieldNames()),
                            keep=("mechanic_name", "service_date"))
        out.write(hours.groupBy("mechanic_name",
                                week_start(F.col("service_date")).alias("week_start"))
                  .agg(F.sum("hours").alias("hours")), batch_id)

    _run(job, feed_path, process, max_files_per_trigger, stop_after_batches)
    return out.read()


INVOICE = _fields(("customer_id", StringType()), ("latest_day", DateType()),
                  ("service_id", StringType()), ("service_date", DateType()),
                  ("starting_time", StringType()), ("end_time", StringType()),
                  ("license_plate_number", StringType()), ("service_type", StringType()),
                  ("mechanic_name", StringType()), ("total_service_cost", DoubleType()))


def incremental_invoices(job: VisitJob, feed_path: str, db: Tables, as_of: dt.date | None = None,
                         max_files_per_trigger: int | None = None,
                         stop_after_batches: int | None = None) -> DataFrame:
    """Invoices of each customer's latest visit day, rebilled only when that day changes.

    Per batch, a customer is rebilled when a new visit falls on or after their
    stored latest day (and on or before ``as_of``); the day's visits are read
    from the ledger month of that day, and the customer's rows replace the
    previous ones, so a superseded day disappears.
    """
    keys = ["customer_id"]
    ledger, out = job.ledger(), job.results("invoices", keys, INVOICE)

    def process(batch: DataFrame, batch_id: int) -> None:
        new = ledger.add(batch, batch_id).where(
            F.col("customer_id").isNotNull() & F.col("service_date").isNotNull())
        if as_of is not None:
            new = new.where(F.col("service_date") <= F.lit(as_of))
        batch_day = new.groupBy("customer_id").agg(F.max("service_date").alias("__new_day"))
        prev = (out.read(batch_id).groupBy("customer_id").agg(F.max("latest_day").alias("__old_day"))
                .withColumnRenamed("customer_id", "__cid"))
        days = (batch_day.join(prev, F.col("customer_id") == F.col("__cid"), "left")
                .where(F.col("__old_day").isNull() | (F.col("__new_day") >= F.col("__old_day")))
                .select("customer_id", F.col("__new_day").alias("latest_day")))
        hist = ledger.read(batch_id, months_of(days, "latest_day"))
        visits = hist.join(days.withColumnRenamed("latest_day", "service_date"),
                           ["customer_id", "service_date"], "left_semi")
        bills = invoices_for_visits(db, visits.select(*VISITS.fieldNames()))
        rows = bills.join(visits.select(F.col("id").alias("service_id"), "customer_id"),
                          "service_id").withColumn("latest_day", F.col("service_date"))
        out.write(rows, batch_id)

    _run(job, feed_path, process, max_files_per_trigger, stop_after_batches)
    return out.read().drop("customer_id", "latest_day")

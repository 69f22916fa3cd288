"""Monthly pay of the staff, from salaries and from the catalogue hours of their visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchline.functions.clock import month_start
from wrenchline.operators.lines import visit_hours
from wrenchline.plans.identity import name_key
from wrenchline.session import stored


def run_payroll(db) -> tuple[DataFrame, DataFrame]:
    """(payroll, unpaid): each employee's hours and pay by month, and visits whose hours nobody is paid for.

    Months run from the first to the last visit, for each employee from the month they started. A
    visit belongs to the one employee of its center whose name equals its mechanic's, case and blanks
    aside. Hourly staff get their rate for these hours, monthly staff their salary; the pay is null
    for other kinds and for missing or negative amounts.
    """
    first, last = (db["service_history"].agg(month_start(f("service_date"))).scalar() for f in (F.min, F.max))
    employees = db["employees"].withColumns({"last": last, "begin": F.greatest(first, month_start(F.col("starting_date")))})
    calendar = F.when(F.col("begin") <= F.col("last"), F.sequence("begin", "last", F.expr("interval 1 month")))
    due = employees.select(
        F.col("id").alias("employee_id"), "compensation", "payroll_frequency", F.explode(calendar).alias("month_start"))
    staff = (db["employees"].dropna(subset=["service_center_id", "name"])
             .groupBy("service_center_id", name_key(F.col("name")).alias("key"))
             .agg(F.count("*").alias("n"), F.min("id").alias("employee_id"),
                  month_start(F.min("starting_date")).alias("since")).where("n = 1").drop("n"))
    visits = visit_hours(db, keep=("service_center_id", "mechanic_name", "service_date")).withColumn(
        "key", name_key(F.col("mechanic_name")))
    known = visits.join(staff, ["service_center_id", "key"], "left").withColumn(
        "month_start", month_start(F.col("service_date")))
    paid = F.col("employee_id").isNotNull() & F.col("month_start").isNotNull() & (
        F.col("since").isNull() | (F.col("month_start") >= F.col("since")))
    hours = known.where(paid).groupBy("employee_id", "month_start").agg(F.sum("hours").alias("hours"))
    worked = F.coalesce("hours", F.lit(0.0))
    pay = F.when(F.col("payroll_frequency") == "hourly", F.col("compensation") * worked).when(
        F.col("payroll_frequency") == "monthly", F.col("compensation").cast("double"))
    payroll = due.join(hours, ["employee_id", "month_start"], "left").select(
        "employee_id", "month_start", worked.alias("hours"), F.when(F.col("compensation") >= 0, pay).alias("pay"))
    unpaid = known.where(~paid).select("service_id", "service_center_id", "mechanic_name", "service_date", "hours")
    return stored(payroll, "payroll"), stored(unpaid, "unpaid_visits")

"""Upkeep of stored tables: mended references on visits, and erased personal data."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrenchline.operators.sizing import spread_nulls
from wrenchline.plans.changes import ChangeResult
from wrenchline.session import stored
from wrenchline.sources.tables import Tables

DEFAULT_CUTOFF = dt.date(2022, 1, 1)
ERASED = "erased"
# Where the known values of a visit's column stand.
KNOWN_VALUES = {"license_plate_number": ("cars", "license_plate_number"), "service_type": ("service_types", "derived_type"),
                "mechanic_name": ("employees", "name")}


def loose_key(text: Column) -> Column:
    """Lower-cased text without blanks and hyphens; null if nothing is left."""
    return F.nullif(F.lower(F.translate(text, " -", "")), F.lit(""))


def misspelt_values(rows: DataFrame, column: str, known: DataFrame, known_column: str) -> DataFrame:
    """(old, new) for each unknown value of ``column`` that differs from exactly one known value only loosely."""
    names = known.select(F.col(known_column).alias("new")).dropna().distinct()
    only = (names.groupBy(loose_key(F.col("new")).alias("key")).agg(F.count("*").alias("n"), F.min("new").alias("new"))
            .where("n = 1 and key is not null").drop("n"))
    unknown = rows.select(F.col(column).alias("old")).dropna().distinct().join(
        names.withColumnRenamed("new", "old"), "old", "left_anti")
    return unknown.join(only, loose_key(F.col("old")) == F.col("key")).select("old", "new")


def correct_visit_references(db: Tables) -> ChangeResult:
    """Visits whose plate, service type or mechanic is misspelt get the value that is surely meant.

    Values may differ in case, blanks and hyphens. Report: one row per visit and corrected column
    with both values. Everything else stays, resent rows too; correcting again changes nothing.
    """
    visits, columns = db["service_history"], db["service_history"].columns
    for c, (table, known) in KNOWN_VALUES.items():
        fixes = stored(misspelt_values(db["service_history"], c, db[table], known), "misspelt").select(
            F.col("old").alias("__old"), F.col("new").alias(f"__new_{c}"))
        key = spread_nulls(F.col(c), *[F.col(x) for x in columns])
        visits = visits.join(fixes, key == F.col("__old"), "left").drop("__old")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"),
                               F.col(f"__new_{c}").alias("new_value")) for c in KNOWN_VALUES])
    report = (visits.select(F.col("id").alias("service_id"), F.inline(pairs)).where("new_value is not null").distinct())
    mended = visits.select(*[F.coalesce(f"__new_{c}", c).alias(c) if c in KNOWN_VALUES else c for c in columns])
    return ChangeResult(db.with_table("service_history", mended), report, True, ("service_history",))


def erase_inactive_customers(db: Tables, cutoff: dt.date = DEFAULT_CUTOFF) -> ChangeResult:
    """Names, contacts and passwords of customers whose last visit was before ``cutoff`` are erased.

    The customer's row stays, so that cars and visits keep their owner. Customers without dated
    visits stay as they are. Report: who changed, their last visit and whether a password went; no erased value.
    """
    customers, secrets = db["customers"], db["customer_passwords"]
    personal = ("name", "address", "email_address", "phone_number")
    last = (db["service_history"].dropna(subset=["customer_id", "service_date"]).groupBy(F.col("customer_id").alias("id"))
            .agg(F.max("service_date").alias("last_visit")).where(F.col("last_visit") < F.lit(cutoff)))
    wiped = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(ERASED if c == "name" else None)) for c in personal])
    has_secret = secrets.select(F.col("customer_id").alias("id"), F.lit(True).alias("secret")).distinct()
    gone = stored(customers.select("id", wiped.alias("wiped")).join(last, "id").join(has_secret, "id", "left").select(
        "id", "last_visit", F.coalesce("secret", F.lit(False)).alias("password_removed"), "wiped")
        .where("password_removed or not wiped"), "inactive_customers")
    mark = gone.select(F.col("id").alias("__gone")).distinct()
    inactive = F.col("__gone").isNotNull()
    erased = customers.join(mark, F.col("id") == F.col("__gone"), "left").select(*[
        F.when(inactive, F.lit(ERASED if c == "name" else None)).otherwise(F.col(c)).alias(c) if c in personal else c
        for c in customers.columns])
    kept = secrets.join(mark, F.col("customer_id") == F.col("__gone"), "left_anti")
    report = gone.select(F.col("id").alias("customer_id"), "last_visit", "password_removed").distinct()
    return ChangeResult(db.with_table("customers", erased).with_table("customer_passwords", kept), report, True,
                        ("customers", "customer_passwords"))

"""Merging rows that stand for the same thing, and moving what refers to them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchline.operators.sizing import spread_nulls
from wrenchline.plans.changes import ChangeResult
from wrenchline.schema import REFERENCES
from wrenchline.session import stored
from wrenchline.sources.tables import Tables


def replace_keys(db: Tables, table: str, replaced: DataFrame) -> tuple[Tables, tuple[str, ...]]:
    """Every reference to ``table`` with its old key exchanged for the new; also the names of the tables changed.

    ``replaced`` holds (old, new) for keys of one column, each old key once. Rows and their order of
    columns stay, repeated rows too.
    """
    columns: dict[str, list[str]] = {}
    for r in REFERENCES:
        if r.parent == table and len(r.columns) == 1:
            columns.setdefault(r.child, []).append(r.columns[0])
    for child, held in columns.items():
        rows = db[child]
        names = rows.columns
        for c in held:
            key = spread_nulls(F.col(c), *[F.col(x) for x in names])
            rows = rows.join(replaced, key == F.col("old"), "left").select(
                *[F.coalesce("new", c).alias(c) if x == c else x for x in names])
        db = db.with_table(child, rows)
    return db, tuple(columns)


def merge_customers_by_email(db: Tables) -> ChangeResult:
    """One customer per email address (exact text): the smallest id stays, with the cars and visits of all.

    The others go, with their passwords. Report: each removed customer, who stays instead, and how
    many cars and visits moved. Merging again removes nobody.
    """
    customers = db["customers"].where("email_address is not null").select("id", "email_address")
    first = customers.groupBy("email_address").agg(F.min("id").alias("new"))
    replaced = stored(customers.join(first, "email_address").where("id <> new").select(F.col("id").alias("old"), "new"),
                      "merged_customers")
    moved, changed = replace_keys(db, "customers", replaced)
    for table, id_col in (("customers", "id"), ("customer_passwords", "customer_id")):
        moved = moved.with_table(table, db[table].join(replaced, F.col(id_col) == F.col("old"), "left_anti"))
    counts = [db[table].groupBy(F.col("customer_id").alias("old")).agg(n.alias(name)) for table, n, name in (
        ("cars", F.count("*"), "cars_moved"), ("service_history", F.countDistinct("id"), "visits_moved"))]
    report = reduce(lambda a, b: a.join(b, "old", "left"), counts, replaced).select(
        F.col("old").alias("customer_id"), F.col("new").alias("kept_id"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("cars_moved", "visits_moved")])
    return ChangeResult(moved, report, True, ("customers", "customer_passwords", *changed))

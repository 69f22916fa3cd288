"""Closing a month's books: new warranties, billed lines and used stock, published together."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchline.operators.lines import service_lines
from wrenchline.operators.pricing import priced_lines
from wrenchline.operators.visits import distinct_visits
from wrenchline.schema import TABLES
from wrenchline.session import stored
from wrenchline.sources.snapshot import is_complete
from wrenchline.sources.tables import Tables, table_path

DEFAULT_MONTH = dt.date(2024, 12, 1)
CENTER = "service_center_id"


def new_warranties(lines: DataFrame, db: Tables) -> DataFrame:
    """Warranties that the lines' parts start and the table lacks, one per car, part and day."""
    parts = db["parts"].where("warranty is not null").select(F.col("id").alias("part_id"), "warranty")
    key = ["license_plate_number", "part_id", "service_date"]
    due = lines.select(*key).distinct().join(parts, "part_id").select(
        *key, F.add_months("service_date", F.col("warranty")).alias("expiration_date"))
    return due.join(db["warranty_history"], key, "left_anti")


def stock_after(lines: DataFrame, stock: DataFrame) -> DataFrame:
    """The stock table less the parts used, by center, maker and part; unknown quantities stay null."""
    key = ["maker", "part_id", CENTER]
    used = lines.dropna(subset=key).groupBy(*key).agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("used"))
    left = (F.col("current_quantity") - F.coalesce("used", F.lit(0))).cast("int")
    return stock.join(used, key, "left").select(
        *[left.alias(c) if c == "current_quantity" else c for c in stock.columns])


def close_month(db: Tables, books: str, month: dt.date = DEFAULT_MONTH) -> DataFrame:
    """Issue the month's warranties, bill its visits and take the parts used from stock.

    The new warranty and stock tables and the priced lines are written to a folder of their own. Only
    when all are there does ``<books>/<month>`` name that folder, so readers see all of them or none,
    and a month that has its name is never closed again. Returns the month's figures by center, with
    the stock rows then below their threshold.
    """
    spark, name = db.spark, f"{books.rstrip('/')}/{month:%Y-%m}"
    if is_complete(spark, name):
        raise ValueError(f"{month:%B %Y} is closed already")
    day = F.col("service_date")
    visits = distinct_visits(db["service_history"].where(
        (day >= F.lit(month)) & (day < F.add_months(F.lit(month), 1))))
    lines = stored(service_lines(db, visits, keep=("service_date", "license_plate_number", CENTER)), "month_lines")
    folder = f"{books.rstrip('/')}/attempts/{uuid.uuid4().hex}"

    def publish(df: DataFrame, table: str) -> DataFrame:
        df.write.parquet(table_path(folder, table))
        return spark.read.schema(df.schema).parquet(table_path(folder, table))

    issued = stored(new_warranties(lines, db), "new_warranties")
    covered = publish(db["warranty_history"].unionByName(issued), "warranty_history")
    stock = publish(stock_after(lines, db["center_inventory"]), "center_inventory")
    priced = publish(priced_lines(db.with_table("warranty_history", covered), lines), "priced_lines")
    fitted = lines.select(CENTER, "license_plate_number", "part_id", "service_date").distinct()
    parts = [
        (visits, F.countDistinct("id"), "visits"),
        (fitted.join(issued, ["license_plate_number", "part_id", "service_date"], "left_semi"), F.count("*"),
         "warranties_issued"),
        (priced, F.sum("line_cost"), "revenue"),
        (lines.where("part_id is not null"), F.sum("quantity"), "units_used"),
        (stock, F.count_if(F.col("current_quantity") < F.col("minimum_inventory_threshold")), "parts_to_reorder")]
    every = None
    for rows, figure, column in parts:
        found = rows.groupBy(CENTER).agg(figure.cast("double").alias("n")).select(CENTER, F.lit(column).alias("figure"), "n")
        every = found if every is None else every.unionByName(found)
    report = publish(every.groupBy(CENTER).agg(*[
        F.coalesce(F.sum(F.when(F.col("figure") == c, F.col("n"))), F.lit(0)).cast("double" if c == "revenue" else "long")
        .alias(c) for _, _, c in parts]), "figures")
    spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.json(f"{name}/_manifest")
    return report


def closed_tables(db: Tables, books: str, month: dt.date) -> Tables:
    """``db`` as closing the month left it."""
    folder = db.spark.read.json(f"{books.rstrip('/')}/{month:%Y-%m}/_manifest", schema="folder string").first()[0]
    for table in ("warranty_history", "center_inventory"):
        db = db.with_table(table, db.spark.read.schema(TABLES[table].schema).parquet(table_path(folder, table)))
    return db

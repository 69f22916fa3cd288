"""Typed bulk load from text: exact round trip of a table, and rejects for unreadable fields."""

import os

from pyspark.sql import functions as F

import oracle
from wrenchline.schema import ALL_TABLES
from wrenchline.sources.tables import read_tables
from wrenchline.sources.text_tables import load_table, load_tables


def as_text(df):
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def test_round_trip_every_table(spark, data_root):
    db = read_tables(spark, os.path.join(data_root, "odd"))
    for name in ("cars", "parts", "service_history", "warranty_history", "part_orders",
                 "basic_services", "center_inventory", "employees"):
        rows, rejects = load_table(as_text(db[name]), name)
        assert rejects.count() == 0, name
        assert oracle.rows_of_spark(rows) == oracle.rows_of_spark(db[name]), name


def test_unreadable_fields_are_rejected(spark):
    raw = spark.createDataFrame(
        [("P0001", "Oil", "Mk", "12", "3"), ("P0002", "Lamp", "Mk", "twelve", ""),
         ("P0003", "", "Mk", "", "x")],
        "id string, name string, maker string, price string, warranty string")
    rows, rejects = load_table(raw, "parts")
    assert [tuple(r) for r in rows.collect()] == [("P0001", "Oil", "Mk", 12, 3)]
    assert {r.id: r.failed_column for r in rejects.collect()} == {"P0002": "price",
                                                                  "P0003": "warranty"}


def test_every_line_is_loaded_or_kept_aside(spark, tmp_path):
    parts = spark.createDataFrame([("P0001", "Oil", "Mk", "12", None), ("P0002", "", None, "n/a", "3"),
                                   ("P0001", "Oil", "Mk", "12", None)],
                                  "id string, name string, maker string, price string, warranty string")
    visits = spark.createDataFrame([("H1", "7-Sept-2020", "12:05:09 AM"), ("H2", "May 1, 2021", "1:00 PM"),
                                    ("H3", "2021-02-30", "1:00 PM"), ("H4", None, "13:00 PM")],
                                   "id string, service_date string, starting_time string")
    names = [c for c in ALL_TABLES["service_history"].columns if c not in visits.columns]
    visits = visits.select("*", *[F.lit(None).cast("string").alias(c) for c in names])
    report = load_tables({"parts": parts, "service_history": visits}, str(tmp_path))
    assert [tuple(r) for r in report.collect()] == [("parts", 3, 2, 1), ("service_history", 4, 2, 2)]
    loaded = read_tables(spark, str(tmp_path))
    assert sorted((r.id, str(r.service_date), r.starting_time) for r in loaded["service_history"].collect()) == [
        ("H1", "2020-09-07", 309), ("H2", "2021-05-01", 46800)]
    aside = spark.read.option("mergeSchema", "true").parquet(f"{tmp_path}/rejected/*.parquet")
    assert {(r.id, r.failed_column) for r in aside.select("id", "failed_column").collect()} == {
        ("P0002", "price"), ("H3", "service_date"), ("H4", "starting_time")}


def test_each_line_is_read_once_for_rows_and_rejects(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def price(text):
        reads.add(1)
        return text

    parts = spark.createDataFrame([("P0001", "Oil", "Mk", "12", "3"), ("P0002", "Lamp", "Mk", "twelve", "3")],
                                  "id string, name string, maker string, price string, warranty string")
    report = load_tables({"parts": parts.withColumn("price", price("price"))}, str(tmp_path))
    assert [tuple(r) for r in report.collect()] == [("parts", 2, 1, 1)]
    assert reads.value == 2

"""Snapshots round-trip; a mistyped table fails; text visits parse back to their source."""

import os

import pytest
from pyspark.sql import functions as F

import oracle
from wrenchline.schema import TABLES
from wrenchline.sources import snapshot
from wrenchline.sources.tables import SchemaMismatch, read_table
from wrenchline.sources.text_visits import parse_text_visits


def test_snapshot_round_trip(spark, data_root, tmp_path):
    root = os.path.join(data_root, "odd")
    target = str(tmp_path / "snap")
    counts = {r.table_name: r.row_count for r in snapshot.load_snapshot(spark, root, target).collect()}
    back = snapshot.read_snapshot(spark, target)
    for name in TABLES:
        src = read_table(spark, root, name)
        assert counts[name] == src.count()
        assert back[name].schema == src.schema
        assert oracle.rows_of_spark(back[name]) == oracle.rows_of_spark(src)
    with pytest.raises(Exception):
        snapshot.load_snapshot(spark, root, target)


def test_incomplete_snapshot_is_refused(spark, tmp_path):
    os.makedirs(tmp_path / "half")
    with pytest.raises(FileNotFoundError):
        snapshot.read_snapshot(spark, str(tmp_path / "half"))


def test_mistyped_column_fails(spark, tmp_path):
    spark.createDataFrame([("P1", "a", "m", "12", 1)],
                          "id string, name string, maker string, price string, warranty int"
                          ).write.parquet(str(tmp_path / "parts.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "parts", strict=True)


def test_text_visits_forms_and_rejects(spark):
    lines = spark.createDataFrame(
        [(1, "H1", "2016-11-05", "9:05 AM"), (2, "H2", "5-Sept-2016", "12:00 PM"),
         (3, "H3", "November 5, 2016", ""), (4, "H4", "31-Foo-2015", "1:00 PM"),
         (5, "H5", "", "25:99 XM")],
        "line_no long, id string, service_date string, starting_time string")
    got = {r.line_no: r for r in parse_text_visits(lines).collect()}
    assert str(got[1].service_date) == "2016-11-05" and got[1].starting_time == 9 * 3600 + 300
    assert str(got[2].service_date) == "2016-09-05" and got[2].starting_time == 12 * 3600
    assert got[3].starting_time is None and not got[3].rejected
    assert got[4].rejected and got[4].failed_field == "service_date"
    assert got[5].rejected and got[5].failed_field == "starting_time"
    assert got[5].service_date is None

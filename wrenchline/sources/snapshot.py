"""Whole-database snapshots: a folder holding every table and a completion manifest.

A snapshot is written into a new folder (never over an existing one); the
manifest listing every table and its row count is written last, so a run that
stops part way leaves a folder that readers do not treat as complete.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wrenchline.schema import TABLES
from wrenchline.sources.tables import Tables, read_table, table_path

MANIFEST = "_manifest"


def write_snapshot(db: Tables, path: str, names: Iterable[str] | None = None,
                   expected: dict[str, int] | None = None) -> DataFrame:
    """Write tables into the new folder ``path`` and return (table_name, row_count).

    Counts come from the written files (Parquet footers), so they state what
    the snapshot holds. Fails if a table folder already exists, or before the
    manifest is written if the counts differ from ``expected``.
    """
    spark = db.spark
    names = list(names or TABLES)
    for name in names:
        db[name].write.mode("errorifexists").parquet(table_path(path, name))
    counts = [(n, spark.read.parquet(table_path(path, n)).count()) for n in names]
    bad = {n: (expected[n], c) for n, c in counts if expected and expected[n] != c}
    if bad:
        raise RuntimeError(f"row counts differ between read and written tables: {bad}")
    manifest = spark.createDataFrame(counts, "table_name string, row_count bigint")
    manifest.coalesce(1).write.mode("errorifexists").json(f"{path.rstrip('/')}/{MANIFEST}")
    return manifest


def is_complete(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{MANIFEST}/_SUCCESS")
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))


def read_snapshot(spark: SparkSession, path: str) -> Tables:
    """Tables of a complete snapshot; refuses a folder without a manifest."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"{path} is not a complete snapshot")
    return Tables(spark, path)


def load_snapshot(spark: SparkSession, source_root: str, target: str) -> DataFrame:
    """Read all tables with their declared schemas and write them as one new snapshot.

    A missing or mistyped column fails the job. Rows are kept exactly as read.
    Returns (table_name, row_count) and checks that the rows read equal the
    rows written.
    """
    frames = {n: read_table(spark, source_root, n, strict=True) for n in TABLES}
    read_counts = {n: df.count() for n, df in frames.items()}
    write_snapshot(Tables(spark, None, frames), target, expected=read_counts)
    return spark.read.json(f"{target.rstrip('/')}/{MANIFEST}", schema="table_name string, row_count bigint")

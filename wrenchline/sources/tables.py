"""Typed scans of the service-center tables.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of part files).
Reads use the declared schema so that Parquet column pruning and predicate
pushdown reach the scan, and every job sees the same types.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from wrenchline.schema import ALL_TABLES, TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_stored_schema(spark: SparkSession, path: str, name: str) -> None:
    """Fail when the stored file does not carry every declared column with its type.

    Only Parquet footers are read, so this is cheap at any table size.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for f in ALL_TABLES[name].schema.fields:
        if f.name not in stored:
            problems.append(f"missing column {f.name}")
        elif stored[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {stored[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, strict: bool = False) -> DataFrame:
    """Scan one table with its declared schema; ``strict`` first verifies the stored schema."""
    spec = ALL_TABLES[name]
    path = table_path(root, name)
    if strict:
        check_stored_schema(spark, path, name)
    return spark.read.schema(spec.schema).parquet(path)


class Tables(Mapping[str, DataFrame]):
    """Lazy mapping of table name to DataFrame.

    Tables are scanned on first use, so a job only touches what it reads.
    ``with_table`` returns a new mapping with one table replaced, which is how
    batch changes produce the next version of the database.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None or name not in ALL_TABLES:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        frames = dict(self._frames)
        frames[name] = df
        return Tables(self.spark, self.root, frames)


def read_tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)

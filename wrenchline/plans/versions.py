"""Differences between two versions of a table, for copies that must follow."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchline.operators.sizing import deal_out
from wrenchline.schema import ALL_TABLES


def table_changes(old: DataFrame, new: DataFrame, table: str) -> DataFrame:
    """(table_name, row_key, change, changed_columns, row) for each key that differs between the versions.

    ``change`` is inserted, deleted or changed; ``row`` holds all new values and is null for deleted
    rows. Null equals null and nothing else. Exact repeated rows count once and their order
    doesn't matter, so a version has no changes against itself. Rows are shuffled once, by key,
    to find repeated rows and to compare.
    """
    (key,), columns = ALL_TABLES[table].key, ALL_TABLES[table].columns
    count = old.count()
    before, after = (deal_out(v.select(F.col(key).alias("row_key"), F.struct(*columns).alias(name)), count, "row_key").distinct()
                     for v, name in ((old, "was"), (new, "row")))
    both = before.join(after, "row_key", "full").where("not (was <=> row)")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"was.{c}").eqNullSafe(F.col(f"row.{c}")), F.lit(c))
                                          for c in columns]))
    change = F.when(F.col("was").isNull(), "inserted").when(F.col("row").isNull(), "deleted").otherwise("changed")
    return both.select(F.lit(table).alias("table_name"), "row_key", change.alias("change"),
                       F.when(change == "changed", differing).alias("changed_columns"), "row")


def apply_changes(copy: DataFrame, changes: DataFrame, table: str) -> DataFrame:
    """A copy of the old version brought to the new one."""
    (key,) = ALL_TABLES[table].key
    kept = copy.join(changes.select(F.col("row_key").alias(key)), key, "left_anti")
    return kept.select(*copy.columns).unionByName(changes.where("row is not null").select("row.*"))


def report(changes: list[DataFrame]) -> DataFrame:
    """The changes of several tables without the rows' values."""
    return reduce(DataFrame.unionByName, [c.drop("row") for c in changes])

"""Sizes of tasks, and join keys that spread evenly and compare nulls as a table's key does."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


ROWS_PER_TASK = 200_000


def deal_out(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """``rows``, about ``count`` of them, dealt by ``keys`` to tasks of some ``ROWS_PER_TASK`` rows each.

    Spark merges shuffle partitions by their packed size. Where a task then multiplies its rows
    or holds them to find repeated ones, its memory would grow with the table.
    """
    least = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(least, -(-count // ROWS_PER_TASK)), *keys)


def fits_task(count: int) -> bool:
    """Whether one task may hold ``count`` rows."""
    return count <= ROWS_PER_TASK


def deal_large(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """``rows``, about ``count`` of them, dealt out unless one task may hold them all."""
    return rows if fits_task(count) else deal_out(rows, count, *keys)


def spread_nulls(key: Column, *row: Column) -> Column:
    """A join key for outer joins where null keys never match anything.

    Every row with a null ``key`` would otherwise hash to the same shuffle
    partition. A null becomes a per-row value (a control character followed
    by a hash of ``row``) that no stored id equals, so those rows spread over
    all tasks and still find no partner.
    """
    salt = F.concat(F.lit("\u0000"), F.xxhash64(*row).cast("string"))
    return F.when(key.isNull(), salt).otherwise(key.cast("string"))


def key_text(parts: dict[str, bool]) -> Column:
    """The key columns ``parts`` as one text, equal exactly for equal keys.

    A part marked true may be null and then equals null; each value is tagged with its length, a null
    with a dash, so that neither can be taken for the other. A key with a null in another part is
    null as a whole and matches nothing.
    """
    if len(parts) == 1 and not any(parts.values()):
        return F.col(*parts).cast("string")
    tagged = []
    for name, nullable in parts.items():
        value = F.col(name).cast("string")
        value = F.concat(F.length(value).cast("string"), F.lit("="), value)
        tagged.append(F.coalesce(value, F.lit("-")) if nullable else value)
    return F.concat(*tagged)

"""Each row together with the next one in a global order, without a global window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 4000
MOST_RANGES = 20_000


def range_of(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at most ``value``, by binary search."""
    if not bounds:
        return F.lit(0)
    steps = F.array(*(F.lit(1 << i) for i in range(len(bounds).bit_length() - 1, -1, -1)))
    held = F.lit(bounds)
    return F.aggregate(steps, F.lit(0), lambda low, step: F.when(
        (low + step <= len(bounds)) & (F.get(held, low + step - 1) <= value), low + step).otherwise(low))


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(part, extra, place, id, text, next_text) in descending id order; the last row's next is the first.

    Rows are cut into ranges of ids with about equally many rows. The first row of each range
    is copied to the range before it as an ``extra`` row, so every row finds its next one in its
    own range and texts move once. Rows under one id are ordered by text hash. Null ids come
    last; a null text is empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    source = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-2 ** 63)).alias("id"), text.alias("text"))
    rows = source.select("id").count()
    ranges = min(-(-rows // ROWS_PER_RANGE), MOST_RANGES)
    bounds = (source.select("id").approxQuantile("id", [i / ranges for i in range(1, ranges)], 0.25 / ranges)
              if ranges > 1 else [])
    source = source.withColumn("part", range_of(F.col("id"), sorted({int(b) for b in bounds})))
    heads = source.groupBy("part").agg(F.max("id").alias("head"))
    ordered = Window.orderBy("part")
    top = F.max("head").over(Window.partitionBy())
    targets = heads.select(F.col("part").alias("target"), F.coalesce(F.lag("head").over(ordered), top).alias("id"))
    targets = targets.groupBy("id").agg(F.collect_list("target").alias("targets"))
    own = F.array(F.struct(F.col("part"), F.lit(False).alias("extra")))
    copies = F.transform(F.coalesce("targets", F.array().cast("array<int>")),
                         lambda t: F.struct(t.alias("part"), F.lit(True).alias("extra")))
    # At most MOST_RANGES small rows, so the texts stay where they are until they move to their range.
    placed = (source.join(F.broadcast(targets), "id", "left")
              .select("id", "text", F.explode(F.concat(own, copies)).alias("to")).select("id", "text", "to.*"))
    order = Window.partitionBy("part").orderBy("extra", F.desc("id"), F.xxhash64("text"))
    return placed.select("part", "extra", F.row_number().over(order).alias("place"), "id", "text",
                         F.lead("text").over(order).alias("next_text"))

"""Visit-level building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_visits(visits: DataFrame) -> DataFrame:
    """Visits with exact resends removed (rows equal in every column count once)."""
    return visits.distinct()


def latest_visits(visits: DataFrame, as_of=None, customer_id: str | None = None) -> DataFrame:
    """Every visit on each customer's last service date on or before ``as_of``.

    Visits without a customer or a date are ignored. Visits are read once and ranked by date
    within their customer. Since only the first rank counts, each task drops older days
    before the shuffle, so that a customer with very many visits sends few. Exact resends
    are removed from what is left.
    """
    v = visits.where(F.col("customer_id").isNotNull() & F.col("service_date").isNotNull())
    if as_of is not None:
        v = v.where(F.col("service_date") <= F.lit(as_of).cast("date"))
    if customer_id is not None:
        v = v.where(F.col("customer_id") == F.lit(customer_id))
    return distinct_visits(rank_first(v, ["customer_id"], [F.col("service_date").desc()]))


def top_with_ties(df: DataFrame, order_col: str, descending: bool = True,
                  by: list[str] | None = None) -> DataFrame:
    """Rows whose ``order_col`` equals the extreme value, globally or per ``by`` group.

    A null value never wins; null group keys form their own group. The
    extreme is an aggregate (partial aggregation before any shuffle): a
    scalar subquery globally, joined back on equality per group otherwise.
    """
    agg = F.max if descending else F.min
    keys = list(by or [])
    non_null = df.where(F.col(order_col).isNotNull())
    best = non_null.groupBy(*keys).agg(agg(order_col).alias("__best"))
    if not keys:
        return non_null.where(F.col(order_col) == best.scalar())
    best = best.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)], "__best")
    cond = [F.col(k).eqNullSafe(F.col(f"__k{i}")) for i, k in enumerate(keys)]
    cond.append(F.col(order_col) == F.col("__best"))
    return non_null.join(best, cond, "left_semi")


def rank_first(df: DataFrame, partition: list[str], order: list) -> DataFrame:
    """Rows ranked first within each partition (ties kept)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("__r", F.rank().over(w)).where("__r = 1").drop("__r")


"""What each center must order, from forecast demand and stock, and who delivers it fastest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wrenchline.operators.lines import part_use

DEFAULT_MONTH = dt.date(2025, 1, 1)
HISTORY_MONTHS = 3
PAIR = ["service_center_id", "part_id"]
# Distributors record no quantities: they can deliver any.
UNLIMITED = 2 ** 63 - 1


def fastest_sources(orders: DataFrame, db) -> DataFrame:
    """``orders`` (service_center_id, part_id, order_quantity, ...) with source_id and delivery_window.

    A source is a distributor of the part, or another center with enough of it; the shortest
    delivery window wins, then the smallest id. Null and negative windows never win; without a
    source both columns are null.

    Orders and offers of a part are sorted by quantity, largest first, so the offers that can fill an
    order are those before it, and a running minimum is its best. The center itself may be that
    best, so the running best of another place is kept as well: whatever loses against a
    different place, newcomer or holder, joins the runners-up. No order meets every center.
    """
    centers = db["center_inventory"].select(
        "part_id", F.col("current_quantity").cast("long").alias("quantity"),
        F.struct("delivery_window", F.col("service_center_id").alias("source_id"),
                 F.col("service_center_id").alias("center")).alias("offer"))
    distributors = db["distributor_inventory"].select(
        "part_id", F.lit(UNLIMITED).alias("quantity"),
        F.struct("delivery_window", F.col("distributor_id").alias("source_id"),
                 F.lit(None).cast("string").alias("center")).alias("offer"))
    offers = centers.unionByName(distributors).where("offer.delivery_window >= 0 and quantity is not null")
    wanted = orders.select("part_id", F.col("order_quantity").alias("quantity"), F.struct(*orders.columns).alias("order"))
    by_quantity = Window.partitionBy("part_id").orderBy(F.col("quantity").desc(), F.col("order").isNotNull())
    before = by_quantity.rowsBetween(Window.unboundedPreceding, -1)
    so_far = by_quantity.rowsBetween(Window.unboundedPreceding, 0)
    elsewhere = ~F.col("offer.center").eqNullSafe(F.col("held.center"))
    ranked = (offers.unionByName(wanted, allowMissingColumns=True)
              .withColumn("held", F.min("offer").over(before))
              .withColumn("lost", F.when(F.col("offer").isNotNull() & F.col("held").isNotNull() & elsewhere,
                                         F.greatest("offer", "held")))
              .withColumn("runner_up", F.min("lost").over(so_far)).where("order is not null"))
    own = F.col("held.center") == F.col("order.service_center_id")
    best = F.when(own, F.col("runner_up")).otherwise(F.col("held"))
    return ranked.select("order.*", best["source_id"].alias("source_id"), best["delivery_window"].alias("delivery_window"))


def reorder_from_forecast(db, month: dt.date = DEFAULT_MONTH) -> DataFrame:
    """One row per center and part that must be ordered to meet next month's demand.

    The forecast is the mean monthly use of the three months before ``month``. What it and the
    reorder threshold need beyond the stock is ordered, in whole units and no fewer than the smallest order.
    """
    day, used = F.lit(month).cast("date"), F.col("service_date")
    recent = db["service_history"].where((used >= F.add_months(day, -HISTORY_MONTHS)) & (used < day))
    demand = part_use(db, recent, keep=("service_center_id",)).select(*PAIR, "units").dropna(subset=PAIR)
    stock = db["center_inventory"].dropna(subset=PAIR).groupBy(*PAIR).agg(
        F.sum("current_quantity").alias("current_quantity"), F.max("minimum_inventory_threshold").alias("threshold"),
        F.max("minimum_order_quantity").alias("minimum"))
    both = demand.join(stock, PAIR, "full").fillna(0, ["units", "current_quantity", "threshold", "minimum"])
    both = both.withColumn("forecast_units", F.col("units") / HISTORY_MONTHS)
    need = F.col("forecast_units") + F.col("threshold") - F.col("current_quantity")
    orders = both.where(need > 0).select(*PAIR, "forecast_units", "current_quantity", F.greatest(
        F.ceil(need), F.col("minimum").cast("long")).alias("order_quantity"))
    return fastest_sources(orders, db)

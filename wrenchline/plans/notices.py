"""Notices of late part deliveries, held against the orders they speak of."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchline.plans.analytics import business_days_between

# "<quantity> <part> from <source> delayed by <days> business days", in any case.
LATE_NOTICE = r"(?is)^(-?\d+) .* from (.*) delayed by (\d+) business days$"
DELIVERY = ["delivery_date", "service_center_id", "source_id", "quantity", "delay"]


def reconcile_late_notices(orders: DataFrame, notices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(deliveries whose numbers of late orders and notices differ, notices that can't be read).

    An order is late if a weekday lies after its promised date, up to its delivery. ``notices`` has starting_date,
    order_message and service_center_id. Both sides are counted by day, center, source, quantity and delay, where
    null equals null, so that neither missing nor wrong notices need a partner to be found.
    """
    late = orders.select(
        F.col("actual_delivery_date").alias("delivery_date"), F.col("destination_id").alias("service_center_id"),
        F.upper("source_id").alias("source_id"), F.col("quantity").cast("long").alias("quantity"),
        business_days_between(F.col("expected_delivery_date"), F.col("actual_delivery_date")).cast("long").alias("delay"),
        F.lit(1).alias("order"), F.lit(0).alias("notice")).where("delay >= 1")

    def said(group: int):
        return F.regexp_extract("order_message", LATE_NOTICE, group)

    read = notices.withColumn("__quantity", said(1).try_cast("long")).withColumn("__delay", said(3).try_cast("long"))
    readable = F.col("__quantity").isNotNull() & F.col("__delay").isNotNull()
    told = read.where(readable).select(
        F.col("starting_date").alias("delivery_date"), "service_center_id", F.upper(said(2)).alias("source_id"),
        F.col("__quantity").alias("quantity"), F.col("__delay").alias("delay"), F.lit(0).alias("order"),
        F.lit(1).alias("notice"))
    counts = late.unionByName(told).groupBy(*DELIVERY).agg(
        F.sum("order").alias("late_orders"), F.sum("notice").alias("notices"))
    return counts.where("late_orders <> notices"), read.where(~readable).select(*notices.columns)

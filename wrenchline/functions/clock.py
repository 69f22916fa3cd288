"""Column helpers for clock times, weeks and months.

Clock times are stored as integer seconds after midnight and shown as HH:mm:ss.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def clock_text(seconds: Column) -> Column:
    """Seconds after midnight as ``HH:mm:ss`` text; null stays null."""
    s = seconds.cast("long")
    return F.when(
        s.isNotNull(),
        F.format_string("%02d:%02d:%02d", F.floor(s / 3600), F.floor((s % 3600) / 60), s % 60),
    )


def end_seconds(start_seconds: Column, hours: Column) -> Column:
    """Start plus hours, rounded to whole seconds and wrapped at midnight."""
    return F.pmod(start_seconds.cast("long") + F.round(hours * 3600).cast("long"),
                  F.lit(SECONDS_PER_DAY))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def week_start(d: Column) -> Column:
    """The Monday on or before the date."""
    return F.trunc(d, "week")

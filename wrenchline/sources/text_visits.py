"""Loading visits exported as text, with free-form dates and 12-hour clock times.

Dates may be written ``yyyy-MM-dd``, ``d-MMM-yyyy`` (English month
abbreviations, including ``Sept``) or ``MMMM d, yyyy``; times as ``h:mm AM`` or ``h:mm:ss AM``.
A non-empty field that reads in none of these forms rejects the line; an
empty field is simply null. Parsing uses Spark's ``try_`` parsers, so a bad
line never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How a text of each accepted form begins, or what it holds, and the form. A text is only parsed in
# its own form, since a failed attempt costs far more than a match.
DATE_FORMATS = {r"^\d{4}-": "yyyy-MM-dd", r"^\d{1,2}-[A-Za-z]": "d-MMM-yyyy", r"^[A-Za-z]+ \d": "MMMM d, yyyy"}
TIME_FORMATS = {r"^\d+:\d+ ": "h:mm a", r"^\d+:\d+:": "h:mm:ss a"}


def _parse(text: Column, formats: dict[str, str]) -> Column:
    return F.coalesce(*[F.when(text.rlike(look), F.try_to_timestamp(text, F.lit(form)))
                        for look, form in formats.items()])


def _blank(text: Column) -> Column:
    return text.isNull() | (F.trim(text) == "")


def parse_date_text(text: Column) -> Column:
    """First of the accepted date forms that reads the text, else null."""
    t = F.regexp_replace(F.trim(text), r"(?i)(^|[^a-z])Sept($|[^a-z])", "$1Sep$2")
    return _parse(t, DATE_FORMATS).cast("date")


def parse_time_text(text: Column) -> Column:
    """Seconds after midnight of an ``h:mm AM/PM`` or ``h:mm:ss AM/PM`` time, else null."""
    # An array of one binds the parsed time to a name, so that it is parsed once and not per part.
    seconds = F.transform(F.array(_parse(F.trim(text), TIME_FORMATS)),
                          lambda t: F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t))
    return F.element_at(seconds, 1).cast("int")


def parse_text_visits(lines: DataFrame) -> DataFrame:
    """Typed visits from text lines.

    ``lines`` has ``line_no`` and text columns ``id``, ``service_date`` and
    ``starting_time`` (other columns are kept as text). Adds ``rejected`` and
    ``failed_field`` (the first unreadable field, null when accepted).
    """
    # Columns of their own, so that a field is parsed once and not at every use.
    parsed = lines.select("*", parse_date_text(F.col("service_date")).alias("__date"),
                          parse_time_text(F.col("starting_time")).alias("__time"))
    date_ok = _blank(F.col("service_date")) | F.col("__date").isNotNull()
    time_ok = _blank(F.col("starting_time")) | F.col("__time").isNotNull()
    failed = F.when(~date_ok, F.lit("service_date")).when(~time_ok, F.lit("starting_time"))
    others = [c for c in lines.columns if c not in ("line_no", "id", "service_date",
                                                     "starting_time")]
    return parsed.select(
        F.col("line_no").cast("long").alias("line_no"), "id",
        F.col("__date").alias("service_date"), F.col("__time").alias("starting_time"),
        failed.isNotNull().alias("rejected"), failed.alias("failed_field"), *others)

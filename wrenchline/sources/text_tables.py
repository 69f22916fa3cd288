"""Bulk load of any table from text columns into its declared types.

Numbers are read with ``try_cast``; dates in the accepted free-form styles
(see ``text_visits``); a start time may be written as ``h:mm AM/PM`` or as
seconds. A non-empty field that cannot be read rejects the row, and the
rejects keep the first column that failed. Empty text is null, except for
text columns, where the empty string is a real value (it marks a car that
was never serviced).
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, FloatType, IntegerType, StringType, TimestampNTZType

from wrenchline.schema import ALL_TABLES
from wrenchline.session import stored
from wrenchline.sources.tables import table_path
from wrenchline.sources.text_visits import parse_date_text, parse_time_text


def _read(text: Column, name: str, dtype) -> Column:
    t = F.trim(text)
    if isinstance(dtype, DateType):
        return parse_date_text(text)
    if name == "starting_time":
        return F.coalesce(parse_time_text(text), F.expr(f"try_cast(trim(`{name}`) AS INT)"))
    if isinstance(dtype, IntegerType):
        return t.try_cast("int")
    if isinstance(dtype, FloatType):
        return t.try_cast("float")
    if isinstance(dtype, TimestampNTZType):
        return t.try_cast("timestamp_ntz")
    return text


def parse_lines(raw: DataFrame, table: str) -> DataFrame:
    """Every line as ``loaded``, its typed row, or as ``rejected``, its text and ``failed_column``; the other is null."""
    fields = ALL_TABLES[table].schema.fields
    kinds = {f.name: f.dataType for f in fields if not isinstance(f.dataType, StringType)}
    # Each value is a column of its own first, so that it is parsed once and not at every use.
    parsed = raw.select("*", *[_read(F.col(c), c, kind).cast(kind).alias(f"__{c}") for c, kind in kinds.items()])
    failed = F.coalesce(F.lit(None).cast("string"), *[
        F.when(F.col(f"__{c}").isNull() & (F.trim(F.col(c)) != ""), F.lit(c)) for c in kinds])
    row = F.struct(*[F.col(f"__{f.name}" if f.name in kinds else f.name).alias(f.name) for f in fields])
    text = F.struct(*raw.columns, "failed_column")
    return parsed.withColumn("failed_column", failed).select(
        F.when(F.col("failed_column").isNull(), row).alias("loaded"),
        F.when(F.col("failed_column").isNotNull(), text).alias("rejected"))


def _split(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    return tuple(parsed.where(F.col(c).isNotNull()).select(f"{c}.*") for c in ("loaded", "rejected"))


def load_table(raw: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects): typed rows of ``table`` and the raw rows that could not be read.

    ``raw`` holds the table's columns as text. Rejects carry ``failed_column``.
    """
    return _split(parse_lines(raw, table))


def load_tables(exported: Mapping[str, DataFrame], target: str, at_once: int = 4) -> DataFrame:
    """Load every exported table into the new folder ``target``; returns (table_name, lines, loaded, rejected).

    Tables are written with their declared types, rejected rows as text under ``rejected/`` with
    the column that could not be read. Counts are those of the written files; the load fails if a
    line is in neither. Lines are parsed once and stored, since rows and rejects both need the result.
    Small tables leave most of a cluster idle, so ``at_once`` are loaded side by side.
    """
    spark = next(iter(exported.values())).sparkSession

    def load(name: str) -> tuple[str, int, int, int]:
        written = []
        parsed = stored(parse_lines(exported[name], name), "parsed_lines")
        for rows, folder in zip(_split(parsed), (target, f"{target}/rejected")):
            path = table_path(folder, name)
            rows.write.parquet(path)
            written.append(spark.read.schema(rows.schema).parquet(path).count())
        lines = exported[name].count()
        if lines != sum(written):
            raise RuntimeError(f"{name}: {lines} lines, but {written[0]} loaded and {written[1]} rejected")
        return name, lines, *written

    with ThreadPoolExecutor(at_once) as pool:
        counts = list(pool.map(load, exported))
    return spark.createDataFrame(counts, "table_name string, lines bigint, loaded bigint, rejected bigint")

"""Credentials in documents, and who owns them: copied examples against live-looking secrets."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Kind:
    """One kind of secret: its pattern, the group holding the value, and the value's least length."""

    name: str
    pattern: str
    group: int
    least: int


BASE_KINDS = (
    Kind("assign", r"""(?:(?i)(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 18),
    Kind("hex", r"[0-9a-f]{16,}", 0, 16),
)
# Long unbroken strings that mix letters and digits; they count only if they are not widely copied.
OWNED = Kind("owned", r"[A-Za-z0-9+/_-]{24,}", 0, 24)
MASK = "[secret]"
# A value beyond either limit is a widely copied example. One owner may well use a live secret in many texts.
MOST_OWNERS = 5
MOST_TEXTS = 50


def keyed_texts(docs: DataFrame, id_col: str, text_col: str, owner_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-2 ** 63)).alias("id"),
                       F.xxhash64(text).alias("tag"), F.col(owner_col).cast("string").alias("owner"), text.alias("text"))


def matches(texts: DataFrame, kinds: tuple[Kind, ...]) -> DataFrame:
    """(id, tag, owner, kind, rank, start, end, value) of all leftmost non-overlapping matches.

    Places count code points. Splitting a text at its matches gives the lengths between them;
    their running sum gives the places.
    """
    def numbered(rank: int) -> Callable[[Column], Column]:
        return lambda m: F.struct(F.lit(rank).alias("rank"), m["hit"].alias("hit"), m["gap"].alias("gap"))

    found = []
    for rank, kind in enumerate(kinds):
        hits = F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0))
        gaps = F.transform(F.split("text", kind.pattern, -1), lambda piece: F.length(piece).cast("long"))
        found.append(F.when(F.col("text").rlike(kind.pattern), F.transform(
            F.arrays_zip(hits.alias("hit"), gaps.alias("gap")), numbered(rank))))
    empty = F.array().cast("array<struct<rank:int,hit:string,gap:bigint>>")
    pieces = (texts.select("id", "tag", "owner", F.concat(*(F.coalesce(f, empty) for f in found)).alias("pieces"))
              .where(F.size("pieces") > 0).distinct()
              .select("id", "tag", "owner", F.posexplode("pieces").alias("turn", "piece"))
              .select("id", "tag", "owner", "turn", "piece.*"))
    # A repeated row would run into its copy, so equal rows were made one above.
    order = Window.partitionBy("id", "tag", "owner", "rank").orderBy("turn")
    so_far = F.sum(F.col("gap") + F.coalesce(F.length("hit"), F.lit(0))).over(order)
    value, least, name = F.col("hit"), F.lit(0), F.lit("")
    for rank, kind in enumerate(kinds):
        here = F.col("rank") == rank
        value = F.when(here, F.regexp_extract("hit", kind.pattern, kind.group)).otherwise(value) if kind.group else value
        least, name = F.when(here, kind.least).otherwise(least), F.when(here, F.lit(kind.name)).otherwise(name)
    return (pieces.withColumn("end", so_far).where("hit is not null")
            .select("id", "tag", "owner", name.alias("kind"), "rank",
                    (F.col("end") - F.length("hit")).alias("start"), "end", value.alias("value"))
            .where(F.length("value") >= least))


def ownership(found: DataFrame) -> DataFrame:
    """(name, texts, owners) per value hash, counted over the whole corpus.

    Copies of a text count once, for the first of their owners, so mirrors do not make a value
    common. Counts are taken in steps, so a value that everybody copies is never gathered in one place.
    """
    texts = found.groupBy("name", "tag").agg(F.min("owner").alias("owner"))
    each = texts.groupBy("name", "owner").agg(F.count("*").alias("n"))
    return each.groupBy("name").agg(F.sum("n").alias("texts"), F.count("*").alias("owners"))


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 most_owners: int = MOST_OWNERS, most_texts: int = MOST_TEXTS) -> DataFrame:
    """(id, tag, owner, kind, rank, start, end, live) of every secret found.

    The base kinds are always reported. ``live`` tells values that at most ``most_owners`` owners
    hold, in at most ``most_texts`` different texts, from widely copied examples. Long mixed
    strings outside the base kinds are added where they are live.
    """
    found = matches(keyed_texts(docs, id_col, text_col, owner_col), (*BASE_KINDS, OWNED))
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]")
    found = (found.where((F.col("kind") != OWNED.name) | mixed)
             .select("id", "tag", "owner", "kind", "rank", "start", "end", F.xxhash64("value").alias("name")))
    known = found.join(ownership(found), "name").withColumn(
        "live", (F.col("owners") <= most_owners) & (F.col("texts") <= most_texts)).drop("name", "texts", "owners")
    # An added span that overlaps a base span says nothing new.
    text = Window.partitionBy("id", "tag", "owner").orderBy("start", F.desc("end"))
    base_end = F.when(F.col("kind") != OWNED.name, F.col("end"))
    base_start = F.when(F.col("kind") != OWNED.name, F.col("start"))
    before = F.max(base_end).over(text.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.min(base_start).over(text.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (known.withColumn("before", before).withColumn("after", after)
            .where((F.col("kind") != OWNED.name) | (F.col("live")
                   & (F.coalesce("before", F.lit(-1)) <= F.col("start"))
                   & (F.coalesce("after", F.col("end")) >= F.col("end"))))
            .drop("before", "after"))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 most_owners: int = MOST_OWNERS, most_texts: int = MOST_TEXTS) -> DataFrame:
    """One row per input row: counts by kind, the digest of all base spans, all spans, and live secrets.

    Spans are written kind:start:end, in order of start and then kind. Null texts hold nothing;
    repeated rows give equal results; a null id stays null.
    """
    found = secret_spans(docs, id_col, text_col, owner_col, most_owners, most_texts)
    base = F.col("kind") != OWNED.name
    entry = F.struct("start", "rank", F.concat_ws(":", "kind", F.col("start").cast("string"), F.col("end").cast("string")).alias("shown"), base.alias("base"))
    each = found.groupBy("id", "tag", F.coalesce("owner", F.lit("")).alias("owner")).agg(
        *(F.count_if(F.col("kind") == k.name).alias(f"n_{k.name}") for k in BASE_KINDS),
        F.count_if("live").alias("n_live"), F.sort_array(F.collect_list(entry)).alias("entries"))
    rows = keyed_texts(docs, id_col, text_col, owner_col).select("id", "tag", F.coalesce("owner", F.lit("")).alias("owner"))
    none = F.array().cast(each.schema["entries"].dataType)
    entries = F.coalesce("entries", none)
    based = F.array_join(F.transform(F.filter(entries, lambda e: e["base"]), lambda e: e["shown"]), ",")
    return rows.join(each, ["id", "tag", "owner"], "left").select(
        F.when(F.col("id") > -2 ** 63, F.col("id")).alias(id_col),
        *(F.coalesce(f"n_{k.name}", F.lit(0)).cast("long").alias(f"n_{k.name}") for k in BASE_KINDS),
        F.sha2(based.cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.transform(entries, lambda e: e["shown"]), ",").alias("spans"),
        F.coalesce("n_live", F.lit(0)).cast("long").alias("n_live"))


def mask_live_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                      most_owners: int = MOST_OWNERS, most_texts: int = MOST_TEXTS) -> DataFrame:
    """``docs`` with every live-looking secret replaced by a mask; copied examples stay.

    Only rows with live secrets change. Overlapping spans are masked as one.
    """
    spans = (secret_spans(docs, id_col, text_col, owner_col, most_owners, most_texts).where("live")
             .groupBy("id", "tag").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")))
    spans = spans.select(F.col("id").alias("key"), "tag", "spans")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("record"),
                       F.coalesce(F.col(id_col).cast("long"), F.lit(-2 ** 63)).alias("key"), F.xxhash64(text).alias("tag"))
    whole = F.col(f"record.{text_col}")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        gap = F.substring(whole, (state["at"] + 1).cast("int"), F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["text"], gap, F.lit(MASK))).otherwise(state["text"]).alias("text"))

    masked = F.aggregate("spans", start, step, lambda s: F.concat(
        s["text"], F.substring(whole, (s["at"] + 1).cast("int"), F.length(whole))))
    changed = F.when(F.col("spans").isNotNull(), masked).otherwise(whole)
    return rows.join(spans, ["key", "tag"], "left").select(
        *(changed.alias(c) if c == text_col else F.col(f"record.`{c}`").alias(c) for c in docs.columns))

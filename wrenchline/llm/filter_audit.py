"""How quality filters interact: what each removes, by the order in which they run.

Every document gets a mask of the filters that it fails. Documents with equal masks fare alike in
every order, so the orders are played through once per mask and weighted by its documents.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wrenchline.session import new_work_dir

FILTERS = "ABCDE"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_flags(text: Column) -> dict[str, Column]:
    """Whether a text fails the filters that look at it alone.

    A: under 200 words. B: fewer distinct words than half of all. C: over 3 % capital letters A-Z.
    D: holds one of ``# $ % & * |``.
    """
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]"), lambda w: w != "")
    return {"A": F.size(words) < 200,
            "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * F.octet_length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.length(text),
            "D": text.rlike("[#$%&*|]")}


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, good, toxic) of every document; ``mask`` has a bit for each filter it fails, A lowest.

    E, the last filter, is failed by a text that a smaller id also has. Only digests of texts are
    shuffled, and of each text's copies only the first id is looked up, so that any number of
    copies spread over all tasks.
    """
    text = F.coalesce("text", F.lit(""))
    alone = sum((fails.cast("int") * 2 ** i for i, fails in enumerate(text_flags(text).values())), F.lit(0))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), alone.alias("alone"),
                       F.sha2(text.cast("binary"), 256).alias("digest"))
    path = new_work_dir(docs.sparkSession, "filter_masks")
    rows.write.parquet(path)
    rows = docs.sparkSession.read.schema(rows.schema).parquet(path)
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"),
                                         F.max(F.col("toxic") == 1).alias("toxic"))
    repeats = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return rows.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left").select(
        "part", (F.col("alone") + repeats.cast("int") * 16).alias("mask"),
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))


def fold_order(order: Column) -> Column:
    """The five steps of one order for a cell of documents with equal ``mask``, weighted by their number.

    The fold carries whether the documents are still there; each step adds a struct of counts.
    """
    none = F.lit(0).cast("long")

    def step(state: Column, place: Column) -> Column:
        name = F.substring(order, place, F.lit(1))
        bit = F.pow(F.lit(2), F.instr(F.lit(FILTERS), name) - 1).cast("int")
        fails = F.col("mask").bitwiseAND(bit) != 0
        there = state["there"]
        now = F.struct(
            F.when(there & ~fails, F.col("n")).otherwise(none).alias("kept"),
            F.when(there & fails, F.col("n")).otherwise(none).alias("removed"),
            F.when(~there & fails, F.col("n")).otherwise(none).alias("redundant"),
            F.when(F.col("mask") == bit, F.col("n")).otherwise(none).alias("unique_fails"),
            F.when(there & fails, F.col("n_good")).otherwise(none).alias("good_lost"),
            F.when(there & fails, F.col("n_toxic")).otherwise(none).alias("toxic_lost"))
        return F.struct((there & ~fails).alias("there"), F.concat(state["steps"], F.array(now)).alias("steps"))

    counts = ", ".join(f"{c}: bigint" for c in COUNTS)
    start = F.struct(F.lit(True).alias("there"), F.array().cast(f"array<struct<{counts}>>").alias("steps"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(len(FILTERS))), start, step, lambda state: state["steps"])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts per part of the corpus, order of the filters and step in it.

    ``docs`` has doc_id, text and lang, which names the part (null: the empty string); ``labels``
    has doc_id, quality and toxic. A null text is empty. A null id has no smaller one and no
    label; repeated rows count each time, and an id with several labels has the marks of all. An
    empty table gives no rows. Counts: ``kept`` after the step, ``removed`` by it, ``redundant`` (fails it,
    but was removed earlier), ``unique_fails`` (fails only this filter), ``good_lost`` and
    ``toxic_lost`` (labelled documents among the removed), ``shapley`` (what this filter removes,
    summed over all orders).
    """
    orders = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    cells = failed_filters(docs, labels).groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.count_if("good").alias("n_good"), F.count_if("toxic").alias("n_toxic"))
    folded = cells.select("part", F.flatten(F.transform(orders, fold_order)).alias("steps"))
    merged = folded.groupBy("part").agg(F.collect_list("steps").alias("cells")).select("part", F.aggregate(
        F.slice("cells", 2, 2 ** len(FILTERS)), F.element_at("cells", 1), lambda total, cell: F.zip_with(
            total, cell, lambda a, b: F.struct(*[(a[c] + b[c]).alias(c) for c in COUNTS]))).alias("steps"))
    place, size = F.col("place"), len(FILTERS)
    rows = merged.select("part", F.posexplode("steps").alias("place", "counts")).select(
        "part", F.element_at(orders, F.floor(place / size).cast("int") + 1).alias("filter_order"),
        (place % size + 1).alias("step"), "counts.*")
    one_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return rows.withColumn("shapley", F.sum("removed").over(one_filter))

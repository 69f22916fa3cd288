"""SimHash fingerprints of documents, and all fingerprints within a Hamming radius."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
HALF = 32
LANES = (1 << HALF) | 1


def simhash(rows: DataFrame, keys: list[str], texts: dict[str, str]) -> DataFrame:
    """(``keys``, one fingerprint column per entry of ``texts``) for every distinct key.

    ``texts`` maps a fingerprint's name to its text column. Each occurrence of a word votes on all
    64 bits, for a bit where the word's hash has a one, against it where it has a zero. Long,
    telling words outweigh common short ones: weights are 1, 2, 4, 7, 11, ... from lengths 1, 2, 4,
    8, 16, ... on. Bits that win are set. Votes are summed before any exchange, two bits to a number;
    no weight exceeds the word's length, so the sums hold for any text. A text without words has
    the fingerprint zero; null counts as empty.
    """
    names = list(texts)
    sides = rows.select(*keys, F.posexplode(F.array(*(F.coalesce(F.col(c), F.lit("")) for c in texts.values())))
                        .alias("which", "side"))
    # explode_outer, since explode would split each text twice: first to see whether it has words.
    words = sides.select(*keys, "which", F.explode_outer(F.split(F.lower("side"), r"\s+")).alias("word"))
    # The half keeps the logarithm off whole numbers, where rounding could tip it.
    doublings = F.floor(F.log2(F.length("word") + F.lit(0.5)))
    weight = F.when(F.length("word") > 0, F.shiftright(doublings * (doublings + 1), 1) + 1).otherwise(0)
    terms = words.select(*keys, "which", F.xxhash64("word").alias("h"), weight.alias("weight"))
    ones = [F.sum(F.shiftrightunsigned("h", i).bitwiseAND(F.lit(LANES)) * F.col("weight")).alias(f"b{i}")
            for i in range(HALF)]
    votes = terms.groupBy(*keys, "which").agg(F.sum("weight").alias("n"), *ones)
    fingerprint = F.lit(0).cast("long")
    for i in range(HALF):
        for bit, ballots in ((i, F.col(f"b{i}").bitwiseAND(F.lit((1 << HALF) - 1))),
                             (i + HALF, F.shiftrightunsigned(f"b{i}", HALF))):
            fingerprint = fingerprint.bitwiseOR(
                F.when(ballots * 2 > F.col("n"), F.lit(signed(1 << bit))).otherwise(F.lit(0)))
    each = votes.select(*keys, "which", fingerprint.alias("fingerprint"))
    return each.groupBy(*keys).agg(*(F.max(F.when(F.col("which") == i, F.col("fingerprint"))).alias(name)
                                     for i, name in enumerate(names)))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def hexadecimal(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def block_masks(radius: int) -> list[int]:
    """The bits that each table keeps in front.

    Of ``radius`` + 3 blocks at most ``radius`` differ between near fingerprints, so some
    choice of three blocks is equal in both.
    """
    blocks = radius + 3
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    return [sum(((1 << edges[b + 1]) - (1 << edges[b])) for b in chosen) for chosen in combinations(range(blocks), 3)]


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_pairs(fingerprints: DataFrame, radius: int = 3, column: str = "fingerprint") -> DataFrame:
    """(a, b, distance) for all pairs of distinct fingerprints a < b within ``radius`` bits.

    One table per choice of blocks holds every fingerprint under its bits there. Partners meet
    in a table by an equi-join and are reported by the first table that brings them together.
    Pass distinct texts or many copies: only distinct fingerprints are compared. Nulls are left out.
    The tables hold far more rows than Spark expects of an exploded array, so they are merged and
    never broadcast.
    """
    masks = [signed(m) for m in block_masks(radius)]
    own = fingerprints.select(F.col(column).alias("f")).where("f is not null").distinct()
    tables = own.select("f", F.posexplode(F.array(*(F.col("f").bitwiseAND(F.lit(m)) for m in masks)))
                        .alias("table", "front"))
    other = tables.select(F.col("f").alias("g"), "table", "front")
    differ = F.col("f").bitwiseXOR(F.col("g"))
    first = F.coalesce(*(F.when(differ.bitwiseAND(F.lit(m)) == 0, F.lit(i)) for i, m in enumerate(masks)))
    return (tables.join(other.hint("merge"), ["table", "front"])
            .where((F.col("f") < F.col("g")) & (F.bit_count(differ) <= radius) & (first == F.col("table")))
            .select(F.col("f").alias("a"), F.col("g").alias("b"), F.bit_count(differ).alias("distance")))


def near_counts(fingerprints: DataFrame, radius: int = 3, column: str = "fingerprint") -> DataFrame:
    """(fingerprint, n_near): rows with a fingerprint within ``radius`` bits, its own rows included."""
    sizes = fingerprints.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("f")).agg(
        F.count("*").alias("rows"))
    pairs = near_pairs(fingerprints, radius, column)
    both = pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    others = both.join(sizes, F.col("b") == F.col("f")).groupBy("a").agg(F.sum("rows").alias("others"))
    return (sizes.join(others, F.col("f") == F.col("a"), "left")
            .select(F.col("f").alias(column), (F.col("rows") + F.coalesce("others", F.lit(0))).alias("n_near")))

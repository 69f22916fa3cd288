"""Near-duplicate documents by SimHash, linked over an inverted index of fingerprint bytes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wrenchline.llm.repeated_windows import stored
from wrenchline.operators.components import connected_components

BYTES = 8
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def simhash_of(text: bytes, shingle: int = 3) -> int:
    """Unsigned 64-bit fingerprint: a bit is set if over half of the shingles' hashes have it.

    Shingles are runs of ``shingle`` words, repeats included; a shorter text is one shingle,
    a text without words has the fingerprint zero. ASCII letters are lower-cased.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    last = ends[shingle - 1:].tolist() or [len(joined)]
    first = (ends - sizes)[:len(last)].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(first, last, strict=True)], "<u8")
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[part:part + 4096].view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) with the fingerprint as a signed long; a null text is empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash_of(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle)
                               for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values.view(np.int64))],
                                             ["id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        hashed, "id long, fingerprint long")


def near_links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """(a, b) for all pairs of the distinct fingerprints that differ in at most ``max_bits`` bits.

    Such pairs share at least ``8 - max_bits`` of their eight bytes in place. A posting list of
    one byte would hold a 256th of the corpus and its pairs would grow with the square of that,
    so a list stands for the least number of shared bytes at once: its members have reached the
    count when they meet. Each pair's shared bytes are then tallied, which also names the one
    list that reports it, and the bits are compared. The lists hold every fingerprint once per
    choice of bytes, far more rows than Spark expects of an exploded array, so they are merged
    and never broadcast.
    """
    if not 0 <= max_bits < BYTES:
        raise ValueError("max_bits must be from 0 to 7")
    kept = list(combinations(range(BYTES), BYTES - max_bits))
    masks = [sum(255 << 8 * place for place in chosen) for chosen in kept]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    lists = distinct.select(F.col("fingerprint").alias("a"), F.posexplode(F.array(*(
        F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))).alias("places", "shared"))
    other = lists.select(F.col("a").alias("b"), "places", "shared")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    tally = sum(F.when(differ.bitwiseAND(F.lit((255 << 8 * p) - ((1 << 64) if p == 7 else 0))) == 0, 1).otherwise(0)
                for p in range(BYTES))
    first = F.coalesce(*(F.when(differ.bitwiseAND(F.lit(m)) == 0, F.lit(i)) for i, m in enumerate(masks)))
    return (lists.join(other.hint("merge"), ["places", "shared"])
            .where((F.col("a") < F.col("b")) & (F.bit_count(differ) <= max_bits)
                   & (tally >= BYTES - max_bits) & (first == F.col("places"))).select("a", "b"))


def link_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """(``id_col``, fingerprint, component_id) of every row.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, directly or
    through others; component_id is the smallest id among them. Copies share a fingerprint and
    count once in the search. Rows with a null id keep it and join their component, whose id is
    null only if all of its ids are.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    groups = connected_components(near_links(classes.select("fingerprint"), max_bits))
    labelled = (classes.join(groups, F.col("fingerprint") == F.col("node"), "left")
                .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")))
    least = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    names = labelled.join(least, "component").select("fingerprint", "component_id")
    return prints.join(names, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest id.

    Null ids come last, equal ids are told apart by text, and a repeated row stays once. Groups
    depend on texts alone, so these are grouped under their hashes and copies count once. Joins
    are merged, as every side grows with the corpus.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.xxhash64(text).alias("name"), text.alias("text"))
    groups = link_near_duplicates(texts, shingle, max_bits, "name", "text").select("name", "component_id").distinct()
    place = F.struct(F.col(id_col).isNull().alias("unnamed"), F.coalesce(F.col(id_col).cast("long"), F.lit(0)).alias("id"))
    least = docs.select(F.xxhash64(text).alias("name"), place.alias("place")).groupBy("name").agg(F.min("place").alias("place"))
    first = (least.join(groups.hint("merge"), "name").groupBy("component_id").agg(F.min(F.struct("place", "name")).alias("first"))
             .select("first.name", "first.place.*"))
    keys = ["name", "unnamed", "id"]
    rows = docs.select(F.xxhash64(text).alias("name"), place.alias("place"),
                       F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("record")).select("name", "place.*", "record")
    turn = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return rows.join(first.hint("merge"), keys).withColumn("turn", turn).where("turn = 1").select("record.*")

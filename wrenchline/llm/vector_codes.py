"""Compression of vectors: each part of a vector becomes the number of a codebook entry.

Codebooks are fitted by whole-number k-means. A task finds the nearest entries of all its parts by a
trie over their sorted values: parts that begin alike share the distances of what they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrenchline.session import new_work_dir

PARTS, ENTRIES, ROUNDS = 4, 256, 4
SCALE = 1024
# Components beyond this many steps count as this many, so that sums of squares stay exact.
FARTHEST = 2 ** 24


def squares(rows: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distances between whole-number rows and entries, exact."""
    most = max((int(np.abs(x).max(initial=0)) for x in (rows, book)))
    if 4 * rows.shape[1] * most ** 2 < 2 ** 53:
        # Products of doubles are exact here and much faster than those of integers.
        rows, book = rows.astype(float), book.astype(float)
    return ((rows ** 2).sum(1)[:, None] - 2 * (rows @ book.T) + (book ** 2).sum(1)).astype(np.int64)


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry (of equals the lowest) and its squared distance, for each row of ``parts``.

    Rows that share their first values form a node of the trie. The walk goes depth first, adds to
    each node's distances those of the values that all its rows share, and ends where a row parts
    from all others.
    """
    n, width = parts.shape
    entry, distance = np.zeros(n, np.int64), np.zeros(n, np.int64)
    if n == 0 or width == 0:
        return entry, distance
    order = np.lexsort(parts.T[::-1])
    rows = parts[order]
    differs = rows[1:] != rows[:-1]
    shared = np.concatenate(([0], np.where(differs.any(1), differs.argmax(1), width)))
    nodes = [(0, n, 0, np.zeros(len(book), np.int64))]
    while nodes:
        low, high, depth, above = nodes.pop()
        fork = int(shared[low + 1:high].min(initial=width))
        here = above + squares(rows[low:low + 1, depth:fork], book[:, depth:fork])[0]
        starts = np.concatenate(([low], low + 1 + np.flatnonzero(shared[low + 1:high] == fork)))
        ends = np.append(starts[1:], high)
        if fork == width:
            entry[low:high], distance[low:high] = here.argmin(), here.min()
            continue
        alone = ends - starts == 1
        if alone.any():
            leaves = starts[alone]
            found = here + squares(rows[leaves, fork:], book[:, fork:])
            entry[leaves], distance[leaves] = found.argmin(1), found.min(1)
        nodes += [(a, b, fork, here) for a, b in zip(starts[~alone].tolist(), ends[~alone].tolist())]
    back = np.empty_like(order)
    back[order] = np.arange(n)
    return entry[back], distance[back]


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), width)


def whole_numbers(vector: Column) -> Column:
    """Components in steps of 1/1024, rounded down."""
    return F.transform(vector, lambda x: F.floor(F.greatest(F.least(
        x.cast("double") * SCALE, F.lit(float(FARTHEST))), F.lit(-float(FARTHEST)))).cast("int"))


def entry_sums(parts: DataFrame, books: np.ndarray) -> DataFrame:
    """(part, entry, place, total, n): per entry, the weighted sums of the parts nearest to it."""
    width = books.shape[2]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            part, weight = (batch.column(c).to_numpy() for c in ("part", "weight"))
            values = matrix(batch.column("values"), width)
            for p in np.unique(part):
                chosen = part == p
                entry, _ = nearest(values[chosen], books[p])
                np.add.at(sums[p], entry, values[chosen] * weight[chosen][:, None])
                np.add.at(counts[p], entry, weight[chosen])
        p, e = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(p, pa.int32()), pa.array(e, pa.int32()), pa.array(list(sums[p, e]), pa.list_(pa.int64())),
             pa.array(counts[p, e])], ["part", "entry", "sums", "n"])

    found = parts.mapInArrow(add, "part int, entry int, sums array<long>, n long")
    return (found.select("part", "entry", "n", F.posexplode("sums").alias("place", "total"))
            .groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))


def fit_codebooks(kept: DataFrame, width: int, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, place) after ``rounds`` rounds over all vectors.

    Equal parts are counted once and stored in sorted order, so that a task's share of them has long
    common beginnings. The driver gets the first vectors and each round's sums, no more than the
    codebooks hold.
    """
    spark = kept.sparkSession
    first = [r["values"] for r in kept.orderBy(F.col("id").asc_nulls_last(), "values").limit(entries).collect()]
    books = np.array(first, np.int64).reshape(len(first), parts, width).transpose(1, 0, 2).copy()
    cut = F.array(*[F.slice("values", 1 + p * width, width) for p in range(parts)])
    distinct = (kept.select(F.posexplode(cut).alias("part", "values")).groupBy("part", "values")
                .agg(F.count("*").alias("weight")).repartitionByRange("part", "values")
                .sortWithinPartitions("part", "values"))
    path = new_work_dir(spark, "vector_parts")
    distinct.write.parquet(path)
    distinct = spark.read.schema("part int, values array<int>, weight long").parquet(path)
    for _ in range(rounds):
        for r in entry_sums(distinct, books).collect():
            books[r["part"], r["entry"], r["place"]] = r["total"] // r["n"]
    return books


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label", parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(``id_col``, ``label_col``, codes, error) of every usable vector, and the codebooks.

    ``codes`` is binary, a byte per part; ``error`` is the squared distance between vector and
    entries, in steps of 1/1024. Vectors that are null or hold null, NaN or infinite components are
    left out. A vector shorter than the longest, or than a multiple of ``parts``, counts as if zeros
    followed. Null ids come last among the first entries; repeated rows are coded each time; other
    columns are ignored; an empty table gives no rows.
    """
    if entries > 256:
        raise ValueError("a code is one byte, so a codebook holds 256 entries at most")
    spark, vector = vectors.sparkSession, F.col(vector_col)
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.where(usable).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), whole_numbers(vector).alias("values"))
    path = new_work_dir(spark, "whole_vectors")
    kept.write.parquet(path)
    kept = spark.read.schema(kept.schema).parquet(path)
    width = -(-(kept.agg(F.max(F.size("values"))).first()[0] or 0) // parts)
    zeros = F.array_repeat(F.lit(0), F.greatest(F.lit(parts * width) - F.size("values"), F.lit(0)))
    kept = kept.withColumn("values", F.concat("values", zeros))
    books = fit_codebooks(kept, width, parts, entries, rounds)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch.column("values"), parts * width)
            found = [nearest(values[:, p * width:(p + 1) * width], books[p]) for p in range(parts)]
            codes = np.stack([entry for entry, _ in found], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array(sum(distance for _, distance in found))], ["id", "label", "codes", "error"])

    kinds = [kept.schema[c].dataType.simpleString() for c in ("id", "label")]
    coded = kept.mapInArrow(code, f"id {kinds[0]}, label {kinds[1]}, codes binary, error long")
    return coded.withColumnsRenamed({"id": id_col, "label": label_col}), books

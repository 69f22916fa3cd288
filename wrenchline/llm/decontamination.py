"""Benchmark items inside training documents, by size-partitioned MinHash containment search."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchline.llm.token_arrays import SpanHashes, chunks, utf8_arrays, word_bounds

# Letters, digits and everything beyond ASCII make words; the text is lower-cased before.
IS_GAP = np.array([not (chr(b).isalnum() or b > 127) for b in range(128)] + [False] * 128)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
BLOCK_CHARS = 16_000_000
TABLE_BITS = 22


def shingles(words: list[str], size: int) -> set[tuple[str, ...]]:
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def hashed_shingles(data: np.ndarray, offsets: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(size, hashes, row of each) of all word shingles of the given sizes."""
    starts, ends, bounds = word_bounds(data, offsets, IS_GAP)
    words = SpanHashes(SpanHashes(data).spans(starts, ends))
    for size in sizes:
        if len(starts) < size:
            continue
        hashes = words.sliding(size)
        yield size, hashes, bounds


class ItemIndex:
    """MinHash sketches of a block of items, by size class.

    If a document holds the share ``threshold`` of an item's n shingles, it lacks at most
    n - ceil(threshold * n) of them, so one of that many plus one smallest hashes must be in
    the document. Each size class (up to 1, 2, 4, ... shingles) keeps as many as its largest
    item needs.
    """

    def __init__(self, items: list[tuple[int, str]], shingle: int, threshold: float):
        self.sets: list[tuple[int, int, set]] = []
        sketches: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for item, text in items:
            words = WORD.findall(text)
            size = min(shingle, len(words))
            if not size:
                continue
            data = np.frombuffer(text.encode(), np.uint8)
            _, hashes, _ = next(hashed_shingles(data, np.array([0, len(data)]), [size]))
            hashes = np.unique(hashes)
            top = 1 << (len(hashes) - 1).bit_length()
            for h in hashes[:top - ceil(threshold * top - 1e-9) + 1].tolist():
                sketches[size].append((h, len(self.sets)))
            self.sets.append((item, size, shingles(words, size)))
        self.sketches = {}
        for size, entries in sketches.items():
            entries.sort()
            hashes = np.array([h for h, _ in entries], np.uint64)
            seen = np.zeros(1 << TABLE_BITS, bool)
            seen[hashes >> np.uint64(64 - TABLE_BITS)] = True
            self.sketches[size] = hashes, np.array([i for _, i in entries]), seen

    def candidates(self, data: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int]]:
        """(row, position in ``sets``) of documents that hold a hash of an item's sketch."""
        found: set[tuple[int, int]] = set()
        for size, hashes, bounds in hashed_shingles(data, offsets, list(self.sketches)):
            known, items, seen = self.sketches[size]
            at = np.flatnonzero(seen[hashes >> np.uint64(64 - TABLE_BITS)])
            low, high = np.searchsorted(known, hashes[at], "left"), np.searchsorted(known, hashes[at], "right")
            held = np.flatnonzero(high > low)
            rows = np.searchsorted(bounds, at[held], "right") - 1
            for row, a, b in zip(rows.tolist(), low[held].tolist(), high[held].tolist(), strict=True):
                found.update((row, int(i)) for i in items[a:b])
        return found


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle: int = 5, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(``id_col``, ``item_col``, containment) for each document that holds enough of an item.

    Containment is the share of the item's distinct word shingles found in the document, compared
    as words without case and punctuation. Items of fewer than ``shingle`` words are one shingle.
    Items are searched in blocks of about ``block_chars`` characters, each with one scan of the
    documents, so any number of items fits. Null and empty texts match nothing; repeated rows
    are reported as often as they occur; null ids stay null.
    """
    items = items.select(F.col(item_col).cast("long").alias("item"), F.lower(item_text_col).alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_chars))
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.lower(text_col).alias("text"))

    def search(block: int) -> DataFrame:
        own = items.where(F.col("text").isNotNull() & (F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block))
        index = ItemIndex([(r["item"], r["text"]) for r in own.collect()], shingle, threshold)

        def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                data, offsets = utf8_arrays(batch.column("text"))
                rows, found, shares = [], [], []
                for i, j in chunks(offsets):
                    own_sets: dict[tuple[int, int], set] = {}
                    part = data[offsets[i]:offsets[j]]
                    for row, k in sorted(index.candidates(part, offsets[i:j + 1] - offsets[i])):
                        item, size, wanted = index.sets[k]
                        if (row, size) not in own_sets:
                            own_sets = {(row, size): shingles(WORD.findall(batch.column("text")[i + row].as_py()), size)}
                        share = len(wanted & own_sets[row, size]) / len(wanted)
                        if share >= threshold:
                            rows.append(i + row)
                            found.append(item)
                            shares.append(share)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(found, pa.int64()),
                     pa.array(shares, pa.float64())], ["id", "item", "containment"])

        return source.mapInArrow(verified, "id long, item long, containment double")

    return reduce(DataFrame.unionByName, (search(b) for b in range(blocks))).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "containment")

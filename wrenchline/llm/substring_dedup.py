"""Removal of word passages that repeat across documents, found by recompression.

Recompression shortens all texts at once: rounds name runs of one symbol, then pairs of
neighbours, and each name stands for its symbols from then on. A name is a hash of the parts
it joins, so every task gives equal parts the same name without asking any other. Whether two
symbols join depends on them alone (a bit of their names puts them on the left or right
side), hence equal passages get the same symbols except near their ends. Each passage is
represented by the longest symbol of its interior. Spark counts these symbols over the whole
corpus; passages can only repeat where they share one, and there their words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchline.llm.repeated_windows import Windows, repeated_spans
from wrenchline.llm.suffix_dedup import covered, keyed
from wrenchline.llm.token_arrays import U64, SpanHashes, chunks, mix, utf8_arrays, word_bounds

# (kind, longest symbol in words that takes part). A run joins only when it is this long in all.
ROUNDS = (("runs", 2), ("pairs", 1), ("pairs", 2))


def margin(rounds: tuple[tuple[str, int], ...] = ROUNDS) -> tuple[int, int]:
    """(words on either side that decide a symbol, longest symbol in words)."""
    side, longest = 0, 1
    for kind, limit in rounds:
        side += max(longest, limit) if kind == "runs" else longest
        longest = max(longest, limit if kind == "runs" else 2 * min(limit, longest))
    return side, longest


def recompress(words: np.ndarray, offsets: np.ndarray,
               rounds: tuple[tuple[str, int], ...] = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """(name, first word) of the symbols that the texts' words end up in."""
    name, start = words.copy(), np.arange(len(words) + 1)
    for number, (kind, limit) in enumerate(rounds):
        size = np.diff(start)
        border = np.isin(start[1:-1], offsets)
        if kind == "runs":
            joined = (name[1:] == name[:-1]) & ~border
            head = np.flatnonzero(np.concatenate(([True], ~joined)))
            total = np.diff(np.append(start[head], start[-1]))
            count = np.diff(np.append(head, len(name)))
            fits = np.repeat((count > 1) & (total <= limit), count)
            first = np.zeros(len(name), bool)
            first[head] = True
            names = np.where(fits, mix(name + np.repeat(count, count).astype(np.uint64)), name)
            keep = first | ~fits
        else:
            side = (mix(name ^ U64(number + 1)) & U64(1)).astype(bool)
            small = size <= limit
            pair = np.flatnonzero(side[:-1] & ~side[1:] & small[:-1] & small[1:] & ~border)
            names = name.copy()
            names[pair] = mix(name[pair] * U64(3) + name[pair + 1])
            keep = np.ones(len(name), bool)
            keep[pair + 1] = False
        name, start = names[keep], np.append(start[:-1][keep], start[-1])
    return name, start[:-1]


def word_arrays(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Chunks of (first row, hash of each word, offsets of the texts in words)."""
    data, offsets = utf8_arrays(column)
    for i, j in chunks(offsets):
        part = data[offsets[i]:offsets[j]]
        starts, ends, bounds = word_bounds(part, offsets[i:j + 1] - offsets[i])
        yield i, SpanHashes(part).spans(starts, ends), bounds


def without_repeated_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id",
                              text_col: str = "text") -> DataFrame:
    """Each text without the words of ``length``-word passages that a smaller id also holds.

    Words are runs of anything but ASCII white space. Passages are judged on the input.
    Returns (``id_col``, n_words, n_removed, kept): ``kept`` joins the remaining words by one
    blank. One row per input row; a null text has no words, a null id is the smallest and
    stays null, rows under one id never remove each other's words. ``length`` must exceed the
    margin of the recompression rounds (16 words).
    """
    side, longest = margin()
    shape = Windows(length, 2 * side + longest, vouched=False)

    def symbols(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each context is named after the symbol in its middle; longer symbols rank first, then smaller names."""
        names = np.zeros(len(words) - shape.context + 1, np.uint64)
        ranks = ~names
        name, start = recompress(words, offsets)
        size = np.diff(start, append=len(words)).astype(np.uint64)
        inside = (start >= side) & (start - side < len(names))
        names[start[inside] - side] = name[inside]
        ranks[start[inside] - side] = U64(longest) - size[inside] << U64(60) | mix(name[inside]) >> U64(4)
        return names, ranks

    source = keyed(docs, id_col, text_col)
    spans = repeated_spans(source, shape, "uint64", word_arrays, symbols, across_ids=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("text"), batch.column("spans"), strict=True):
                words = text.as_py().encode().split()
                gone = covered(found.as_py(), len(words))
                if found.is_valid:
                    kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
                else:
                    kept = words
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            columns = zip(*rows, strict=True) if rows else [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, t) for c, t in zip(
                    columns, (pa.int64(), pa.int64(), pa.string()), strict=True))],
                ["id", "n_words", "n_removed", "kept"])

    out = source.join(spans, ["id", "tag"], "left").mapInArrow(
        cut, "id long, n_words long, n_removed long, kept string")
    return out.select(F.when(F.col("id") > -2 ** 63, F.col("id")).alias(id_col),
                      "n_words", "n_removed", "kept")

"""Removal of byte strings that occur more than once, by suffix order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchline.llm.repeated_windows import Windows, repeated_spans
from wrenchline.llm.token_arrays import chunks, utf8_arrays


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, tag, text): texts under one id are told apart by their hash; a null id is the smallest."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-2 ** 63)).alias("id"),
                       F.hash(text).alias("tag"), text.alias("text"))


def byte_arrays(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    data, offsets = utf8_arrays(column)
    for i, j in chunks(offsets):
        yield i, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]


def covered(spans: list[dict] | None, length: int) -> np.ndarray:
    """Which of ``length`` tokens lie in any of the spans."""
    edge = np.zeros(length + 1, np.int32)
    if spans:
        np.add.at(edge, [s["start"] for s in spans], 1)
        np.add.at(edge, [s["end"] for s in spans], -1)
    return np.cumsum(edge[:length]) > 0


def without_repeated_bytes(docs: DataFrame, length: int = 400, keep_first: bool = True,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text without the bytes of strings of ``length`` bytes that occurred before.

    A string counts as repeated where the longest previous factor of its first byte, the
    longest match with anything that starts earlier, has at least ``length`` bytes. Matches
    are judged on the input and stay within one text. With ``keep_first=False`` all copies
    go, the first too.

    Returns (``id_col``, n_bytes, n_removed, n_spans, kept): ``kept`` is binary, since a cut
    may fall inside a character. One row per input row; a null text is empty, a null id comes
    before all others and stays null, and repeated rows are separate texts at one place.
    """
    source = keyed(docs, id_col, text_col)
    spans = repeated_spans(source, Windows(length, length // 2), "uint8", byte_arrays, keep_first=keep_first)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_arrays(batch.column("text"))
            rows = []
            for d, found in enumerate(batch.column("spans")):
                text = data[offsets[d]:offsets[d + 1]]
                if not found.is_valid:
                    rows.append((len(text), 0, 0, text.tobytes()))
                    continue
                gone = covered(found.as_py(), len(text))
                runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((len(text), int(gone.sum()), runs, text[~gone].tobytes()))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, t) for c, t in zip(
                    columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True))],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    out = source.join(spans, ["id", "tag"], "left").mapInArrow(
        cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.select(F.when(F.col("id") > -2 ** 63, F.col("id")).alias(id_col),
                      "n_bytes", "n_removed", "n_spans", "kept")

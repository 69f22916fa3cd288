"""Packing of token sequences: all documents end to end, cut into windows of equal length."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wrenchline.llm.token_arrays import chunks
from wrenchline.session import new_work_dir

WINDOW = 2048
END_ID = 1

# How byte-level vocabularies split a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_symbols() -> dict[str, int]:
    """Byte-level vocabularies write a visible byte as its own character, the others as those from U+0100 on."""
    shown = [b for b in range(256) if chr(b).isprintable() and b != 0x20]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def encoder_of(vocabulary: bytes) -> tiktoken.Encoding:
    """One encoder per worker process, from the bytes of a ``tokenizers`` file with a byte-level BPE model.

    Names of special tokens are ordinary text.
    """
    stored = json.loads(vocabulary)
    model, split = stored["model"], stored["pre_tokenizer"]
    pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    made = [model["vocab"][a + b] for a, b in pairs]
    if stored["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or made != sorted(made):
        raise ValueError("only plain byte-level vocabularies with ids in the order of merges are supported")
    special, symbols = {t["content"] for t in stored["added_tokens"]}, byte_symbols()
    ranks = {bytes(symbols[c] for c in t): i for t, i in model["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte_level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


def token_ids(docs: DataFrame, vocabulary_path: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """(part, before, id, doc_tokens, ids): each document's ids, and how many its task made before it."""
    vocabulary = Path(vocabulary_path).read_bytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = encoder_of(vocabulary), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            texts = batch.column("text")
            sizes = [len(t.as_buffer()) if t.is_valid else 0 for t in texts]
            for i, j in chunks(np.concatenate(([0], np.cumsum(sizes))), 4 << 20):
                ids = [np.array(encoder.encode_ordinary(t or ""), "<u4").tobytes() + end
                       for t in texts.slice(i, j - i).to_pylist()]
                n = np.array([len(x) // 4 for x in ids], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(n), part, np.int32)), pa.array(before + np.cumsum(n) - n),
                     batch.column("id").slice(i, j - i), pa.array(n), pa.array(ids, pa.binary())],
                    ["part", "before", "id", "doc_tokens", "ids"])
                before += int(n.sum())

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(encode, f"part int, before long, id {kind}, doc_tokens long, ids binary")


def pack_documents(docs: DataFrame, vocabulary_path: str, window: int = WINDOW, end_id: int = END_ID,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents in windows of ``window`` tokens; only the last window can be shorter.

    Each document is its ids and ``end_id``, and follows the one before without a gap. One pass
    encodes and stores the ids with their place in their task; the tasks' totals, one row each, then
    say where a task begins in the corpus. A document that crosses the end of a window has a piece on
    either side, so no rows need to meet. Returns ``id_col``, doc_tokens, start (ids before
    the piece in its document), length, sequence_id, offset (ids before it in its window) and ids
    (binary, little-endian unsigned 32-bit). A null text is empty and gives ``end_id`` alone; null
    ids and repeated rows are packed like others, other columns are ignored, an empty table gives no rows.
    """
    spark = docs.sparkSession
    stored = token_ids(docs, vocabulary_path, end_id, id_col, text_col)
    path = new_work_dir(spark, "token_ids")
    stored.write.option("compression", "zstd").parquet(path)
    stored = spark.read.schema(stored.schema).parquet(path)
    totals = stored.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("begin"))
    placed = stored.join(F.broadcast(begins), "part").withColumn("at", F.col("begin") + F.col("before"))
    end = F.col("at") + F.col("doc_tokens")

    def piece(sequence):
        start = F.greatest(sequence * window, F.col("at"))
        length = F.least((sequence + 1) * window, end) - start
        first = start - F.col("at")
        return F.struct(first.alias("start"), length.alias("length"), sequence.alias("sequence_id"),
                        (start - sequence * window).alias("offset"),
                        F.substring("ids", (first * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"))

    windows = F.sequence(F.floor(F.col("at") / window), F.floor((end - 1) / window))
    return placed.select(F.col("id").alias(id_col), "doc_tokens", F.inline(F.transform(windows, piece)))


def packed_sequences(pieces: DataFrame, window: int = WINDOW, pad_id: int = 0) -> DataFrame:
    """(sequence_id, n_tokens, ids): whole windows put together from ``pack_documents``.

    A short last window is filled with ``pad_id``, unless its length is a power of two.
    """
    whole = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    n = F.col("n_tokens")
    missing = F.when(n.bitwiseAND(n - 1) == 0, 0).otherwise(window - n).cast("int")
    ids = F.aggregate("parts", F.lit(b""), lambda joined, part: F.concat(joined, part["ids"]))
    return whole.select("sequence_id", "n_tokens",
                        F.concat(ids, F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), missing))).alias("ids"))

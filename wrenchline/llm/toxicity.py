"""Toxicity by multiple-instance learning: sentence scores trained from document labels."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 8000
CACHED_TOKENS = 1_000_000
LETTERS = re.compile(r"[^\W\d_]+")
SPANS = "array<struct<first_word:int,last_word:int,score:double>>"


def features(token: str) -> list[str]:
    """The words of a token and, for longer ones, the beginnings that inflected forms share."""
    found = []
    for word in LETTERS.findall(token.lower()):
        found.append(word)
        found += [f"{word[:k]}-" for k in (4, 5, 6) if len(word) > k]
    return found


@dataclass
class SentenceModel:
    """Weights of features; a sentence's score is the logistic function of their sum and the bias.

    A document is toxic if any of its sentences is: its score is the noisy-or of theirs. The bias
    stands for toxic documents without telling words, so it counts once for the document and each
    sentence adds what its words put on top. Clean sentences add nothing, however many there are.
    """

    weights: dict[str, float]
    bias: float

    def __post_init__(self) -> None:
        self.codes: dict[str, int] = {}
        self.values = [0.0, 0.0]
        self.stops = [False, True]

    def code(self, token: str) -> int:
        """0 or 1 for tokens without weight (1: they end a sentence), else a place in ``values``."""
        value, stops = sum(self.weights.get(f, 0.0) for f in set(features(token))), token[-1] in ".!?"
        if not value:
            found = int(stops)
        else:
            found = len(self.values)
            self.values.append(value)
            self.stops.append(stops)
        self.codes[token] = found
        return found

    def score(self, text: str) -> tuple[float, list[dict]]:
        """(score, sentences at or over one half with their word range, both ends included)."""
        tokens = text.split()
        known = self.codes
        if missing := [t for t in tokens if t not in known]:
            if len(known) + len(missing) > CACHED_TOKENS:
                known.clear()
                del self.values[2:], self.stops[2:]
                missing = tokens
            for t in missing:
                if t not in known:
                    self.code(t)
        codes = np.fromiter(map(known.__getitem__, tokens), np.int64, len(tokens))
        leak = np.logaddexp(0, self.bias)
        if not codes.size or codes.max() < 2:
            return float(-np.expm1(-leak)), []
        stops = np.array(self.stops)[codes]
        first = np.flatnonzero(np.concatenate(([True], stops[:-1])))
        told = np.add.reduceat(np.array(self.values)[codes], first)
        sums = told + self.bias
        score = -np.expm1(-leak - np.maximum(np.logaddexp(0, sums) - leak, 0).sum())
        last = np.append(first[1:], len(codes)) - 1
        return float(score), [{"first_word": int(first[i]), "last_word": int(last[i]),
                               "score": float(1 / (1 + np.exp(-sums[i])))} for i in np.flatnonzero((told > 0) & (sums >= 0))]


def fit(texts: list[str], labels: list[int], steps: int = 300, rate: float = 0.3, decay: float = 1e-4) -> SentenceModel:
    """Learn sentence weights from document labels by gradient descent on the noisy-or likelihood.

    Only features whose share among toxic documents stands out from chance take part.
    Without both labels the model scores every text alike, by their share.
    """
    y = np.array(labels, bool)
    share = (y.sum() + 0.5) / (len(y) + 1)
    if not y.any() or y.all():
        return SentenceModel({}, float(np.log(np.expm1(-np.log1p(-share)))))
    toxic: Counter[str] = Counter()
    for text, label in zip(texts, y, strict=True):
        if label:
            toxic.update(set(chain.from_iterable(map(features, set(text.split())))))
    toxic = Counter({f: n for f, n in toxic.items() if n >= 3})
    cache: dict[str, tuple[str, ...]] = {}

    def known(token: str) -> tuple[str, ...]:
        if token not in cache:
            cache[token] = tuple(f for f in features(token) if f in toxic)
        return cache[token]

    every: Counter[str] = Counter()
    for text in texts:
        every.update(set(chain.from_iterable(map(known, set(text.split())))))
    chosen = [f for f, n in toxic.items() if n >= 3 and n - every[f] * share > 4 * np.sqrt(every[f] * share * (1 - share))]
    place = {f: i for i, f in enumerate(chosen)}
    sentence, feature, owner = [], [], []
    for d, text in enumerate(texts):
        own: set[int] = set()
        tokens = text.split()
        for i, token in enumerate(tokens, 1):
            own.update(place[f] for f in known(token) if f in place)
            if own and (token[-1] in ".!?" or i == len(tokens)):
                sentence += [len(owner)] * len(own)
                feature += own
                owner.append(d)
                own = set()
    s, f, owner = np.array(sentence, np.int64), np.array(feature, np.int64), np.array(owner, np.int64)
    weights = np.zeros(len(chosen) + 1)
    weights[-1] = np.log(share / 10)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        told, bias = np.bincount(s, weights[f], len(owner)), weights[-1]
        leak, leak_slope = np.logaddexp(0, bias), 1 / (1 + np.exp(-bias))
        added = np.maximum(np.logaddexp(0, told + bias) - leak, 0)
        total = np.maximum(leak + np.bincount(owner, added, len(y)), 1e-9)
        pull = np.where(y, -1 / np.expm1(np.minimum(total, 500)), 1.0)
        counts = pull[owner] * (told >= 0)
        g = counts / (1 + np.exp(-told - bias))
        bias_slope = pull.sum() * leak_slope + (g - counts * leak_slope).sum()
        slope = np.append(np.bincount(f, g[s], len(chosen)), bias_slope) / len(y) + decay * np.append(weights[:-1], 0)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        weights -= rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return SentenceModel(dict(zip(chosen, weights[:-1].tolist(), strict=True)), float(weights[-1]))


def is_held_out(doc_id) -> object:
    """A fixed fifth of all ids, never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic") -> SentenceModel:
    """Fit on at most ``sample_rows`` labelled documents outside the held-out fifth, chosen by hashed id."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where(
        "id is not null and label is not null").where(~is_held_out("id"))
    chosen = known.distinct().orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows)
    rows = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .join(chosen, "id").select("id", "text", "label").orderBy("id", "label", F.xxhash64("text"))
            .limit(2 * sample_rows).collect())
    return fit([r["text"] for r in rows], [r["label"] for r in rows])


def score_toxicity(docs: DataFrame, model: SentenceModel, id_col: str = "doc_id", text_col: str = "text",
                   with_record: bool = False) -> DataFrame:
    """(``id_col``, toxicity, offending) of every row; toxicity is from 0 to 1.

    ``offending`` lists word ranges of sentences that are toxic rather than not. Null and empty
    texts count as one sentence without words. ``with_record`` adds all columns of the row as
    ``record``, for filters that must not join texts again.
    """
    weights, bias = model.weights, model.bias
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if with_record:
        source = docs.select(F.col(id_col).alias("id"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("record"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = SentenceModel(weights, bias)
        for batch in batches:
            texts = batch.column("record").field(text_col) if with_record else batch.column("text")
            found = [own.score(t.as_py() or "") for t in texts]
            kept = [batch.column("record")] if with_record else []
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([x for x, _ in found], pa.float64()),
                 pa.array([x for _, x in found], pa.list_(pa.struct(
                     [("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64())]))), *kept],
                ["id", "toxicity", "offending", *["record"] * with_record])

    kinds = {f.name: f.dataType.simpleString() for f in source.schema}
    record = f", record {kinds['record']}" if with_record else ""
    return source.mapInArrow(scored, f"id {kinds['id']}, toxicity double, offending {SPANS}{record}").withColumnRenamed(
        "id", id_col)

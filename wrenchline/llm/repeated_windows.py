"""Exact search for token windows that occur more than once in a corpus.

Emitting every window of a corpus would multiply its size, so windows are handled in runs.
Each window picks one *anchor* among the contexts that lie wholly inside it, by content alone:
equal windows pick the same anchor at the same offset. Consecutive windows mostly share their
anchor, so a text gives one row per anchor: its name, which follows from the context (its hash,
unless the caller names anchors), and the hash of all text that its windows cover.

1. Rows whose name occurs once have no repeated window and go.
2. Rows equal in name and covered text form a class; all their windows repeat.
3. Where one name has several classes, only part of the windows may repeat. One member of
   each class brings the tokens that the name does not vouch for. Sorting these in suffix order gives
   the common lengths of neighbours, and from them, for each offset, the groups of equal windows.

Rows of one class are only counted and minimised, never gathered. Where one name has more
than ``CROWDED`` classes, each of their windows becomes a named row of its own instead, so that
Spark spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchline.llm.token_arrays import U64, SpanHashes, mix, sliding_min
from wrenchline.session import new_work_dir

POSITION_BITS = 28
LOW = U64((1 << POSITION_BITS) - 1)
ROWS_PER_BUCKET = 20_000
CROWDED = 200_000

ANCHOR_SCHEMA = "id long, tag int, at int, lo short, hi short, context long, whole long"


@dataclass(frozen=True)
class Windows:
    """``length`` tokens a window, of which ``context`` tokens decide the anchor's name.

    With ``vouched`` anchors of one name have equal contexts; otherwise these are compared too.
    """

    length: int
    context: int
    vouched: bool = True

    @property
    def slack(self) -> int:
        return self.length - self.context

    @property
    def gap(self) -> int:
        """Tokens from the anchor on that need no comparison."""
        return self.context if self.vouched else 0


def anchor_rows(hashes: SpanHashes, offsets: np.ndarray, shape: Windows,
                marks: tuple[np.ndarray, np.ndarray] | None = None) -> dict[str, np.ndarray]:
    """Anchors of all windows of the texts that ``offsets`` delimit.

    ``marks`` has the name and the rank (smallest wins) of each context, both by content;
    without it their hashes are both.
    ``lo`` and ``hi`` are the distances from the first token of the last and first
    window to the anchor.
    """
    n = int(offsets[-1])
    sizes = np.diff(offsets)
    if not (sizes >= shape.length).any():
        return {k: np.zeros(0, np.int64) for k in ("doc", "at", "lo", "hi", "context", "whole")}
    context, rank = marks or (hashes.sliding(shape.context),) * 2
    rank = rank & ~LOW
    rank |= np.arange(len(context), dtype=np.uint64)
    anchor = (sliding_min(rank, shape.slack + 1) & LOW).astype(np.int64)
    long = np.flatnonzero(sizes >= shape.length)
    edge = np.zeros(n + 1, np.int8)
    edge[offsets[long]] += 1
    edge[offsets[long + 1] - shape.length + 1] -= 1
    inside = np.cumsum(edge[:len(anchor)], dtype=np.int8).astype(bool)
    new = np.ones(len(anchor) + 1, bool)
    new[1:-1] = anchor[1:] != anchor[:-1]
    starts = new[:-1] & inside
    starts[offsets[long]] = True
    first = np.flatnonzero(starts)
    stops = inside.copy()
    stops[:-1] &= new[1:-1] | ~inside[1:] | starts[1:]
    last = np.flatnonzero(stops)
    at = anchor[first]
    doc = np.searchsorted(offsets, first, "right") - 1
    whole = hashes.spans(first, last + shape.length)
    whole ^= ((at - first) << 20 | (last - first)).astype(np.uint64)
    return {"doc": doc, "at": at - offsets[doc], "lo": at - last, "hi": at - first,
            "context": context[at].view(np.int64), "whole": mix(whole).view(np.int64)}


def suffix_ranks(rows: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(suffix order of the token rows within their groups, common length with the row before).

    The common length is -1 where a new group begins.
    """
    order = np.lexsort((*rows.T[::-1], group))
    rows, group = rows[order], group[order]
    common = np.full(len(rows), -1, np.int64)
    if len(rows) > 1:
        differ = rows[1:] != rows[:-1]
        length = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
        common[1:] = np.where(group[1:] == group[:-1], length, -1)
    return order, common


def equal_windows(group: np.ndarray, left: np.ndarray, right: np.ndarray, lo: np.ndarray,
                  hi: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each offset: (offset, rows with a window there, number of each row's equality class).

    ``left`` holds the tokens before the anchor from the nearest outwards, ``right`` those
    after what its name vouches for; zeros stand for tokens outside a row's windows. A window with
    ``offset`` left tokens equals another when these and the rest of the right tokens agree.
    """
    beside = right.shape[1]
    left_order, left_common = suffix_ranks(left, group)
    right_order, right_common = suffix_ranks(right, group)
    left_id, right_id = np.empty(len(group), np.int64), np.empty(len(group), np.int64)
    for offset in range(int(lo.min()), int(hi.max()) + 1):
        rows = np.flatnonzero((lo <= offset) & (offset <= hi))
        if not len(rows):
            continue
        left_id[left_order] = np.cumsum(left_common < offset)
        right_id[right_order] = np.cumsum(right_common < beside - offset)
        _, number = np.unique(left_id[rows] * (len(group) + 1) + right_id[rows], return_inverse=True)
        yield offset, rows, number


def padded(tokens: np.ndarray, size: int) -> bytes:
    """The tokens' bytes, filled up with zeros to ``size`` tokens."""
    return tokens.tobytes().ljust(size * tokens.itemsize, b"\0")


def runs_of(flags: np.ndarray) -> list[tuple[int, int]]:
    """Inclusive ranges of consecutive true positions."""
    edge = np.diff(np.concatenate(([0], flags.astype(np.int8), [0])))
    return list(zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1, strict=True))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back, which cuts its lineage."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repeated_spans(docs: DataFrame, shape: Windows, token_type: str,
                   arrays: Callable[[pa.Array], Iterator[tuple[int, np.ndarray, np.ndarray]]],
                   mark: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]] | None = None,
                   across_ids: bool = False, keep_first: bool = False) -> DataFrame:
    """(id, tag, spans) of every text with repeated windows; spans are token ranges, end exclusive.

    ``docs`` has id, tag and text. ``arrays`` turns a text column into chunks of (first row,
    tokens, offsets); ``mark`` names and ranks their contexts (see ``anchor_rows``). A window counts as repeated if it also starts anywhere else; with
    ``keep_first`` only if it also starts earlier, by (id, position); with ``across_ids``
    only if it also starts under a smaller id.
    """
    tokens = np.dtype(token_type)

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = batch.column("id").to_numpy(), batch.column("tag").to_numpy()
            for begin, values, offsets in arrays(batch.column("text")):
                hashes = SpanHashes(values)
                rows = anchor_rows(hashes, offsets, shape,
                                   mark(values, offsets) if mark and len(values) >= shape.length else None)
                doc = rows["doc"] + begin
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[doc]), pa.array(tags[doc]), pa.array(rows["at"].astype(np.int32)),
                     pa.array(rows["lo"].astype(np.int16)), pa.array(rows["hi"].astype(np.int16)),
                     pa.array(rows["context"]), pa.array(rows["whole"])],
                    ["id", "tag", "at", "lo", "hi", "context", "whole"])

    anchors = stored(docs.mapInArrow(find_anchors, ANCHOR_SCHEMA), "anchors")
    # Stored, so that the join below shuffles both sides anew and can split a very common context.
    shared = stored(anchors.groupBy("context").agg(F.count("*").alias("n")).where("n > 1").select("context"),
                    "shared-contexts")
    anchors = stored(anchors.join(shared, "context"), "shared-anchors")

    place = F.struct("id", "at", "tag", "lo", "hi")
    classes = stored(anchors.groupBy("context", "whole")
                     .agg(F.count("*").alias("n"), F.min(place).alias("first")), "window-classes")
    span = F.struct((F.col("at") - F.col("hi")).alias("start"),
                    (F.col("at") - F.col("lo") + shape.length).alias("end"))
    repeated = classes.where("n > 1").select("context", "whole", "first")
    members = anchors.join(repeated, ["context", "whole"])
    if across_ids:
        members = members.where("id > first.id")
    elif keep_first:
        members = members.where("id > first.id or id = first.id and at > first.at")
    members = members.select("id", "tag", span.alias("span"))

    several = classes.groupBy("context").agg(F.count("*").alias("classes")).where("classes > 1")
    unsure = classes.join(several, "context")
    if across_ids:
        # Equal places under the smallest id share its result, so each of them is compared.
        unsure = (anchors.join(unsure.select("context", "whole", "classes", "first"), ["context", "whole"])
                  .where("id = first.id").withColumn("known", F.lit(False)))
    else:
        known = F.lit(False) if keep_first else F.col("n") > 1
        unsure = unsure.select("context", "classes", known.alias("known"), "first.*")
    unsure = stored(unsure.select("id", "tag", "context", "classes", "known", "at", "lo", "hi"), "partial-windows")

    def bring_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slack, gap, beside = shape.slack, shape.gap, shape.length - shape.gap
        for batch in batches:
            lists = batch.column("anchors")
            bounds, flat = lists.offsets.to_numpy(), lists.values
            at_all, lo_all, hi_all = (flat.field(c).to_numpy().astype(np.int64) for c in ("at", "lo", "hi"))
            for begin, values, offsets in arrays(batch.column("text")):
                doc, row, left, right = [], [], [], []
                for d in range(len(offsets) - 1):
                    for r in range(bounds[begin + d], bounds[begin + d + 1]):
                        at = offsets[d] + at_all[r]
                        left.append(padded(values[at - hi_all[r]:at][::-1], slack))
                        right.append(padded(values[at + gap:at - lo_all[r] + shape.length], beside))
                        doc.append(begin + d)
                        row.append(r)
                if row:
                    own = flat.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(c).take(pa.array(doc)) for c in ("id", "tag")]
                        + [own.field(c) for c in ("context", "known", "at", "lo", "hi")]
                        + [pa.array(left, pa.binary()), pa.array(right, pa.binary())],
                        ["id", "tag", "context", "known", "at", "lo", "hi", "left", "right"])

    def beside(rows: DataFrame) -> DataFrame:
        """The rows with the tokens of their windows on both sides of what the name vouches for."""
        lists = rows.groupBy("id", "tag").agg(
            F.collect_list(F.struct("context", "known", "at", "lo", "hi")).alias("anchors"))
        return docs.join(lists, ["id", "tag"]).mapInArrow(
            bring_tokens, "id long, tag int, context long, known boolean, at int, lo short, hi short, "
                          "left binary, right binary")

    def compare(table: pa.Table) -> pa.Table:
        ids, tags, at, lo, hi = (table.column(c).to_numpy() for c in ("id", "tag", "at", "lo", "hi"))
        known = table.column("known").to_numpy()
        _, group = np.unique(table.column("context").to_numpy(), return_inverse=True)
        left, right = (np.frombuffer(b"".join(table.column(c).to_pylist()), tokens).reshape(len(ids), -1)
                       for c in ("left", "right"))
        order = np.lexsort((at, ids))
        earlier = np.empty(len(ids), np.int64)
        earlier[order] = np.arange(len(ids))
        if across_ids:
            same = np.concatenate(([False], ids[order][1:] == ids[order][:-1]))
            earlier[order] = np.cumsum(~same)
        flags = np.zeros((len(ids), shape.slack + 1), bool)
        for offset, rows, number in equal_windows(group, left, right, lo, hi):
            if across_ids or keep_first:
                # The smallest place among equal windows: all later ones repeat it.
                least = np.full(number.max() + 1, len(ids) + 1, np.int64)
                np.minimum.at(least, number, earlier[rows])
                flags[rows, offset] = earlier[rows] > least[number]
            else:
                flags[rows, offset] = np.bincount(number)[number] > 1
        out = []
        for r in np.flatnonzero(flags.any(axis=1) & ~known):
            for a, b in runs_of(flags[r]):
                out.append((r, at[r] - b, at[r] - a + shape.length))
        r, start, end = np.array(out, np.int64).reshape(-1, 3).T
        return pa.table({"id": ids[r], "tag": tags[r], "start": start.astype(np.int32),
                         "end": end.astype(np.int32)})

    def name_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, beside = tokens.itemsize, shape.length - shape.gap
        for batch in batches:
            for row in batch.to_pylist():
                near, far = row["left"], row["right"]
                offsets = range(row["lo"], row["hi"] + 1)
                names = [xxhash.xxh3_128_digest(
                    b"%d %d " % (row["context"], o) + near[:o * size] + far[:(beside - o) * size])
                    for o in offsets]
                yield pa.RecordBatch.from_pydict({
                    "name": names, "id": [row["id"]] * len(names), "tag": pa.array([row["tag"]] * len(names), pa.int32()),
                    "start": pa.array([row["at"] - o for o in offsets], pa.int32()),
                    "known": [row["known"]] * len(names)})

    buckets = max(1, -(-unsure.count() // ROWS_PER_BUCKET))
    parts = (beside(unsure.where(F.col("classes") <= CROWDED))
             .withColumn("bucket", F.pmod(F.xxhash64("context"), F.lit(buckets)))
             .groupBy("bucket").applyInArrow(compare, "id long, tag int, start int, end int"))
    names = beside(unsure.where(F.col("classes") > CROWDED)).mapInArrow(
        name_windows, "name binary, id long, tag int, start int, known boolean")
    counts = names.groupBy("name").agg(F.count("*").alias("n"), F.min(F.struct("id", "start")).alias("first"))
    rule = ("id > first.id" if across_ids else "id > first.id or id = first.id and start > first.start"
            if keep_first else "n > 1 and not known")
    single = (names.join(counts.where("n > 1"), "name").where(rule)
              .select("id", "tag", "start", (F.col("start") + shape.length).alias("end")))
    parts = parts.unionByName(single).select("id", "tag", F.struct("start", "end").alias("span"))
    return members.unionByName(parts).groupBy("id", "tag").agg(F.collect_list("span").alias("spans"))

"""Exact encoding and decoding with a merge-type SentencePiece vocabulary.

Merging pair by pair over a long text is slow and hard to bound. A sequence of pieces is what
merging produces exactly when every two neighbours are what merging makes of their joined
text. So every prefix of a text has at most one last piece: a match that ends there and goes with
the last piece of the prefix before it. A prefix automaton reports the matches, one table entry
per prefix stores the piece, and the ids are read off backwards.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchline.llm.token_arrays import chunks

BLANK = "▁"
CACHED_WORDS = 1_000_000

codecs.register_error("replace_each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceCodec:
    """Encoder and decoder of one vocabulary, given as the bytes of its model file."""

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = source.get_piece_size()
        names = [source.id_to_piece(i) for i in range(size)]
        if any(source.is_unused(i) for i in range(size)) or not source.is_byte(source.piece_to_id("<0x00>")):
            raise ValueError("only merge-type vocabularies with byte pieces and without unused pieces are supported")
        special = [source.is_control(i) or source.is_unknown(i) for i in range(size)]
        self.ids = {p: i for i, p in enumerate(names) if not special[i] and not source.is_byte(i)}
        self.score = {p: source.get_score(i) for p, i in self.ids.items()}
        self.bytes = [source.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_ids = frozenset(self.bytes)
        self.begin, self.end = (np.uint32(i).tobytes() for i in (source.bos_id(), source.eos_id()))
        self.surface = [b"" if special[i] else p.replace(BLANK, " ").encode() for i, p in enumerate(names)]
        for b, i in enumerate(self.bytes):
            self.surface[i] = bytes([b])
        self.fits: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}
        self.matches = ahocorasick.Automaton()
        made = {p for p in self.ids if len(p) == 1 or self.merged(p) == [p]}
        for piece in made:
            self.matches.add_word(piece, len(piece))
        self.reach = max(map(len, made))
        # The automaton follows a text along the beginnings of pieces; for each of these, the
        # longest piece that it starts with, and for each piece the next shorter one.
        starts = {p[:k] for p in made for k in range(1, len(p) + 1)}
        self.within = {t: next((t[:k] for k in range(len(t), 0, -1) if t[:k] in made), t[:1]) for t in starts}
        self.shorter = {p: self.within[p[:-1]] for p in made if len(p) > 1}
        # Pieces end before a blank that follows other text, and before and after a character
        # that no longer piece holds, so the parts between are encoded on their own.
        joined = any(BLANK in p.lstrip(BLANK) for p in self.ids)
        apart = "\n" if not any("\n" in p and len(p) > 1 for p in self.ids) else ""
        self.parts = re.compile(f"[{apart}]|" * bool(apart) + (
            f"[^{apart}]+" if joined else f"{BLANK}*[^{BLANK}{apart}]+|{BLANK}+"), re.DOTALL)

    def merged(self, text: str) -> list[str]:
        """What merging makes of a short text: the best-scored neighbours join first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            best = max(((self.score[p], -i) for i in range(len(parts) - 1)
                        if (p := parts[i] + parts[i + 1]) in self.score), default=None)
            if best is None:
                break
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        pair = (left, right)
        if pair not in self.fits:
            if len(self.fits) > CACHED_WORDS:
                self.fits.clear()
            self.fits[pair] = self.merged(left + right) == [left, right]
        return self.fits[pair]

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text, read backwards from the last piece of each prefix.

        Only prefixes that a run of compatible pieces reaches get an entry, longest matches
        first. A prefix has one last piece at most, so none is entered twice.
        """
        follow, within, shorter = self.matches.longest_prefix, self.within, self.shorter
        reach, size = self.reach, len(text)
        last: list[str | None] = [None] * (size + 1)
        start = 0
        piece: str | None = within.get(text[:follow(text[:reach])], text[0])
        while True:
            before = last[start]
            while piece is not None and (last[start + len(piece)] is not None or (
                    before is not None and not self.compatible(before, piece))):
                piece = shorter.get(piece)
            if piece is None:
                start -= len(before)
                piece = shorter.get(before)
                continue
            start += len(piece)
            last[start] = piece
            if start == size:
                break
            piece = within.get(text[start:start + follow(text[start:start + reach])], text[start])
        out = []
        while start:
            out.append(last[start])
            start -= len(last[start])
        return out[::-1]

    def word(self, text: str) -> bytes:
        ids: list[int] = []
        for piece in self.pieces(text):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids += [self.bytes[b] for b in piece.encode()]
        found = np.array(ids, "<u4").tobytes()
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        if len(text) < 100:
            self.words[text] = found
        return found

    def encode(self, text: str) -> bytes:
        """All ids with begin and end, as little-endian unsigned 32-bit integers."""
        if not text:
            return self.begin + self.end
        known, out = self.words, [self.begin]
        for part in self.parts.findall(BLANK + text.replace(" ", BLANK)):
            out.append(known.get(part) or self.word(part))
        out.append(self.end)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of the ids; each byte that is not part of a character becomes U+FFFD."""
        listed = np.frombuffer(ids, "<u4").tolist()
        text = b"".join(map(self.surface.__getitem__, listed)).decode("utf-8", "replace_each_byte")
        first = next((i for i in listed if self.surface[i]), None)
        return text[1:] if text.startswith(" ") and first not in self.byte_ids else text


@lru_cache(maxsize=2)
def codec_of(model: bytes) -> PieceCodec:
    """One codec per worker process, whose word table serves all of its tasks."""
    return PieceCodec(model)


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, n_tokens, ids, decoded) of every row.

    ``ids`` is binary: little-endian unsigned 32-bit integers, begin and end ids included. A
    null text is empty and gives those two alone. Each text is encoded whole. The model file is
    read once and travels with the tasks.
    """
    model = Path(model_path).read_bytes()

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(model)
        for batch in batches:
            sizes = [len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch.column("text")]
            for i, j in chunks(np.concatenate(([0], np.cumsum(sizes))), 4 << 20):
                part = batch.slice(i, j - i)
                ids = [codec.encode(t or "") for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                     pa.array([codec.decode(x) for x in ids], pa.string())], ["id", "n_tokens", "ids", "decoded"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return (source.mapInArrow(convert, f"id {kind}, n_tokens long, ids binary, decoded string")
            .withColumnRenamed("id", id_col))

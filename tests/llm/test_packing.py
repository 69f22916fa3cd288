"""Packed pieces put together again give every document's ids, exactly as the tokenizer makes them."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from wrenchline.llm.packing import pack_documents, packed_sequences

TEXTS = ["", None, "Hello world", "Hello world", "x" * 5000, " " * 3000 + "end", "tab\tand\r\n\n  lines ", "naïve 中文 👩‍🚀 <|endoftext|>",
         " ".join(str(i) for i in range(4000)), "I'll we've 12th ", "\x00\x7f\xad"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ids_of(raw):
    return np.frombuffer(raw, "<u4").tolist()


def test_pieces_fill_windows_and_hold_each_id_once(spark, vocabulary):
    rows = [(None if i == 5 else i, t, "clash", -1) for i, t in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, part int").repartition(5)
    pieces = pack_documents(docs, vocabulary, window=256).cache()
    got = pieces.collect()
    exact = Tokenizer.from_file(vocabulary)
    exact.encode_special_tokens = True
    found = {}
    for p in sorted(got, key=lambda p: p["start"]):
        if p["doc_id"] is not None:
            ids = found.setdefault(p["doc_id"], [])
            assert p["start"] == len(ids) and p["length"] == len(p["ids"]) // 4
            ids += ids_of(p["ids"])
            assert p["start"] + p["length"] <= p["doc_tokens"]
    want = {i: exact.encode(t or "", add_special_tokens=False).ids + [1] for i, t, _, _ in rows if i is not None}
    assert found == want
    places = sorted((p["sequence_id"] * 256 + p["offset"], p["length"]) for p in got)
    assert [at for at, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]]
    assert all(p["offset"] + p["length"] <= 256 for p in got)
    whole = sorted(packed_sequences(pieces, window=256, pad_id=7).collect())
    joined = [i for s in whole for i in ids_of(s["ids"])[:s["n_tokens"]]]
    assert sorted(joined) == sorted(i for p in got for i in ids_of(p["ids"]))
    assert {s["n_tokens"] for s in whole[:-1]} == {256}
    last, short = ids_of(whole[-1]["ids"]), whole[-1]["n_tokens"]
    assert len(last) == (short if short & (short - 1) == 0 else 256) and set(last[short:]) <= {7}


def test_no_documents_give_no_pieces(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, vocabulary).count() == 0

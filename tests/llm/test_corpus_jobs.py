"""Corpus jobs that derive digests from an operator, against plain versions; all texts are made up."""

import hashlib
import random

from wrenchline.llm import jobs, suffix_dedup


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_edited_copies_take_their_end_from_the_next_document(spark, tmp_path):
    draw = random.Random(5)
    texts = {i: "".join(draw.choice("abé 中👩 ") for _ in range(draw.randrange(200))) for i in range(0, 60, 2)}
    texts |= {101: None, 103: "", 105: "x", 107: texts[4], 109: texts[4], -7: "one two three"}
    rows = [(i, t, "clash") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, part string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in jobs.edited_fingerprints(spark, str(tmp_path)).collect()}
    order = sorted(texts, reverse=True)
    assert set(got) == set(texts)
    for at, i in enumerate(order):
        text, following = texts[i] or "", order[(at + 1) % len(order)]
        third = len(text) // 3
        edited = text[:len(text) - third] + (texts[following] or "")[:third]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), sha(edited))

        def alike(other, i=i):
            return 1 - (int(got[i].fingerprint, 16) ^ int(other, 16)).bit_count() / 64

        assert got[i].near_edited == alike(got[i].edited_fingerprint)
        assert got[i].near_next == alike(got[following].fingerprint)
        assert edited != text or got[i].near_edited == 1
    assert got[107].fingerprint == got[109].fingerprint == got[4].fingerprint


def test_planted_passages_are_found_and_other_documents_left_alone(spark):
    draw = random.Random(6)

    def prose(words):
        return " ".join(f"{draw.choice('kalomisu')}{draw.randrange(10 ** 6):06d}" for _ in range(words))

    passages = [prose(60) for _ in range(8)]
    texts = {i: prose(100) for i in range(100)}
    planted = {i: passages[i % 8] for i in range(0, 100, 4)}
    texts |= {i: f"{prose(30)} {p} {prose(draw.randrange(50))}" for i, p in planted.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    held = {i: sum(p == q for q in planted.values()) > 1 for i, p in planted.items()}
    removed = {r.doc_id: r.n_removed for r in suffix_dedup.without_repeated_bytes(docs, keep_first=False).collect()}
    assert all(removed[i] >= len(p) for i, p in planted.items() if held[i])
    assert all(n == 0 for i, n in removed.items() if not held.get(i))

"""The filter audit against a plain replay of every order, document by document."""

import re
from collections import defaultdict
from itertools import permutations

from wrenchline.llm.filter_audit import COUNTS, audit_filters

DOCS = "doc_id long, text string, lang string, mask string, part string"


def fails(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": text in earlier}


def replay(docs, labels):
    want = defaultdict(lambda: dict.fromkeys([*COUNTS, "shapley"], 0))
    for doc_id, text, lang in docs:
        earlier = {t or "" for i, t, _ in docs if None not in (i, doc_id) and i < doc_id}
        failed = fails(text or "", earlier)
        good, toxic = (any(x[i] == 1 for x in labels if doc_id is not None and x[0] == doc_id) for i in (1, 2))
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, name in enumerate(order, 1):
                cell = want[lang or "", order, step]
                cell["redundant"] += gone and failed[name]
                cell["unique_fails"] += failed[name] and sum(failed.values()) == 1
                if failed[name] and not gone:
                    gone = True
                    cell["removed"] += 1
                    cell["good_lost"] += good
                    cell["toxic_lost"] += toxic
                cell["kept"] += not gone
    total = defaultdict(int)
    for (part, order, step), cell in want.items():
        total[part, order[step - 1]] += cell["removed"]
    for (part, order, step), cell in want.items():
        cell["shapley"] = total[part, order[step - 1]]
    return dict(want)


def audit(spark, docs, labels):
    rows = [(*d, "clash", "clash") for d in docs]
    out = audit_filters(spark.createDataFrame(rows, DOCS),
                        spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    return {(r["part"], r["filter_order"], r["step"]): {c: r[c] for c in (*COUNTS, "shapley")} for r in out}


def test_counts_equal_a_replay_of_every_order(spark):
    long = " ".join(f"word{i}" for i in range(250))
    docs = [(1, long, "en"), (2, long, "de"), (3, long + " #", "en"), (4, "same " * 300, "en"), (5, None, "en"),
            (6, "", None), (7, "A B\x0bC D", ""), (8, long.upper(), "de"), (None, long, "en"), (None, None, None),
            (9, "50% | " * 120, "en"), (9, "50% | " * 120, "en"), (-4, long + " #", "fr"), (12, "é" * 40 + "Ab", "fr")]
    labels = [(1, 1, 0), (2, 1, 1), (3, 0, 1), (9, None, 1), (9, 1, None), (None, 1, 1), (8, None, None)]
    assert audit(spark, docs, labels) == replay(docs, labels)


def test_no_documents_give_no_rows(spark):
    assert audit(spark, [], []) == {}

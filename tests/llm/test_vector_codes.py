"""Vector codes against k-means written out in whole numbers, and the trie against all distances."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from wrenchline.llm.vector_codes import compress_vectors, nearest

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, values int"


def plain(vectors, entries, rounds, parts=4):
    """Codes and errors by vector, and the codebooks, from loops over every entry."""
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def best(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for c in cut.values():
                members[best(c[p], books[p])[1]].append(c[p])
            for k, rows in members.items():
                books[p][k] = [sum(x) // len(rows) for x in zip(*rows)]
    found = {i: [best(c[p], books[p]) for p in range(parts)] for i, c in cut.items()}
    return {i: (bytes(k for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("spread", [1, 3, 2000, 2 ** 24])
def test_trie_finds_the_same_entries_as_all_distances(spread):
    rng = np.random.default_rng(spread)
    parts, book = rng.integers(-spread, spread + 1, (700, 5)), rng.integers(-spread, spread + 1, (40, 5))
    entry, distance = nearest(parts, book)
    every = ((parts[:, None] - book) ** 2).sum(2)
    assert (entry == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_codes_equal_plain_k_means(spark):
    rng = random.Random(7)
    vectors = {i: [np.float32(rng.choice([-1, 0, 1]) * rng.random()).item() for _ in range(8)] for i in range(60)}
    vectors |= {100 + i: vectors[5] for i in range(200)}
    odd = [(-1, None), (-2, [0.0] * 7 + [None]), (-3, [math.nan] * 8), (-4, [0.0] * 7 + [-math.inf])]
    rows = [(i, v, 1, "clash", 0) for i, v in [*vectors.items(), *odd]]
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), entries=12, rounds=3)
    want, want_books = plain(vectors, 12, 3)
    assert {r["vec_id"]: (bytes(r["codes"]), r["error"]) for r in coded.collect()} == want
    assert books.tolist() == want_books


def test_odd_lengths_and_no_vectors(spark):
    rows = [(1, [1e30, 2.0], None, "", 0), (2, [], 3, "", 0), (None, [1.0] * 5, 3, "", 0), (2, [], 3, "", 0)]
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert coded.count() == 4 and coded.agg({"error": "sum"}).first()[0] == 0
    assert books.shape == (4, 4, 2)
    coded, _ = compress_vectors(spark.createDataFrame([(1, None, 1, "", 0)], SCHEMA))
    assert coded.count() == 0

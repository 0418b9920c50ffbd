"""Vector codes against plain Lloyd's rounds over all pairs of parts and entries."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from gridtrail.llm import vector_codes

PARTS, ENTRIES, WIDTH = 4, 6, 3


def plain_codes(rows, rounds=2):
    """``rows``: key to whole-number components.  Returns key to code and error, and the codebooks."""
    parts = {k: [v[p * WIDTH : (p + 1) * WIDTH] for p in range(PARTS)] for k, v in rows.items()}
    first = sorted(rows)[:ENTRIES]
    books = [[parts[k][p] for k in first] for p in range(PARTS)]

    def distance(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    def assign():
        return {k: [min(range(len(books[p])), key=lambda e: (distance(v[p], books[p][e]), e)) for p in range(PARTS)] for k, v in parts.items()}

    for _ in range(rounds):
        codes = assign()
        for p in range(PARTS):
            for e in range(len(first)):
                held = [parts[k][p] for k in parts if codes[k][p] == e]
                if held:
                    books[p][e] = [sum(column) // len(held) for column in zip(*held)]
    codes = assign()
    return {k: (c, sum(distance(parts[k][p], books[p][c[p]]) for p in range(PARTS))) for k, c in codes.items()}, books


def random_vectors(n, seed=1):
    """Vectors in clusters, a third of them the same one."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(PARTS * WIDTH)] for _ in range(9)]
    return [centres[0] if i % 3 == 0 else [x + rng.gauss(0, 0.05) for x in rng.choice(centres)] for i in range(n)]


def test_codes_equal_plain_rounds(spark):
    vectors = random_vectors(700)
    odd = [None, [None] * 12, [math.nan] * 12, [math.inf] * 12, [0.5] * 11, [1e30] * 12]  # only the last is usable
    table = [(i * 7 % 1000, v, "x") for i, v in enumerate(vectors)] + [(2000 + i, v, None) for i, v in enumerate(odd)]
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>, error string").repartition(5)
    codes, books = vector_codes.encode_vectors(df.withColumnRenamed("error", "code_of"), parts=PARTS, entries=ENTRIES)
    whole = {k: [math.floor(min(x * 256, 1 << 24)) for x in v] for k, v, _ in [*table[:700], table[-1]]}
    want, want_books = plain_codes(whole)
    assert books.tolist() == want_books
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == want


def test_whole_subtrees_are_assigned_at_once():
    points = np.floor(np.array(random_vectors(4000)) * 256).astype(np.int64)[:, :WIDTH]
    trees = vector_codes.CoverTrees.grow(points, 1)
    books = points[None, [0, 1, 5, 10, 11]]
    first, last, entry = trees.assign(books)
    found = np.empty(len(points), np.int64)
    found[trees.order[vector_codes.positions(first, last)]] = np.repeat(entry, last - first)
    assert (found == vector_codes.squared_distances(points[:, None], books).argmin(axis=1)).all()
    assert sorted(trees.order) == list(range(4000)) and len(first) < 2000
    for f, end, r in zip(trees.first, trees.last, trees.radius):
        away = vector_codes.squared_distances(points[trees.order[f:end]], points[trees.order[f]])
        assert math.isclose(math.sqrt(away.max()), r)


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.5] * 4), (1, [0.5] * 4), (None, [0.25] * 4)], "vec_id long, embedding array<float>")
    codes, books = vector_codes.encode_vectors(df, parts=2)
    assert books.shape == (2, 3, 2)
    assert sorted((r.vec_id or 0, r.code, r.error) for r in codes.collect()) == [(0, [2, 2], 0), (1, [0, 0], 0), (1, [0, 0], 0)]
    none, books = vector_codes.encode_vectors(df.limit(0))
    assert none.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        vector_codes.encode_vectors(df, parts=3)

"""Vector codes against plain k-means in Python integers, over made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from claimlens.llm import vector_codes


def _brute_force(vectors, parts, entries, rounds):
    """Codes, errors and codebooks, comparing every part with every entry."""
    whole = [[math.floor(x * 256) for x in v] for _, v in sorted(vectors)]
    size = len(whole[0]) // parts
    cut = [[tuple(v[p * size : (p + 1) * size]) for p in range(parts)] for v in whole]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for done in range(rounds + 1):
        codes = [[min(range(len(books[p])), key=lambda k: (distance(v[p], books[p][k]), k)) for p in range(parts)] for v in cut]
        if done == rounds:
            break
        for p in range(parts):
            for k in range(len(books[p])):
                own = [v[p] for v, c in zip(cut, codes) if c[p] == k]
                if own:
                    books[p][k] = tuple(sum(x) // len(own) for x in zip(*own))
    errors = [sum(distance(v[p], books[p][c[p]]) for p in range(parts)) for v, c in zip(cut, codes)]
    return {k: (bytes(c), e) for (k, _), c, e in zip(sorted(vectors), codes, errors)}, books


SCHEMA = "vec_id long, embedding array<float>, label int, code int, `odd name` string"


def _rows(vectors):
    return [(k, v, k and k % 3, 7, "x") for k, v in vectors]


@pytest.mark.parametrize("rounds", [0, 1, 4])
def test_codes_are_those_of_plain_k_means(spark, rounds):
    rng = random.Random(rounds)
    # Coarse components give ties, copies and entries that nothing uses.
    vectors = [(i, [rng.choice([-0.5, 0.0, 0.25, 1.0]) + (i % 2) * rng.random() for _ in range(8)]) for i in range(500)]
    vectors = [(k, np.float32(v).tolist()) for k, v in vectors]
    bad = [(900, None), (901, [None] + [0.0] * 7), (902, [math.nan] + [0.0] * 7), (-5, [math.inf] * 8)]
    rows = spark.createDataFrame(_rows(vectors + bad), SCHEMA).repartition(5)
    coded, books = vector_codes.compress(rows, parts=4, entries=16, rounds=rounds)
    assert coded.columns == ["vec_id", "label", "odd name", "code", "error"]
    expected, expected_books = _brute_force(vectors, 4, 16, rounds)
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in coded.collect()} == expected
    assert books.tolist() == [[list(e) for e in book] for book in expected_books]


def test_bounds_save_comparisons_and_use_net_moves():
    rng = np.random.default_rng(0)
    centres = rng.integers(-2000, 2000, (1, 12, 3)).astype(float)
    x = (centres[0][rng.integers(0, 12, 4000)] + rng.integers(-40, 40, (4000, 3))).astype(np.int32)[:, None]
    state = np.zeros((4000, 1), np.uint8), np.full((4000, 1), -np.inf, np.float32), np.zeros((4000, 1), np.uint8)
    away = centres + 100
    _, first = vector_codes.assign(x, [centres], *state)
    _, back = vector_codes.assign(x, [centres, away, centres], *state)
    assert first == 4000 and back == 0  # entries that came back have not moved, however far they went
    assert vector_codes.displaced([centres, away, centres])[0].max() == 0


def test_odd_tables_of_vectors(spark):
    empty, books = vector_codes.compress(spark.createDataFrame(_rows([(1, None)]), SCHEMA), parts=2)
    assert empty.count() == 0 and books.size == 0 and empty.columns == ["vec_id", "label", "odd name", "code", "error"]
    repeated = _rows([(None, [1.0, 2.0]), (3, [1.0, 2.0]), (3, [1.0, 2.0]), (4, [0.0, 2.0])])
    coded, _ = vector_codes.compress(spark.createDataFrame(repeated, SCHEMA), parts=2, entries=64)
    assert sorted(bytes(r["code"]) for r in coded.collect()) == [b"\0\0"] * 3 + [b"\3\0"]
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(spark.createDataFrame(_rows([(1, [1.0, 2.0, 3.0])]), SCHEMA), parts=2)

"""Mixtures of made-up sources: exact quotas, disjoint blocks, and words near their targets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from claimlens.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, row string, taken int"


def _docs():
    rng = random.Random(5)
    sizes = {"a": [30] * 40, "b": [5000, 1] + [20] * 200, "é": [700] * 30, "z": [3], None: [40] * 50}
    docs = [(s, n) for s, all_n in sizes.items() for n in all_n] + [("a", 0), (None, 0), ("empty", 0)]
    texts = [rng.choice([" ", "\n", "\t \x0b"]).join(["wörd"] * n) for _, n in docs]
    rows = [(i, t, s, "x", "y", 1) for i, (t, (s, _)) in enumerate(zip(texts, docs, strict=True))]
    return rows + [(None, None, "a", "x", "y", 1), (7, texts[7], "a", "x", "y", 1), (7, texts[7], "a", "x", "y", 1)]


def test_targets_share_what_full_sources_leave():
    assert mixing.shared_targets([100, 100, 100], [1, 2, 3], 3) == [50, 100, 150]
    # The last may take 30; the rest goes to the others, where the first then takes 60 at most.
    assert mixing.shared_targets([20, 1000, 10], [5, 1, 6], 3) == [60, 940, 30]
    assert mixing.shared_targets([0, 5], [1, 1], 3) == [0, 5] and mixing.shared_targets([], [], 3) == []


def test_quotas_add_up_and_are_fair():
    quotas = np.array([5, 0, 4000, 16000])
    shards = mixing.split_quotas(quotas, 37, np.random.default_rng(1))
    assert (shards.sum(axis=0) == quotas).all() and np.ptp(shards.sum(axis=1)) <= 6  # rounding at each halving
    assert abs(shards[:, 2] / shards.sum(axis=1) - 0.2).max() < 0.08


@pytest.fixture(scope="module")
def mixed(spark):
    docs = spark.createDataFrame(_docs(), SCHEMA).repartition(6)
    documents, mixture = mixing.mix(docs, [1, 2, 3], shards=5, piece_words=16)
    return documents.collect(), mixture.collect()


def test_words_come_near_their_targets(mixed):
    documents, _ = mixed
    assert len(documents) == len(_docs()) and sum(r["size"] for r in documents) == sum(len((t or "").split()) for _, t, *_ in _docs())
    taken, of = Counter(), {}
    for r in documents:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        of[r["source"]] = r["target"], r["source_size"]
    assert sum(t for t, _ in of.values()) == pytest.approx(sum(s for _, s in of.values()))
    for source, (target, size) in of.items():
        assert target <= 3 * size and abs(taken[source] - target) <= 16, source


def test_shards_hold_disjoint_pieces_in_a_shuffled_order(mixed):
    documents, mixture = mixed
    size = {r["row"]: r["size"] for r in documents}
    assert len({(r["row"], r["copy"], r["first_word"]) for r in mixture}) == len(mixture)
    assert all(r["n_words"] == min(16, size[r["row"]] - r["first_word"]) for r in mixture)
    shards = defaultdict(list)
    for r in sorted(mixture, key=lambda r: r["place"]):
        shards[r["shard"]].append(r)
    assert sorted(shards) == list(range(5))
    for rows in shards.values():
        assert [r["place"] for r in rows] == list(range(1, len(rows) + 1))
        assert [r["row"] for r in rows] != sorted(r["row"] for r in rows)


def test_reruns_agree_and_empty_tables_give_nothing(spark, mixed):
    again, _ = mixing.mix(spark.createDataFrame(_docs()[::-1], SCHEMA).repartition(2), [1, 2, 3], shards=5, piece_words=16)
    seen = lambda rows: Counter((r["doc_id"], r["source"], r["size"], r["target"], r["taken"]) for r in rows)
    assert seen(again.collect()) == seen(mixed[0])
    documents, mixture = mixing.mix(spark.createDataFrame([], SCHEMA), [1])
    assert documents.count() == mixture.count() == 0

"""The manifest against a tree built in plain Python, over made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from claimlens.llm import manifest

SCHEMA = "doc_id long, lang string, n int, leaf string, root int"
COLUMNS = ["doc_id", "lang", "n"]


def _h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(*values):
    return _h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _grow(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_h("".join(levels[-1][i : i + 2])) for i in range(0, len(levels[-1]), 2)])
    return levels


def _proof(levels, at):
    return [level[(at >> i) ^ 1] for i, level in enumerate(levels[:-1]) if (at >> i) ^ 1 < len(level)]


def _expected(rows, changed):
    """For each row: leaf, subroot, root, proof, and the root with only that row changed, all trees built anew."""
    langs = sorted({r[1] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {v: sorted((r for r in rows if r[1] == v), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(*r[:3]))) for v in langs}
    grown = {v: _grow([_leaf(*r[:3]) for r in trees[v]]) for v in langs}
    top = _grow([grown[v][-1][0] for v in langs])
    out = []
    for no, v in enumerate(langs):
        for at, r in enumerate(trees[v]):
            version = top[-1][0]
            if changed(r):
                nodes = list(grown[v][0])
                nodes[at] = _leaf(r[0], r[1], None if r[2] is None else r[2] + 1)
                subroots = list(top[0])
                subroots[no] = _grow(nodes)[-1][0]
                version = _grow(subroots)[-1][0]
            out.append((r[0], grown[v][0][at], grown[v][-1][0], top[-1][0], tuple(_proof(grown[v], at) + _proof(top, no)), version))
    return sorted(out, key=repr)


@pytest.fixture(params=[1, 3, 10])
def height(request, monkeypatch):
    monkeypatch.setattr(manifest, "HEIGHT", request.param)
    monkeypatch.setattr(manifest, "_FULL", 1 << request.param)


def test_manifest_matches_trees_built_anew(spark, height):
    langs = ["en"] * 21 + ["é"] * 8 + ["z", None, None, "", "de", "de", "de"]
    rows = [(None if i == 5 else i * 3 % 37, v, None if i % 5 == 0 else i, "x", 1) for i, v in enumerate(langs)]
    rows += [(4, "en", 9, "x", 1), (4, "en", 9, "x", 1), (4, "en", 2, "x", 1)]
    odd = lambda r: r[0] is not None and r[0] % 2 == 1
    got = manifest.manifest(spark.createDataFrame(rows, SCHEMA).repartition(4), COLUMNS, {"n": F.col("n") + 1}, F.col("doc_id") % 2 == 1).collect()
    plain = [(r["doc_id"], r["leaf"], r["subroot"], r["root"], tuple(r["proof"]), r["version_root"]) for r in got]
    assert sorted(plain, key=repr) == _expected(rows, odd)
    for r in got:
        assert (r["copied"] is not None) == odd(r)
        assert not r["copied"] or r["copied"][-1] == r["version_root"]


def test_small_manifests(spark):
    lone = manifest.manifest(spark.createDataFrame([(1, "en", None, "x", 1)], SCHEMA), COLUMNS, {}, F.lit(False)).collect()
    assert [(r["leaf"], r["subroot"], r["root"], r["proof"]) for r in lone] == [(_leaf(1, "en", None),) * 3 + ([],)]
    assert manifest.manifest(spark.createDataFrame([], SCHEMA), COLUMNS, {}, F.lit(True)).count() == 0

"""A Merkle manifest of a table: one digest that vouches for every row, and versions that share its nodes.

Rows are the leaves of one hash tree for each value of a column, and these trees' roots are the leaves
of a last tree.  A tree is stored in aligned blocks of a fixed height, each built by one task from its
own nodes; the tops of one layer's blocks are the nodes of the next.

A changed row makes a new version of the tree.  Nothing of the old one is written again: the version
consists of copies of the row's ancestors, first those within its block, then those in the blocks
above, and shares all other nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.llm.places import discard, stored, written
from claimlens.operators.ranking import rank_within_groups

#: Levels of a block; it holds up to this power of two of nodes of its lowest level.
HEIGHT = 10
_FULL = 1 << HEIGHT
_ABOVE = "tree string, block long, inner boolean, path array<string>, subroot string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def subtree(nodes: list[str], height: int) -> list[list[str]]:
    """The levels above ``nodes``, themselves first; a last node without a neighbour is hashed alone."""
    levels = [nodes]
    for _ in range(height):
        below = levels[-1]
        levels.append([digest("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[str]:
    """What each ancestor of node ``at`` joins it with: L or R for the side, then the digest; empty for none."""
    path = []
    for level in levels[:-1]:
        other = at ^ 1
        path.append(("L" if at & 1 else "R") + level[other] if other < len(level) else "")
        at >>= 1
    return path


def ancestors(node: str, path: list[str]) -> list[str]:
    """The digests above ``node`` on the way to the root, given its siblings."""
    out = []
    for other in path:
        node = digest(other[1:] + node if other[:1] == "L" else node + other[1:])
        out.append(node)
    return out


def row_digest(columns: dict[str, Column]) -> Column:
    """SHA-256 of the values: ``-`` for null, else the number of UTF-8 bytes, a colon and the text."""
    texts = [c.cast("string") for c in columns.values()]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def _layers(nodes: DataFrame) -> list[tuple[DataFrame, str]]:
    """Blocks of every layer with their folders, the lowest first.

    ``nodes`` have ``tree``, ``at`` (from 0), ``width`` (how many the tree has), ``node``, and, for
    rows, ``key`` and ``changed``.
    """
    lists = [T.StructField("keys", T.ArrayType(nodes.schema["key"].dataType)), *T._parse_datatype_string("changed array<string>, levels array<array<string>>")]
    schema = T.StructType([*T._parse_datatype_string("tree string, block long, width long"), *lists])

    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("at")
        width = group["width"][0].as_py()
        levels = subtree(group["node"].to_pylist(), min(HEIGHT, (width - 1).bit_length()))
        first = group.slice(0, 1).select(["tree", "block", "width"]).columns
        keys, changed = (pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c.combine_chunks()) for c in (group["key"], group["changed"]))
        columns = [*first, keys, changed, pa.array([levels], pa.list_(pa.list_(pa.string())))]
        return pa.Table.from_arrays(columns, ["tree", "block", "width", "keys", "changed", "levels"])

    layers = []
    while True:
        blocks = nodes.withColumn("block", F.shiftright("at", HEIGHT)).groupBy("tree", "block").applyInArrow(build, schema)
        layers.append(stored(blocks, "manifest"))
        blocks = layers[-1][0]
        lower = blocks.where(F.col("width") > _FULL)
        if lower.isEmpty():
            return layers
        nodes = lower.select(
            "tree", F.col("block").alias("at"), F.ceil(F.col("width") / _FULL).alias("width"), _top().alias("node"),
            F.lit(None).cast(nodes.schema["key"].dataType).alias("key"), F.lit(None).cast("string").alias("changed"),
        )


def _top() -> Column:
    return F.element_at(F.element_at("levels", -1), 1)


def _roots(layers: list[tuple[DataFrame, str]]) -> DataFrame:
    """(tree, subroot): the top of each tree's last block."""
    tops = [blocks.where(F.col("width") <= _FULL).select("tree", _top().alias("subroot"), "width") for blocks, _ in layers]
    out = tops[0]
    for upper in tops[1:]:
        out = out.union(upper)
    return out.select("tree", "subroot")


def _met(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Blocks with the path from their top to the root; ``inner`` ones have further blocks of their tree above."""
    return blocks.withColumn("inner", F.col("width") > _FULL).join(above, ["tree", "block", "inner"])


def _below(layers: list[tuple[DataFrame, str]], tops: DataFrame) -> DataFrame:
    """The paths from the tops of the lowest blocks, given those from each tree's root."""

    def down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                paths = [siblings(row["levels"], i) + row["path"] for i in range(len(row["levels"][0]))]
                at = [(row["block"] << HEIGHT) + i for i in range(len(paths))]
                n = len(paths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["tree"]] * n, pa.string()), pa.array(at, pa.int64()), pa.array([True] * n),
                     pa.array(paths, pa.list_(pa.string())), pa.array([row["subroot"]] * n, pa.string())],
                    ["tree", "block", "inner", "path", "subroot"],
                )

    above = tops
    for blocks, _ in reversed(layers[1:]):
        above = tops.union(_met(blocks, above).mapInArrow(down, _ABOVE))
    return above


def manifest(rows: DataFrame, columns: list[str], changes: dict[str, Column], changed: Column, key: str = "doc_id", tree: str = "lang") -> DataFrame:
    """Each row's place in the manifest, and the version that follows from changing that row alone.

    A leaf is the digest of ``columns``.  Leaves stand by ``key`` in the tree of their ``tree`` value, and
    the trees by that value, null first.  Rows for which ``changed`` holds take the values of ``changes``.

    Returns ``key``, ``leaf``, ``subroot`` (the root of its tree), ``root``, ``proof`` (the siblings' digests
    from leaf to root), ``version_root`` (computed anew from the changed leaf, or from the leaf itself) and
    ``copied``, the changed version's own nodes from leaf to root (null for other rows).

    Null keys come first, rows with equal keys stand by their leaf, and other columns are ignored.  An
    empty table has no rows to return.
    """
    spark = rows.sparkSession
    values = {c: F.col(c) for c in columns}
    leaves, path = stored(
        rows.select(
            F.coalesce(F.concat(F.lit("+"), F.col(tree).cast("string")), F.lit("")).alias("tree"), F.col(key).alias("key"),
            row_digest(values).alias("node"), F.when(changed, row_digest(values | changes)).alias("changed"),
        ),
        "manifest_leaves",
    )
    nodes = rank_within_groups(leaves, ["tree"], ["key", "node", "changed"], "at", "width").withColumn("at", F.col("at") - 1)
    layers = _layers(nodes)
    discard(spark, path)

    by_name = Window.orderBy("tree")  # a row for each tree
    roots = _roots(layers).select("tree", "subroot", (F.row_number().over(by_name) - 1).cast("long").alias("no"))
    top_nodes = roots.select(
        F.lit("").alias("tree"), F.col("no").alias("at"), F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))).alias("width"),
        F.col("subroot").alias("node"), F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("changed"),
    )
    last = _layers(top_nodes)
    root = (_roots(last).first() or [None, None])[1]
    summit = spark.createDataFrame([("", 0, False, [], None)], _ABOVE)
    of_root = _below([None, *last], summit).where("inner").select(F.col("block").alias("no"), "path")
    tops = roots.join(of_root, "no").select("tree", F.lit(0).cast("long").alias("block"), F.lit(False).alias("inner"), "path", "subroot")
    above = written(_below(layers, tops), "manifest_paths")

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                levels, upper, changed = (row[c][0].as_py() for c in ("levels", "path", "changed"))
                out = []
                for at, (leaf, new) in enumerate(zip(levels[0], changed, strict=True)):
                    path = siblings(levels, at) + upper
                    version = [new or leaf, *ancestors(new or leaf, path)]
                    out.append((leaf, [p[1:] for p in path if p], version[-1], version if new else None))
                leaf, proof, version_root, copied = zip(*out, strict=True)
                n = len(out)
                yield pa.RecordBatch.from_arrays(
                    [row["keys"].flatten(), pa.array(leaf), pa.array([row["subroot"][0].as_py()] * n), pa.array([root] * n),
                     pa.array(proof, pa.list_(pa.string())), pa.array(version_root), pa.array(copied, pa.list_(pa.string()))],
                    [key, "leaf", "subroot", "root", "proof", "version_root", "copied"],
                )

    result = "leaf string, subroot string, root string, proof array<string>, version_root string, copied array<string>"
    schema = T.StructType([T.StructField(key, rows.schema[key].dataType), *T._parse_datatype_string(result)])
    return _met(layers[0][0], above).select("keys", "changed", "levels", "path", "subroot").mapInArrow(prove, schema)

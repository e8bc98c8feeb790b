"""Merkle manifest of a dataset: one digest for all rows, and for every row a
short proof that it belongs to it.

The rows of a source form a tree in the order of their ids, and the tops of
these trees form one more tree, whose top is the root.  A run of three nodes
becomes one node of the next level.  Only every fifth level is stored, in
blocks that each belong under one stored node above.  A proof needs the levels
between as well: going down, a task rebuilds those of one block at a time from
its stored nodes, hands out the siblings and forgets them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from flowyard.llm.storage import materialise

RUN = 3
LEVELS_APART = 5
SPAN = RUN ** LEVELS_APART
_BLOCKS_AT_ONCE = 16  # blocks whose proofs are held in memory together
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_STEPS = "array<struct<before: string, after: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 over values: each as its number of bytes, a colon and itself, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of ``proof``."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all siblings of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def _number(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with their place ``at`` in their tree, and its ``total``.

    Rows are sorted over many tasks; what one task orders alone is a row for
    each task that met the tree.
    """
    placed = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = materialise(placed.withColumn("at", F.monotonically_increasing_id()), "merkle")
    part = F.shiftright("at", 33).alias("part")
    slices = placed.groupBy("tree", part).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = slices.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                           F.sum("n").over(tree).alias("total"))
    return placed.withColumn("part", part).join(materialise(starts, "merkle"), ["tree", "part"]) \
        .withColumn("at", F.col("at") + F.col("shift")).drop("part", "shift")


def _levels(nodes: list[str], total: int) -> list[list[str]]:
    """A block's nodes and the levels above them, up to its one top node."""
    levels = [nodes]
    while len(levels) <= LEVELS_APART and (total > SPAN or len(levels[-1]) > 1):
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i:i + RUN]).encode()).hexdigest() for i in range(0, len(below), RUN)])
    return levels


def _blocks(batch: pa.RecordBatch) -> Iterator[list[list[str]]]:
    """The levels of each block in a batch."""
    members = batch["members"]
    nodes = [d.hex() for d in members.flatten().field("digest").to_pylist()]
    ends = np.cumsum(pc.list_value_length(members).to_numpy())
    for start, end, total in zip([0, *ends], ends, batch["total"].to_pylist()):
        yield _levels(nodes[start:end], total)


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tops = [bytes.fromhex(levels[-1][0]) for levels in _blocks(batch)]
        total = [-(-n // SPAN) for n in batch["total"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["tree"], batch["block"], pa.array(total, pa.int64()), pa.array(tops, pa.binary())],
                                         names=["tree", "at", "total", "digest"])


def _grow(nodes: DataFrame, keep: Sequence[str]) -> tuple[list[DataFrame], DataFrame]:
    """The stored levels of all trees, each as blocks of nodes, and the trees' tops.

    ``height`` says which stored level is a tree's last.
    """
    levels, tops = [], []
    while True:
        block = F.floor(F.col("at") / SPAN).alias("block")
        members = F.sort_array(F.collect_list(F.struct("at", "digest", *keep))).alias("members")  # SPAN at most
        levels.append(materialise(nodes.groupBy("tree", block).agg(F.first("total").alias("total"), members), "merkle"))
        above = materialise(levels[-1].mapInArrow(_tops, "tree string, at bigint, total bigint, digest binary"), "merkle")
        tops.append(above.filter("total = 1").select("tree", "digest", F.lit(len(levels) - 1).alias("height")))
        nodes, keep = above.filter("total > 1"), ()
        if nodes.isEmpty():
            break
    found = tops[0]
    for more in tops[1:]:
        found = found.unionByName(more)
    return levels, found


def _siblings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (batch.slice(i, _BLOCKS_AT_ONCE) for batch in batches for i in range(0, batch.num_rows, _BLOCKS_AT_ONCE))
    for batch in parts:
        members = batch["members"]
        before, after, lengths = [], [], []
        for levels, path in zip(_blocks(batch), batch["steps"].to_pylist()):
            runs = [[("".join(level[i - i % RUN:i]), "".join(level[i + 1:i - i % RUN + RUN])) for i in range(len(level))]
                    for level in levels[:-1]]
            above = [(step["before"], step["after"]) for step in path]
            for i in range(len(levels[0])):
                steps = [runs[k][i // RUN ** k] for k in range(len(runs))] + above
                before.extend(b for b, _ in steps)
                after.extend(a for _, a in steps)
                lengths.append(len(steps))
        steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], names=["before", "after"])
        owner = pc.list_parent_indices(members)
        flat = members.flatten()
        yield pa.RecordBatch.from_arrays(
            [batch["tree"].take(owner), batch["tops"].take(owner), *flat.flatten(),
             pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32()), steps)],
            names=["tree", "tops", *(field.name for field in flat.type), "steps"])


def _descend(levels: list[DataFrame], paths: DataFrame) -> DataFrame:
    """Every leaf with its siblings on the way up (``steps``) and the tops passed on it.

    ``paths`` holds the same for the top of each tree.
    """
    nodes = None
    for height in reversed(range(len(levels))):
        own = paths.filter(F.col("height") == height).select("tree", F.lit(0).cast("bigint").alias("block"), "tops", "steps")
        if nodes is not None:
            own = own.unionByName(nodes.select("tree", F.col("at").alias("block"), "tops", "steps"))
        blocks = levels[height].join(own, ["tree", "block"])
        kept = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in levels[height].schema["members"].dataType.elementType)
        nodes = blocks.select("tree", "total", "members", "tops", "steps").mapInArrow(
            _siblings, f"tree string, tops array<string>{kept}, steps {_STEPS}")
        if height:
            nodes = materialise(nodes, "merkle")
    return nodes


def manifest(docs: DataFrame, *, received: str | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, leaf, subroot, root and proof.

    ``leaf`` covers the columns in FIELDS, ``subroot`` all rows of the same
    source (a null source is one of its own), ``root`` the whole table.
    ``proof`` lists for each level the siblings before and after the node.
    ``received`` names a column with the text as another copy of the table has
    it; the result then has ``received_leaf``, the leaf with that text.

    Rows of a source go by doc_id, null first; rows with the same id go by their
    digest, so equal rows are leaves side by side.  An empty table gives no row.
    """
    leaf = F.unhex(row_digest(*[F.col(c) for c in FIELDS]))
    other = F.lit(None).cast("binary")
    if received:
        changed = F.unhex(row_digest(*[F.col(received if c == "text" else c) for c in FIELDS]))
        other = F.when(~F.col(received).eqNullSafe(F.col("text")), changed)
    rows = docs.select(F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"),
                       "doc_id", leaf.alias("digest"), other.alias("other"))
    levels, tops = _grow(_number(rows, ["doc_id", "digest", "other"]), ["doc_id", "other"])

    sources = tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", F.col("height").alias("name_height"))
    upper, root = _grow(_number(sources, ["name"]), ["name", "name_height"])

    def text(digest: str) -> Column:
        return F.lower(F.hex(digest))

    paths = root.select("tree", "height", F.array(text("digest")).alias("tops"), F.array().cast(_STEPS).alias("steps"))
    paths = materialise(_descend(upper, paths).select(
        F.col("name").alias("tree"), F.col("name_height").alias("height"),
        F.concat(F.array(text("digest")), "tops").alias("tops"), "steps"), "merkle")
    leaves = _descend(levels, paths)
    return leaves.select("doc_id", text("digest").alias("leaf"), F.get("tops", F.lit(0)).alias("subroot"),
                         F.get("tops", F.lit(1)).alias("root"), F.col("steps").alias("proof"),
                         *([F.coalesce(text("other"), text("digest")).alias("received_leaf")] if received else []))


def check_copies(docs: DataFrame, received: str) -> DataFrame:
    """Whether each row of another copy is the one that the manifest was made of.

    ``received`` names the column with that copy's text.  ``folded_root`` is the
    root that the received row leads to; it equals ``root`` if nothing changed.
    """
    rows = manifest(docs, received=received)
    folded = rows.withColumn("folded_root", fold_proof(F.col("received_leaf"), F.col("proof")))
    return folded.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))

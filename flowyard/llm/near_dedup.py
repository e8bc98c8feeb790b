"""Near-duplicate detection: MinHash signatures, a Hamming join over several
indexes, and exact confirmation on full shingle sets.

A signature has 8 chunks of 4 symbols, each the low 16 bits of a MinHash.  If
two signatures differ in at most 15 symbols, some chunk differs in at most one
(pigeonhole).  Every chunk is therefore indexed four times, each time without
one of its symbols, and such a pair always meets under one of the keys.
Two sets with a similarity of 0.8 differ in more than 15 of 32 symbols with a
probability of about 1.5 in 10,000, at 0.85 of about 3 in a million.

Texts with equal shingle sets are one node from the start, so copies never
pair up.  Within a key, and later within a group of candidates, nodes are
joined into trees: a node already reached isn't compared again as a target,
and what leaves a task grows with its nodes, not its pairs.  A large key or
group is dealt out in blocks so that every two members meet in some task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from flowyard.llm.links import meeting, tree_links, trees
from flowyard.llm.storage import bound_batches, byte_slices, first_id, groups_of, located, materialise, passing_folder
from flowyard.operators.graph import connected_components
from flowyard.sources.tables import read_table

SHINGLE_WORDS = 5
CHUNKS, SYMBOLS = 8, 4
MAX_DISTANCE = 2 * CHUNKS - 1
_KEY_BLOCK = 1000  # nodes of one key that go to a task together with as many others
_SET_BLOCK = 500_000  # the same for shingles of a group of candidates
_SLICE = 1 << 20

_random = np.random.default_rng(20250602)
_BYTES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z
_PLACES = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_HASHES = _random.integers(1, 2**63, (CHUNKS * SYMBOLS, 2), dtype=np.uint64) | np.uint64(1)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(4096, _STEP, np.uint64), dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word of a text in UTF-8 (as bytes)."""
    blank = _BLANK[text]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], blank, [True])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    found = []
    first = 0
    while first < len(starts):  # a slice of words at a time, so that memory doesn't follow the text
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _SLICE, "right")))
        a, b = starts[first:last], ends[first:last]
        inside = np.arange(a[0], b[-1]) - np.repeat(a, np.diff(np.append(a, b[-1])))
        weights = _POWERS[inside % len(_POWERS)] + (inside // len(_POWERS)).astype(np.uint64)
        values = np.where(blank[a[0]:b[-1]], np.uint64(0), _BYTES[text[a[0]:b[-1]]] * weights)
        found.append(_mix(np.add.reduceat(values, a - a[0]) + (b - a).astype(np.uint64)))
        first = last
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_set(text: np.ndarray) -> np.ndarray:
    """Sorted distinct 48-bit hashes of five words in a row; a shorter text is one shingle."""
    words = word_hashes(text)
    if not len(words):
        return words
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    total = np.zeros(n, np.uint64)
    for place, factor in enumerate(_PLACES[:len(words)]):
        total += words[place:place + n] * factor
    return np.unique(_mix(total) >> np.uint64(16))


def pack(shingles: np.ndarray) -> bytes:
    """Six bytes a shingle."""
    return shingles.view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpack(packed: bytes) -> np.ndarray:
    shingles = np.zeros((len(packed) // 6, 8), np.uint8)
    shingles[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return shingles.view(np.uint64).ravel()


def signature(shingles: np.ndarray) -> np.ndarray:
    """The low 16 bits of the smallest value under each hash function."""
    return np.array([((shingles ^ a) * b).min() for a, b in _HASHES], np.uint64).astype(np.uint16)


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature, a key for every chunk without each of its symbols."""
    chunks = signatures.reshape(-1, CHUNKS, SYMBOLS).astype(np.int64)
    keys = np.empty(chunks.shape, np.int64)
    for left_out in range(SYMBOLS):
        a, b, c = (chunks[:, :, k] for k in range(SYMBOLS) if k != left_out)
        keys[:, :, left_out] = (np.arange(CHUNKS) * SYMBOLS + left_out) << 48 | a << 32 | b << 16 | c
    return keys.reshape(len(keys), -1)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, starts, ends = byte_slices(batch["text"])
        data = np.frombuffer(data, np.uint8)
        sets = [shingle_set(data[a:b]) for a, b in zip(starts, ends)]
        none = np.zeros(CHUNKS * SYMBOLS, np.uint16)
        signatures = np.array([signature(s) if len(s) else none for s in sets]).reshape(-1, CHUNKS * SYMBOLS)
        keys = index_keys(signatures)
        yield pa.RecordBatch.from_arrays(
            [batch["row"], batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
             pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
             pa.array([s.tobytes() for s in signatures], pa.binary()),
             pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * keys.shape[1], pa.array(keys.ravel())),
             pa.array([pack(s) for s in sets], pa.binary()), *batch.columns[3:]],
            names=["row", "doc_id", "n_shingles", "set_id", "signature", "keys", "shingles", *batch.schema.names[3:]])


def _link_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, bounds in groups_of(batches, "task"):
        nodes = table["node"].to_numpy()
        data, starts, _ = byte_slices(table["signature"])
        all_signatures = np.frombuffer(data, np.uint16)[starts[0] // 2:].reshape(-1, CHUNKS * SYMBOLS)[:len(nodes)]
        found = []
        for a, b in zip(bounds, bounds[1:]):
            own = all_signatures[a:b]
            found.append(tree_links(nodes[a:b], trees(b - a, lambda i: (own != own[i]).sum(1) <= MAX_DISTANCE)))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["a", "b"])


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one of its tree, over links of at least ``percent`` similarity."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    starts = np.concatenate(([0], np.cumsum(sizes)))
    values, codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    inside = np.zeros(len(values), np.int32)

    def near(i: int) -> np.ndarray:
        low = np.searchsorted(sizes, -(-sizes[i] * percent // 100))
        high = np.searchsorted(sizes, sizes[i] * 100 // percent, "right")
        own = codes[starts[i]:starts[i + 1]]
        inside[own] = 1
        common = np.add.reduceat(inside[codes[starts[low]:starts[high]]], starts[low:high] - starts[low])
        inside[own] = 0
        flags = np.zeros(len(sizes), bool)
        flags[low:high] = 100 * common >= percent * (sizes[low:high] + sizes[i] - common)
        return flags

    root = np.empty(len(sets), np.int64)
    root[order] = order[trees(len(sets), near)]
    return root


def _link_sets(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in groups_of(batches, "task"):
            nodes = table["node"].to_numpy()
            for a, b in zip(bounds, bounds[1:]):
                sets = [unpack(s) for s in table["shingles"].slice(a, b - a).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in tree_links(nodes[a:b], similar_sets(sets, percent))], names=["a", "b"])
    return link


def near_duplicate_groups(docs: DataFrame, *, percent: int = 85, id_col: str = "doc_id", text_col: str = "text",
                          keep: Sequence[str] = (), folder: str | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, first,
    and the columns of ``docs`` named in ``keep``.

    Texts whose shingle sets are at least ``percent`` similar are linked;
    ``component_id`` is the smallest id that links lead to (null ids count
    last) and ``first`` marks one row of each group.  A null, empty or blank
    text has no shingles and stands alone.  ``folder`` takes the tables that the
    result is read from.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                        F.col(text_col).alias("text"), *keep)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    kept = "".join(f", `{c}` {texts.schema[c].dataType.simpleString()}" for c in keep)
    features = materialise(texts.mapInArrow(
        _features, f"row bigint, doc_id {id_type}, n_shingles bigint, set_id binary, signature binary, "
                   "keys array<bigint>, shingles binary" + kept), "near_dedup", folder)

    nodes = materialise(features.filter("n_shingles > 0").groupBy("set_id", "n_shingles", "signature").agg(
        F.min("row").alias("node"), F.min(first_id(F.col("doc_id"), F.col("row"))).alias("best"),
        F.first("keys").alias("keys")), "near_dedup", folder)

    keyed = nodes.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    members = meeting(keyed.join(shared, "key"), "key", F.ceil(F.col("n") / _KEY_BLOCK)).drop("n")
    signed = members.join(nodes.select("node", "signature"), "node")
    candidates = signed.repartition("task").sortWithinPartitions("task").mapInArrow(_link_signatures, "a bigint, b bigint")
    groups = connected_components(candidates, partial(materialise, folder=folder))

    sized = groups.join(nodes.select("node", "n_shingles"), "node")
    totals = sized.groupBy("component").agg(F.sum("n_shingles").alias("n"))
    members = meeting(groups.join(totals, "component"), "component", F.ceil(F.col("n") / _SET_BLOCK)).drop("n")
    full = members.join(features.select(F.col("row").alias("node"), "shingles"), "node")
    confirmed = full.repartition("task").sortWithinPartitions("task").mapInArrow(_link_sets(percent), "a bigint, b bigint")
    components = connected_components(confirmed, partial(materialise, folder=folder))

    placed = nodes.select("set_id", "node", "best").join(components, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    chosen = placed.groupBy("component").agg(F.min("best").alias("chosen"))
    chosen = placed.join(chosen, "component").select("set_id", "chosen")
    return features.select("row", "doc_id", "n_shingles", "set_id", *keep).join(chosen, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("chosen.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.coalesce(F.col("chosen.row") == F.col("row"), F.lit(True)).alias("first"), *keep)


def drop_near_copies(docs: DataFrame, *, percent: int = 80, stored: bool = False) -> DataFrame:
    """``docs`` with one row of each group of near copies, columns unchanged.

    Texts whose shingle sets are at least ``percent`` similar are near copies.
    ``stored`` says that ``docs`` are a Parquet table as it was read, which
    saves a copy of it.
    """
    docs, places = located(docs, "near_dedup", stored)
    with passing_folder(docs.sparkSession, "near_dedup") as folder:
        groups = near_duplicate_groups(docs, percent=percent, keep=places, folder=folder)
        copies = materialise(groups.filter("NOT first").select(*places), "near_dedup")
    return docs.join(copies, places, "left_anti").drop(*places)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies; the smallest id of a group is kept."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))

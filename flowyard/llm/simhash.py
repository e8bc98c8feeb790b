"""Near duplicates by SimHash: fingerprints that differ in at most four bits.

A fingerprint is cut into three segments of 21 or 22 bits.  Four differing bits
leave two segments with at most two of them together.  Segments are therefore
decoded with the binary Golay code, in which 23 bits are at most three away
from one codeword: segments that differ in up to two bits share a codeword
within a distance of four, of which there are six at most.  Each pair of
segments gives keys of two codewords, one of them the nearest, and any two
fingerprints to be linked meet under some key.  There they are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from flowyard.llm.links import meeting, tree_links, trees
from flowyard.llm.storage import groups_of, materialise, small_batches
from flowyard.operators.graph import connected_components
from flowyard.sources.tables import read_table

SHINGLE_WORDS, SEED = 4, 42
MAX_DISTANCE = 4
SEGMENTS = ((0, 21), (21, 21), (42, 22))  # first bit and width
_GENERATOR = 0b110001110101  # of the binary Golay code of length 23
_ONE_BY_ONE = 16  # larger groups are joined into trees
_KEY_BLOCK = 20_000  # fingerprints of one key that go to a task together with as many others
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes) -> int:
    """A bit is set if it is set in over half of the hashes of all runs of four words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(SHINGLE_WORDS, len(words)) - 1:].tolist()
    counts = np.zeros(64, np.int64)
    for i in range(0, len(ends), _SHINGLES_AT_ONCE):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED)
                  for a, b in zip(starts[i:i + _SHINGLES_AT_ONCE], ends[i:i + _SHINGLES_AT_ONCE])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(ends), bitorder="little").view("<u8")[0])


def syndrome(words: np.ndarray) -> np.ndarray:
    """Remainders by the generator; words with the same one differ by a codeword."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= (rest >> bit & 1) * (_GENERATOR << (bit - 11))
    return rest


def _errors() -> np.ndarray:
    """For each syndrome the errors of up to four bits that give it, the fewest bits first."""
    table = np.full((2048, 6), -1, np.int64)
    for count in range(5):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), count)], np.int64)
        for error, place in zip(errors.tolist(), syndrome(errors).tolist()):
            table[place, np.argmax(table[place] < 0)] = error
    return table


_ERRORS = _errors()


def codewords(segments: np.ndarray) -> np.ndarray:
    """Six numbers per segment: its nearest codeword, then others within a distance of four, or -1."""
    errors = _ERRORS[syndrome(segments)]
    return np.where(errors < 0, -1, (segments[:, None] ^ errors) >> 11)


def index_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys, and the place of each one's fingerprint."""
    found = [codewords((fingerprints >> np.uint64(first)).astype(np.int64) & (1 << width) - 1) for first, width in SEGMENTS]
    keys, owners = [], []
    for pair, (a, b) in enumerate(combinations(found, 2)):
        for left, right in [(a[:, :1], b), (a[:, 1:], b[:, :1])]:
            both = np.where((left < 0) | (right < 0), -1, pair << 24 | left << 12 | right)
            owner, place = np.nonzero(both >= 0)
            keys.append(both[owner, place])
            owners.append(owner)
    return np.concatenate(keys), np.concatenate(owners)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        values = [fingerprint(text or b"") for text in batch["text"].cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.array(values, np.uint64).view(np.int64))],
                                         names=["doc_id", "fingerprint"])


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch["node"].to_numpy()
        keys, owners = index_keys(nodes.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(nodes[owners])], names=["key", "node"])


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, bounds in groups_of(batches, "task"):
        nodes, tasks = table["node"].to_numpy(), table["task"].to_numpy()
        sizes = np.diff(bounds)
        few = np.repeat(sizes <= _ONE_BY_ONE, sizes)
        for apart in range(1, min(_ONE_BY_ONE, int(sizes.max()))):
            first = np.flatnonzero(few[:-apart] & (tasks[apart:] == tasks[:-apart]))
            near = first[np.bitwise_count(nodes[first].view(np.uint64) ^ nodes[first + apart].view(np.uint64)) <= MAX_DISTANCE]
            yield pa.RecordBatch.from_arrays([pa.array(nodes[near]), pa.array(nodes[near + apart])], names=["a", "b"])
        for group in np.flatnonzero(sizes > _ONE_BY_ONE):
            own = nodes[bounds[group]:bounds[group + 1]]
            bits = own.view(np.uint64)
            root = trees(len(own), lambda i: np.bitwise_count(bits ^ bits[i]) <= MAX_DISTANCE)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in tree_links(own, root)], names=["a", "b"])


def near_fingerprints(nodes: DataFrame) -> DataFrame:
    """node, component: groups of fingerprints (``node``, 64 bits as a bigint,
    no value twice) over links of at most four differing bits.  One without a link doesn't appear."""
    keyed = nodes.select("node").mapInArrow(_keyed, "key bigint, node bigint")
    large = keyed.groupBy("key").agg(F.count("*").alias("n")).filter(F.col("n") > _KEY_BLOCK)
    sized = keyed.join(materialise(large, "simhash"), "key", "left")
    dealt = meeting(sized, "key", F.ceil(F.coalesce("n", F.lit(1)) / _KEY_BLOCK)).select("task", "node")
    return connected_components(dealt.repartition("task").sortWithinPartitions("task").mapInArrow(_link, "a bigint, b bigint"))


def similar_groups(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id for each row of (doc_id, text).

    Words are what ASCII white space separates, with A-Z as a-z.  A text of
    fewer than four words is hashed as a whole; one without words, or null, has
    the fingerprint zero and is linked like any other.  ``component_id`` is the
    smallest id that links lead to; null ids count last.  Other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = materialise(docs.select("doc_id", "text").mapInArrow(_fingerprints, f"doc_id {id_type}, fingerprint bigint"), "simhash")
    nodes = materialise(rows.groupBy(F.col("fingerprint").alias("node")).agg(F.min("doc_id").alias("first")), "simhash")
    placed = nodes.join(near_fingerprints(nodes), "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    chosen = placed.join(first, "component").select(F.col("node").alias("fingerprint"), "component_id")
    return rows.join(chosen, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id among those like it."""
    return similar_groups(read_table(spark, data_dir, "documents"))

"""Secrets in texts: a wide pattern proposes candidates and a random forest, trained
on labelled findings, removes the false positives.

A candidate is described by its length, how its characters change class, how
much of it common words cover, whether it sits in a path, and the words before it.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, functions as F

from flowyard.llm.storage import bound_batches, draw_rows, materialise
from flowyard.session import store_model

MAX_FINDINGS = 20_000  # labelled findings that the forest learns from
DICTIONARY_WORDS = 20_000
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_~.-]{12,}={0,2}")
_WORD = re.compile(r"[a-z]{4,12}")
_BEFORE = re.compile(r"[^\W\d_]+")
_NEIGHBOURS = 32
_CLASSES = bytes(1 if chr(b).islower() else 2 if chr(b).isupper() else 3 if chr(b).isdigit() else 4 for b in range(128))


def common_words(docs: DataFrame, size: int = DICTIONARY_WORDS) -> set[str]:
    """The commonest lower-case words of 4 to 12 letters in all texts, nearly ``size`` of them.

    Words are grouped by the size of their count, in steps of a sixteenth of a
    doubling.  The commonest groups that together fit are taken whole.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Counter()
            for text in batch.column(0).to_pylist():
                words.update(_WORD.findall(text or ""))
            yield pa.RecordBatch.from_arrays([pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())],
                                             names=["word", "n"])

    words = docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    words = materialise(words.select("word", F.floor(16 * F.log2("n")).alias("group")), "secret_scan")
    taken, least = 0, None
    for group, count in sorted(words.groupBy("group").count().collect(), reverse=True):  # 1,024 groups at most
        taken += count
        if taken > size:
            break
        least = group
    return {r.word for r in words.filter(F.col("group") >= least).select("word").collect()} if least is not None else set()


def describe(text: str, start: int, end: int, words: set[str]) -> list[float]:
    """What the forest sees of a candidate."""
    value = text[start:end]
    codes = np.frombuffer(value.encode().translate(_CLASSES + bytes(128)), np.uint8)
    covered = np.zeros(len(value), bool)
    for run in re.finditer(r"[a-z]{4,}", value.lower()):
        for a in range(run.start(), run.end() - 3):
            for b in range(min(a + 12, run.end()), a + 3, -1):
                if value[a:b].lower() in words:
                    covered[a:b] = True
                    break
    near = text[max(0, start - 40):start]
    neighbours = [0.0] * _NEIGHBOURS
    for word in _BEFORE.findall(near + " ")[-2:]:
        neighbours[zlib.crc32(word.lower().encode()) % _NEIGHBOURS] = 1.0
    shares = [float((codes == k).mean()) for k in (1, 2, 3, 4)]
    return [float(len(value)), float((codes[1:] != codes[:-1]).mean()), float(len(set(value)) / len(value)), *shares,
            float(covered.mean()), float(value.count("/") + near.endswith(("/", "\\\\", "://"))),
            float(near.rstrip().endswith(("=", ":", '"', "'"))), *neighbours]


def candidates(docs: DataFrame) -> DataFrame:
    """doc_id, start, end (characters, end excluded) and features of every candidate in ``docs``.

    A null or empty text has none.
    """
    bound_batches(docs.sparkSession)
    words = docs.sparkSession.sparkContext.broadcast(common_words(docs))
    id_type = docs.schema["doc_id"].dataType

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, m.start(), m.end(), describe(text, m.start(), m.end(), words.value))
                    for i, text in enumerate(batch["text"].to_pylist()) for m in _CANDIDATE.finditer(text or "")]
            owners, starts, ends, features = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(owners, pa.int64())), pa.array(starts, pa.int64()),
                 pa.array(ends, pa.int64()), pa.array(features, pa.list_(pa.float64()))],
                names=["doc_id", "start", "end", "features"])

    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {id_type.simpleString()}, start bigint, end bigint, features array<double>")


def scan_secrets(docs: DataFrame, findings: DataFrame, *, max_findings: int = MAX_FINDINGS) -> DataFrame:
    """doc_id, start, end, score and secret (score at least 0.5) of every candidate in ``docs``.

    ``findings`` (doc_id, start, secret) are candidates that were looked at:
    1 for a secret, 0 for a false positive.  Up to ``max_findings`` of them,
    drawn by a hash, train the forest; each sort has half the places, as long
    words are far commoner than secrets.  With findings of one sort only, or none,
    nothing is known to be false and every candidate scores 1.
    """
    found = materialise(candidates(docs), "secret_scan")
    labelled = materialise(findings.dropna().groupBy("doc_id", "start").agg(F.max("secret").cast("double").alias("secret")), "secret_scan")
    secrets, others = (draw_rows(labelled.filter(F.col("secret") == sort), ["doc_id", "start"], max_findings // 2) for sort in (1, 0))
    drawn = secrets.union(others)
    # At most max_findings triples of numbers, so every executor can hold them.
    known = materialise(found.join(F.broadcast(drawn), ["doc_id", "start"]).select(
        "secret", array_to_vector("features").alias("vector")), "secret_scan")
    if known.select("secret").distinct().count() < 2:
        return found.select("doc_id", "start", "end", F.lit(1.0).alias("score"), F.lit(True).alias("secret"))
    forest = RandomForestClassifier(labelCol="secret", featuresCol="vector", probabilityCol="odds", predictionCol="guess",
                                    numTrees=30, maxDepth=8, seed=7).fit(known)
    scored = store_model(docs.sparkSession, forest, "secret_scan").transform(found.withColumn("vector", array_to_vector("features")))
    score = vector_to_array("odds")[1]
    return scored.select("doc_id", "start", "end", score.alias("score"), (score >= 0.5).alias("secret"))

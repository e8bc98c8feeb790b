"""Toxicity by nearest labelled examples.

Texts are TF-IDF vectors over runs of five bytes within and around words, so
that inflected and compounded insults count.  Labelled examples sit in an inverted index of
blocks of 64.  Every block holds the largest weight of each term, which bounds the
cosine any of its examples can reach; blocks that can't reach the best
matches so far are skipped, and the result stays exact.  The nearest examples vote
with their similarity.

The index holds telling terms only.  Examples with the same words as a text
are found by a digest, so a copy of a labelled text counts even if none of its
words tell anything.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from flowyard.llm.byte_grams import GramTable, grams
from flowyard.llm.storage import bound_batches, byte_slices, draw_rows, materialise
from flowyard.session import unique_name
from flowyard.sources.tables import read_table

MAX_EXAMPLES = 20_000  # labelled documents that examples and terms are taken from
MAX_TERMS = 1_000
LEAST_ASSOCIATION = 25.0  # log-likelihood ratio of a term with and without regard to the label
NEIGHBOURS = 15
THRESHOLD = 0.3
_BLOCK = 64
_PRIOR_WEIGHT = 0.25
_LETTERS = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    data, starts, ends = byte_slices(batch["text"])
    for a, b in zip(starts, ends):
        yield b" " + bytes(data[a:b]).translate(_LETTERS) + b" "


def _words_digest(text: bytes) -> bytes | None:
    words = text.split()
    return xxhash.xxh3_128_digest(b" ".join(words)) if words else None


def _count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        per_label = []
        for text, toxic in zip(_texts(batch), batch["toxic"].to_pylist()):
            seen = [np.unique(part) for part in grams(text)]
            if seen:
                per_label.append((np.unique(np.concatenate(seen)), toxic))
        every = np.concatenate([t for t, _ in per_label] or [np.zeros(0, np.int64)])
        labels = np.concatenate([np.full(len(t), toxic) for t, toxic in per_label] or [np.zeros(0)])
        terms, codes = np.unique(every, return_inverse=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms), pa.array(np.bincount(codes, labels, len(terms)).astype(np.int64)),
             pa.array(np.bincount(codes, minlength=len(terms)).astype(np.int64))], names=["term", "toxic", "n"])


def _term_counts(text: bytes, terms: GramTable) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the terms that occur in the text, and how often they do."""
    return np.unique(np.concatenate([np.zeros(0, np.int64), *map(terms.find, grams(text))]), return_counts=True)


def _vector(text: bytes, terms: GramTable, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    which, counts = _term_counts(text, terms)
    weights = (1 + np.log(counts)) * idf[which]
    return which, weights / max(math.sqrt((weights ** 2).sum()), 1e-12)


class ExampleIndex:
    """Exact cosine search over labelled sparse vectors."""

    def __init__(self, n_terms: int, vectors: list[tuple[np.ndarray, np.ndarray]], labels: list[int], ids: list):
        # Examples whose heaviest term is the same share blocks, which keeps the bounds tight.
        order = sorted(range(len(vectors)), key=lambda i: int(vectors[i][0][vectors[i][1].argmax()]))
        vectors = [vectors[i] for i in order]
        self.labels, self.ids = np.array([labels[i] for i in order], float), [ids[i] for i in order]
        self.terms = np.concatenate([t for t, _ in vectors] or [np.zeros(0, np.int64)])
        self.weights = np.concatenate([w for _, w in vectors] or [np.zeros(0)])
        self.owners = np.repeat(np.arange(len(vectors)), [len(t) for t, _ in vectors])
        blocks = -(-len(vectors) // _BLOCK)
        self.starts = np.searchsorted(self.owners, np.arange(blocks + 1) * _BLOCK)
        self.largest = np.zeros((n_terms, blocks), np.float32)
        np.maximum.at(self.largest, (self.terms, self.owners // _BLOCK), self.weights.astype(np.float32))
        self.query = np.zeros(n_terms)

    def _similarities(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, sizes = self.starts[blocks], self.starts[blocks + 1] - self.starts[blocks]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)
        products = self.weights[places] * self.query[self.terms[places]]
        totals = np.bincount(np.repeat(np.arange(len(blocks)) * _BLOCK, sizes) + self.owners[places] % _BLOCK, products)
        found = np.flatnonzero(totals)
        return blocks[found // _BLOCK] * _BLOCK + found % _BLOCK, totals[found]

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k most similar examples and their cosines, the best first; ties by position."""
        bounds = weights @ self.largest[terms]
        order = np.argsort(-bounds, kind="stable")
        order = order[bounds[order] > 0]
        self.query[terms] = weights
        examples, similar, step = np.zeros(0, np.int64), np.zeros(0), 4
        while len(order):
            more, values = self._similarities(order[:step])
            examples, similar = np.concatenate((examples, more)), np.concatenate((similar, values))
            best = np.lexsort((examples, -similar))[:k]
            examples, similar = examples[best], similar[best]
            order = order[step:]
            if len(best) == k:
                order = order[bounds[order] >= similar[-1] - 1e-5]
            step *= 4
        self.query[terms] = 0
        return examples, similar


def _choose_terms(examples: DataFrame, n_toxic: int, n: int) -> GramTable:
    """The terms that are most clearly commoner in toxic examples than in all."""
    counts = examples.select("text", "toxic").mapInArrow(_count_by_label, "term bigint, toxic bigint, n bigint") \
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))

    def surprise(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, 2 * seen * F.log(seen / expected)).otherwise(0.0)

    share = F.lit(n_toxic / n)
    association = surprise(F.col("toxic"), F.col("n") * share) \
        + surprise(F.col("n") - F.col("toxic"), F.col("n") * (1 - share))
    chosen = counts.filter(F.col("toxic") > F.col("n") * share).select("term", association.alias("by")) \
        .filter(F.col("by") >= LEAST_ASSOCIATION).orderBy(F.desc("by"), "term").limit(MAX_TERMS)
    return GramTable(np.array([r.term for r in chosen.collect()], np.int64))


def _document_frequency(docs: DataFrame, terms: GramTable) -> tuple[np.ndarray, int]:
    """In how many of all documents each term occurs, and the number of documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(terms.values) + 1, np.int64)
        for batch in batches:
            totals[-1] += batch.num_rows
            for text in _texts(batch):
                totals[_term_counts(text, terms)[0]] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], names=["place", "n"])

    totals = np.zeros(len(terms.values) + 1, np.int64)
    for place, n in docs.select("text").mapInArrow(count, "place bigint, n bigint").groupBy("place").sum("n").collect():
        totals[place] = n
    return totals[:-1], int(totals[-1])


def score_texts(docs: DataFrame, labels: DataFrame, found: str, *, id_col: str = "doc_id", text_col: str = "text",
                max_examples: int = MAX_EXAMPLES, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Adds the struct column ``found``: score (0 to 1) and evidence, the ids of
    the nearest examples.

    ``labels`` holds doc_id and toxic (0 or 1).  At most ``max_examples`` of its
    documents, drawn by a hash of the id, become examples; a document labelled
    both ways counts as toxic, and null ids or labels are left out.  Terms are
    weighted by their frequency in all documents.  A text without any telling
    term, such as an empty or null one, scores as examples without one do, unless
    examples have the same words.
    Without labels every score is 0.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    labelled = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    drawn = draw_rows(labelled, ["doc_id"], max_examples)
    # At most max_examples pairs of numbers, so every executor can hold them.
    examples = materialise(texts.join(F.broadcast(drawn), "doc_id"), "toxicity")
    n, n_toxic = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    terms = _choose_terms(examples, n_toxic, n) if 0 < n_toxic < n else GramTable(np.zeros(0, np.int64))
    frequency, n_docs = _document_frequency(texts, terms)
    idf = np.log((1 + n_docs) / (1 + frequency)) + 1

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(_texts(batch))
            rows = [_vector(text, terms, idf) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.string()), batch["toxic"], pa.array(map(_words_digest, texts), pa.binary()), pa.array([t for t, _ in rows], pa.list_(pa.int64())),
                 pa.array([w for _, w in rows], pa.list_(pa.float64()))], names=["doc_id", "toxic", "digest", "terms", "weights"])

    rows = examples.select("doc_id", "text", "toxic").mapInArrow(
        vectors, "doc_id string, toxic int, digest binary, terms array<bigint>, weights array<double>").collect()
    rows.sort(key=lambda r: (r.doc_id, len(r.terms)))
    known = [r for r in rows if r.terms]
    plain = [r.toxic for r in rows if not r.terms]
    without_terms = sum(plain) / len(plain) if plain else 0.0
    index = spark.sparkContext.broadcast(ExampleIndex(
        len(terms.values), [(np.array(r.terms), np.array(r.weights)) for r in known], [r.toxic for r in known],
        [r.doc_id for r in known]))
    same_words: dict[bytes, list[tuple[str, int]]] = {}
    for r in rows:
        if r.digest:
            same_words.setdefault(bytes(r.digest), []).append((r.doc_id, r.toxic))
    copies = spark.sparkContext.broadcast(same_words)
    prior = n_toxic / n if n else 0.0

    @F.pandas_udf("score double, evidence array<string>")
    def score(values: pd.Series) -> pd.DataFrame:
        scores, evidence = [], []
        for value in values:
            text = b" " + (value or "").encode().translate(_LETTERS) + b" "
            which, weights = _vector(text, terms, idf)
            near, similar = index.value.nearest(which, weights, neighbours) if len(which) else ((), ())
            found = {index.value.ids[i]: (index.value.labels[i], s) for i, s in zip(near, similar)}
            equal = {doc_id: (toxic, 1.0) for doc_id, toxic in copies.value.get(_words_digest(text), ())[:neighbours]}
            found = dict(list((equal | {i: v for i, v in found.items() if i not in equal}).items())[:neighbours])
            if found:
                toxic, votes = np.array(list(found.values())).T
                votes = votes ** 2
                scores.append(float((votes @ toxic + _PRIOR_WEIGHT * prior) / (votes.sum() + _PRIOR_WEIGHT)))
            else:
                scores.append(without_terms)
            evidence.append(list(found))
        return pd.DataFrame({"score": scores, "evidence": evidence})

    return docs.withColumn(found, score(text_col))


def fold_of(doc_id: Column) -> Column:
    """0 to 3 from the id's text; fold 2 is held out of every training."""
    return F.crc32(doc_id.cast("string")) % 4


def training_labels(labels: DataFrame) -> DataFrame:
    return labels.filter(fold_of(F.col("doc_id")) != 2)


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below the threshold, columns unchanged."""
    found = unique_name("found")
    return score_texts(docs, training_labels(labels), found).filter(F.col(found)["score"] < THRESHOLD).drop(found)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, with the labelled documents it rests on."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    return score_texts(docs, training_labels(labels), "found").select(
        "doc_id", F.coalesce(fold_of(F.col("doc_id")) == 2, F.lit(False)).alias("held_out"), F.col("found.score"),
        (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"), F.col("found.evidence"))

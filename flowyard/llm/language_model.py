"""Text quality by perplexity under an n-gram model of trusted text.

The model is interpolated modified Kneser-Ney over runs of up to five bytes.
Its counts, discounts and back-off weights are joins and groupings over tables
sharded by n-gram.  Texts are then scored against one shard of bounded size
after another, and a text's partial sums add up to its perplexity.  A
quantile of the trusted texts of each language is the limit for that language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from flowyard.llm.byte_grams import WIDTH, grams
from flowyard.llm.storage import bound_batches, byte_slices, materialise
from flowyard.sources.tables import read_table

TRUSTED_SHARE = 0.98  # of a language's trusted texts that pass
SHARD_ENTRIES = 4_000_000
_START = b"\0" * (WIDTH - 1)
_FLUSH = 1_000_000


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    data, starts, ends = byte_slices(batch["text"])
    for a, b in zip(starts, ends):
        yield _START + bytes(data[a:b])


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts within a task, handed on whenever about a million have gathered."""
    held, size = [], 0

    def summed() -> pa.RecordBatch:
        codes = np.concatenate([c for c, _ in held])
        values, places = np.unique(codes, return_inverse=True)
        counts = np.bincount(places, np.concatenate([n for _, n in held]), len(values)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], names=["gram", "n"])

    for batch in batches:
        for text in _texts(batch):
            for part in grams(text):
                held.append(np.unique(part, return_counts=True))
                size += len(held[-1][0])
            if size > _FLUSH:
                batch_sum = summed()
                held = [(batch_sum["gram"].to_numpy(), batch_sum["n"].to_numpy())]
                size = len(held[0][0])
                if size > _FLUSH // 2:
                    yield batch_sum
                    held, size = [], 0
    if held:
        yield summed()


def _suffix(gram: Column, order: int) -> Column:
    return gram.bitwiseAND(F.lit((1 << 8 * order) - 1))


def train(trusted: DataFrame) -> DataFrame:
    """The model as rows of order, gram, log_p and log_backoff.

    ``log_p`` is the log probability of the gram's last byte after the others,
    and ``log_backoff`` the log weight that a longer gram passes down when the
    gram is its context; each is null where it doesn't apply.  Orders below the
    highest count in how many contexts a gram occurs.  ``trusted`` has a text column.
    """
    counts = [materialise(trusted.select("text").mapInArrow(_count_grams, "gram bigint, n bigint")
                          .groupBy("gram").agg(F.sum("n").alias("n")), "language_model")]
    for order in range(WIDTH - 1, 0, -1):
        counts.append(counts[-1].groupBy(_suffix(F.col("gram"), order).alias("gram")).agg(F.count("*").alias("n")))
    model, lower = [], None
    for order, table in enumerate(reversed(counts), 1):
        few = table.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()
        share = few[0] / (few[0] + 2 * few[1]) if few[0] else 0.5
        discounts = [min(max(k - (k + 1) * share * few[k] / few[k - 1], 0.1), k - 0.1) if few[k - 1] else 0.5 * k
                     for k in (1, 2, 3)]
        discount = F.element_at(F.array(*map(F.lit, discounts)), F.least("n", F.lit(3)).cast("int"))
        table = table.select("gram", "n", discount.alias("less"), F.shiftright("gram", 8).alias("context"))
        contexts = table.groupBy("context").agg(F.sum("n").alias("total"), F.sum("less").alias("freed"))
        joined = table.join(contexts, "context")
        if lower is None:
            below = F.lit(1 / 256)
        else:
            joined = joined.withColumn("shorter", _suffix(F.col("gram"), order - 1)) \
                .join(lower.select(F.col("gram").alias("shorter"), F.col("p").alias("p_below")), "shorter")
            below = F.col("p_below")
        p = ((F.col("n") - F.col("less")) + F.col("freed") * below) / F.col("total")
        lower = materialise(joined.select("gram", p.alias("p")), "language_model")
        model.append(lower.select(F.lit(order).alias("order"), "gram", F.log("p").alias("log_p"),
                                  F.lit(None).cast("double").alias("log_backoff")))
        model.append(contexts.select(F.lit(order - 1), "context", F.lit(None).cast("double"),
                                     F.log(F.col("freed") / F.col("total"))))
    rows = model[0]
    for part in model[1:]:
        rows = rows.union(part)
    return rows.groupBy("order", "gram").agg(F.max("log_p").alias("log_p"), F.max("log_backoff").alias("log_backoff"))


class ModelShard:
    """The part of a model for some values of the byte before the predicted one."""

    def __init__(self, rows: pa.Table, before: np.ndarray):
        self.before = before
        order, gram = rows["order"].to_numpy(), rows["gram"].to_numpy()
        self.tables = []
        for k in range(WIDTH + 1):
            own = np.flatnonzero(order == k)
            own = own[np.argsort(gram[own])]
            self.tables.append([gram[own], *(np.nan_to_num(rows[c].to_numpy()[own], nan=missing) for c, missing in
                                             (("log_p", np.nan), ("log_backoff", 0.0)))])
        self.unseen = float(self.tables[0][2][0]) - np.log(256) if len(self.tables[0][2]) else -np.log(256)

    def log_likelihood(self, codes: np.ndarray) -> float:
        """Summed over those five-byte runs whose fourth byte is this shard's."""
        codes, times = np.unique(codes[self.before[codes >> 8 & 255]], return_counts=True)
        total = 0.0
        for order in range(WIDTH, 0, -1):
            grams_, log_p, _ = self.tables[order]
            own = codes & ((1 << 8 * order) - 1)
            found = np.minimum(np.searchsorted(grams_, own), max(len(grams_) - 1, 0))
            seen = grams_[found] == own if len(grams_) else np.zeros(len(own), bool)
            total += float(log_p[found[seen]] @ times[seen])
            codes, times, own = codes[~seen], times[~seen], own[~seen]
            if not len(codes):
                return total
            contexts, _, backoff = self.tables[order - 1]
            if order > 1 and len(contexts):
                found = np.minimum(np.searchsorted(contexts, own >> 8), len(contexts) - 1)
                total += float(np.where(contexts[found] == own >> 8, backoff[found], 0.0) @ times)
        return total + self.unseen * float(times.sum())


def _shards(model: DataFrame, entries: int) -> Iterator[ModelShard]:
    """The model in parts of about ``entries`` rows, by the byte before the predicted one.

    As a context that byte is a gram's last one.  Single bytes go to every part.
    """
    by = F.when(F.col("log_p").isNotNull() & (F.col("order") > 1), F.shiftright("gram", 8).bitwiseAND(F.lit(255)))
    last = F.when(F.col("log_backoff").isNotNull() & (F.col("order") > 0), F.col("gram").bitwiseAND(F.lit(255)))
    sizes = dict(model.select(F.explode(F.array_distinct(F.array(by, last))).alias("byte")).dropna()
                 .groupBy("byte").count().collect())
    part, size = [], 0
    for byte in range(256):
        part.append(byte)
        size += sizes.get(byte, 0)
        if byte == 255 or size + sizes.get(byte + 1, 0) > entries:
            own = model.filter((F.col("order") <= 1) | by.isin(part) | last.isin(part))
            before = np.zeros(256, bool)
            before[part] = True
            yield ModelShard(own.toArrow(), before)
            part, size = [], 0


def perplexities(docs: DataFrame, model: DataFrame, *, shard_entries: int = SHARD_ENTRIES) -> DataFrame:
    """doc_id, lang, n_bytes, perplexity per byte of every row (doc_id, lang, text).

    An empty or null text has no perplexity.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "lang", "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    partial = []
    for shard in _shards(model, shard_entries):
        held = docs.sparkSession.sparkContext.broadcast(shard)

        def score(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(len(text) - len(_START), sum(map(held.value.log_likelihood, grams(text)))) for text in _texts(batch)]
                yield pa.RecordBatch.from_arrays(
                    [batch["row"], batch["doc_id"], batch["lang"], pa.array([n for n, _ in rows], pa.int64()),
                     pa.array([float(s) for _, s in rows], pa.float64())], names=["row", "doc_id", "lang", "n_bytes", "log_p"])

        partial.append(materialise(texts.mapInArrow(
            score, f"row bigint, doc_id {id_type}, lang string, n_bytes bigint, log_p double"), "language_model"))
        held.destroy()  # its scores are stored; workers needn't keep the shard
    rows = partial[0]
    for part in partial[1:]:
        rows = rows.union(part)
    return rows.groupBy("row", "doc_id", "lang", "n_bytes").agg(F.sum("log_p").alias("log_p")).select(
        "doc_id", "lang", "n_bytes", F.when(F.col("n_bytes") > 0, F.exp(-F.col("log_p") / F.col("n_bytes"))).alias("perplexity"))


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, *, share: float = TRUSTED_SHARE) -> DataFrame:
    """doc_id, lang, n_bytes, perplexity, most (the language's limit) and kept, for every row of ``docs``.

    ``trusted_ids`` (doc_id) names the trusted documents.  The model learns from
    three quarters of them, whole.  The limit is the perplexity that ``share`` of
    a language's other trusted texts stay within, so a new clean text passes as
    they do.  A language without any takes the limit over all of them.  Texts
    without content aren't kept.
    """
    trusted_ids = trusted_ids.select("doc_id").dropna().distinct()
    # The ids grow with the corpus, so they are never broadcast.
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    trusted_texts = docs.select("doc_id", "text").join(trusted_ids.filter(~held_out).hint("merge"), "doc_id", "left_semi")
    model = materialise(train(trusted_texts), "language_model")
    scored = materialise(perplexities(docs, model), "language_model")
    trusted = scored.join(trusted_ids.filter(held_out), "doc_id", "left_semi")
    quantile = F.percentile_approx("perplexity", share, 10_000)
    limits = trusted.groupBy(F.col("lang").alias("of")).agg(quantile.alias("own_limit"))
    overall = trusted.agg(quantile).first()[0]
    most = F.coalesce("own_limit", F.lit(overall))
    return scored.join(limits, F.col("lang").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "lang", "n_bytes", "perplexity", most.alias("most"),
        F.coalesce(F.col("perplexity") <= most, F.lit(False)).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled as good."""
    good = read_table(spark, data_dir, "labels").filter("quality = 1")
    return judge_quality(read_table(spark, data_dir, "documents").select("doc_id", "lang", "text"), good)

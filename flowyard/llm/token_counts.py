"""Token counts of a corpus for every context limit.

Documents are reduced to a histogram of their encoded lengths.  Sums from the
long end of the histogram then say, for each length taken as the limit of a
context, how many documents reach it and how many tokens are left when longer
ones are cut there.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from flowyard.llm.storage import bound_batches, materialise
from flowyard.sources.tables import read_table

# How the vocabulary's texts are split before bytes are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPAN = 1024  # lengths that are summed up together first


def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def length_histogram(docs: DataFrame, *, ranks_file: str | None = None, text_col: str = "text") -> DataFrame:
    """length, n_docs: how many texts encode to each number of tokens.

    A null or empty text has length 0.  ``ranks_file`` defaults to
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names on Spark's driver.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = spark.sparkContext.broadcast(load_ranks(path))  # a vocabulary of fixed size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        for batch in batches:
            lengths = [len(tokens.encode_ordinary(text or "")) for text in batch.column(0).to_pylist()]
            length, n = np.unique(np.array(lengths, np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(length), pa.array(n.astype(np.int64))], names=["length", "n"])

    return docs.select(text_col).mapInArrow(count, "length bigint, n bigint") \
        .groupBy("length").agg(F.sum("n").alias("n_docs"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """One row per length taken as the context limit: length, n_docs, docs_reaching
    (as long or longer), share_within (of documents no longer; a quantile's rank),
    tokens_within_limit (left when longer documents are cut) and tokens_total.

    Between two lengths a, b that occur, a limit L leaves the tokens of b less
    (b - L) for every document that reaches b.
    """
    spans = histogram.withColumn("span", F.floor(F.col("length") / _SPAN))
    # One row per 1,024 lengths: few enough for one task whatever the number of documents.
    coarse = spans.groupBy("span").agg(F.sum("n_docs").alias("n"), F.sum(F.col("n_docs") * F.col("length")).alias("tokens"))
    longer = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    coarse = coarse.select("span", *[F.coalesce(F.sum(c).over(longer), F.lit(0)).alias(f"{c}_above") for c in ("n", "tokens")],
                           *[F.sum(c).over(everything).alias(f"{c}_total") for c in ("n", "tokens")])
    within = Window.partitionBy("span").orderBy(F.desc("length"))
    reaching = F.col("n_above") + F.sum("n_docs").over(within)
    tokens = F.col("tokens_above") + F.sum(F.col("n_docs") * F.col("length")).over(within)
    return spans.join(coarse, "span").select(
        "length", "n_docs", reaching.alias("docs_reaching"),
        ((F.col("n_total") - reaching + F.col("n_docs")) / F.col("n_total")).alias("share_within"),
        (F.col("tokens_total") - tokens + reaching * F.col("length")).alias("tokens_within_limit"),
        F.col("tokens_total"))


def document_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of all documents for every context limit."""
    histogram = length_histogram(read_table(spark, data_dir, "documents").select("text"))
    return context_totals(materialise(histogram, "token_counts"))

"""Exact deduplication: a tree of merges over sorted runs of text digests.

Each input partition first reduces its own texts to one entry per digest.
Then, level by level, runs merge in groups of sixteen (four binomial rounds at
once).  An entry keeps the best row and the number of rows, so what moves
shrinks as copies meet.  Entries of a run are spread by digest, so no task holds a whole run
or a whole group of copies.  The way back down hands each run the final choice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from flowyard.llm.storage import bound_batches, byte_slices, first_id, located, materialise
from flowyard.sources.tables import read_table

_BLANKS = b" \t\n\v\f\r"
MERGED_AT_ONCE = 16


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, starts, ends = byte_slices(batch["text"])
        bare = [bytes(data[a:b]).translate(None, _BLANKS) for a, b in zip(starts, ends)]
        yield pa.RecordBatch.from_arrays(
            [batch["row"], batch["doc_id"], batch["n_chars"],
             pa.array([hashlib.sha256(x).digest() for x in bare], pa.binary()),
             pa.array([xxhash.xxh3_64_intdigest(x) >> 1 for x in bare], pa.int64()), *batch.columns[4:]],
            names=["row", "doc_id", "n_chars", "digest", "proof", *batch.schema.names[4:]])


def duplicate_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                     keep: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256,
    and the columns of ``docs`` named in ``keep``.

    Texts are equal when they are identical without ASCII white space; a null
    text equals an empty one.  The longest original text stays, then the one
    with the smallest id (null ids last); of rows alike in both, one stays.
    Copies must agree in SHA-256 and in a second digest at every level.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                        F.coalesce(F.length(text_col), F.lit(0)).cast("bigint").alias("n_chars"),
                        F.col(text_col).alias("text"), *keep)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    others = "".join(f", `{c}` {texts.schema[c].dataType.simpleString()}" for c in keep)
    digests = texts.mapInArrow(
        _digest, f"row bigint, doc_id {id_type}, n_chars bigint, digest binary, proof bigint{others}")
    rows = materialise(digests.withColumn("run", F.spark_partition_id()), "exact_dedup")

    best = F.struct((-F.col("n_chars")).alias("shorter"), first_id(F.col("doc_id"), F.col("row")).alias("first"))
    same = ["run", "digest", "proof"]
    level = rows.groupBy(*same).agg(F.min(best).alias("best"), F.count("*").alias("n"))
    levels = [materialise(level, "exact_dedup")]
    last_run = rows.agg(F.max("run")).first()[0] or 0
    while last_run:
        last_run //= MERGED_AT_ONCE
        parents = levels[-1].withColumn("run", F.floor(F.col("run") / MERGED_AT_ONCE).cast("int"))
        levels.append(materialise(parents.groupBy(*same).agg(F.min("best").alias("best"), F.sum("n").alias("n")),
                                  "exact_dedup"))

    chosen = levels.pop()
    while levels:
        run = F.floor(F.col("run") / MERGED_AT_ONCE).cast("int")
        below = levels.pop().select(F.col("run").alias("child"), run.alias("run"), "digest", "proof")
        chosen = below.join(chosen, same).select(F.col("child").alias("run"), "digest", "proof", "best", "n")
    kept = F.col("best.first")
    return rows.join(chosen, same).select(
        "doc_id", kept["doc_id"].alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("row") == kept["row"]).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"), *keep)


def drop_copies(docs: DataFrame, *, stored: bool = False) -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged.

    ``stored`` says that ``docs`` are a Parquet table as it was read, which
    saves a copy of it.
    """
    docs, places = located(docs, "exact_dedup", stored)
    copies = duplicate_groups(docs, keep=places).filter("NOT kept").select(*places)
    return docs.join(materialise(copies, "exact_dedup"), places, "left_anti").drop(*places)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays for its text, and the size of its group."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return duplicate_groups(docs)

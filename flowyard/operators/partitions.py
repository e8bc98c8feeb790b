"""Partition-level operators: profiling, rebalancing, clustering, sampling,
per-partition enrichment and side counters."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Observation, functions as F
from pyspark.sql.types import (
    BinaryType, DateType, IntegerType, LongType, NumericType, StructField, StructType, TimestampNTZType, TimestampType,
)

from flowyard.session import unique_name
from flowyard.sources.tables import store


def tag_partition(df: DataFrame, col: str = "partition") -> DataFrame:
    """Adds the number of the partition each row currently sits in."""
    return df.withColumn(col, F.spark_partition_id())


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per partition (partitions without rows do not appear)."""
    return tag_partition(df).groupBy("partition").agg(F.count(F.lit(1)).alias("rows"))


# Size of the rows that are dealt out together, packed into one block for each partition.
BYTES_PER_DEAL = 16_000_000


def _packed(rows: pa.Table | pa.RecordBatch) -> bytes:
    """Rows as one compressed block of columns."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write(rows)
    return sink.getvalue().to_pybytes()


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.column("block"):
            yield from pa.ipc.open_stream(block.as_buffer())


def rebalance(df: DataFrame, n: int, origin_col: str | None = "origin") -> DataFrame:
    """Spreads rows evenly over exactly ``n`` partitions.

    The origin partition number is kept in ``origin_col`` when given.  Rows travel
    in compressed blocks of columns, which are a fraction of their size one by one;
    with a fixed ``n`` that is what a task reads.
    """
    if origin_col:
        df = tag_partition(df, origin_col)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The partition after the last one that got a row is next, so shares differ by one row at most.
        turn, held = TaskContext.get().partitionId(), []

        def deal() -> Iterator[pa.RecordBatch]:
            nonlocal turn
            rows = pa.Table.from_batches(held).combine_chunks()
            share, more = divmod(len(rows), n)
            start = 0
            for i in range(min(n, len(rows))):
                size = share + (i < more)
                yield pa.RecordBatch.from_pydict({"target": pa.array([(turn + i) % n], pa.int32()),
                                                  "block": pa.array([_packed(rows.slice(start, size))], pa.binary())})
                start += size
            turn += more
            held.clear()

        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) >= BYTES_PER_DEAL:
                yield from deal()
        if held:
            yield from deal()

    blocks = df.mapInArrow(pack, "target int, block binary").repartitionById(n, "target")
    return blocks.select("block").mapInArrow(_unpack, df.schema)


def coalesce_partitions(df: DataFrame, n: int) -> DataFrame:
    """At most ``n`` partitions by merging neighbours, with no shuffle."""
    return df.coalesce(n)


# Stored size of the input whose rows one task reduces.
BYTES_PER_TASK = 4_000_000


def tasks_for_size(df: DataFrame, bytes_per_task: int = BYTES_PER_TASK) -> int:
    """Number of tasks for work that grows with ``df``, from the size of its files, which aren't read."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return max(1, math.ceil(size / bytes_per_task))


# Rows of one key that are sorted together; a key with more is cut into stretches.
ROWS_PER_STRETCH = 300_000


def cluster_and_sort(df: DataFrame, key: str, order: list[str], n: int | None = None,
                     rows_per_stretch: int = ROWS_PER_STRETCH) -> DataFrame:
    """Hash-partitions by ``key`` and sorts each partition, with no global sort.

    Every row of one key lands in the same partition; this is the layout a
    per-key writer or a merge-based consumer needs.

    If ``order`` starts with ``key``, a key's rows are sorted in stretches of about
    ``rows_per_stretch``, each in one task.  Its partition then only lines up their
    compressed blocks, so a very frequent key needn't fit in the memory of a task.
    Keys of a single stretch are sorted where they land, in partitions of their own,
    unless ``n`` limits the partitions: then these may hold too many keys for that.
    """
    def parted(rows: DataFrame) -> DataFrame:
        return rows.repartition(n, key) if n else rows.repartition(key)

    if order[0] != key:
        return parted(df).sortWithinPartitions(*order)
    columns, stretch, seq = df.columns, unique_name("stretch"), unique_name("seq")
    cuts = _stretch_cuts(df, key, order[1:], rows_per_stretch)
    if cuts is None and not n:
        return parted(df).sortWithinPartitions(*order)
    rows = df.withColumn(stretch, F.lit(0)) if cuts is None else _with_stretch(df, key, order[1], stretch, cuts, "left" if n else "inner")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            keys = batch.column(key).dictionary_encode(null_encoding="encode").indices.to_numpy()
            stretches = batch.column(stretch).to_numpy()
            new = (keys[1:] != keys[:-1]) | (stretches[1:] != stretches[:-1])
            starts = [0, *(new.nonzero()[0] + 1).tolist()] if len(batch) else []
            plain = batch.select(columns)
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key).slice(start, 1), batch.column(stretch).slice(start, 1), pa.array([number], pa.int64()),
                     pa.array([_packed(plain.slice(start, end - start))], pa.binary())], [key, stretch, seq, "block"])
                number += 1

    packed = StructType([df.schema[key], StructField(stretch, IntegerType()), StructField(seq, LongType()), StructField("block", BinaryType())])
    blocks = rows.repartition(key, stretch).sortWithinPartitions(key, stretch, *order[1:]).mapInArrow(pack, packed)
    lined_up = parted(blocks).sortWithinPartitions(key, stretch, seq).select("block").mapInArrow(_unpack, df.schema)
    if n:
        return lined_up
    short = df.join(F.broadcast(cuts), df[key].eqNullSafe(F.col("_key")), "left_anti")
    return parted(short).sortWithinPartitions(*order).union(lined_up)


def _stretch_cuts(df: DataFrame, key: str, order: list[str], rows_per_stretch: int) -> DataFrame | None:
    """Where the rows of frequent keys are cut into stretches, by the first column of ``order``.

    Only numbers and times are cut; of other columns a key has one stretch.  Nothing
    is returned if all keys have one.
    """
    if not order or not isinstance(df.schema[order[0]].dataType, (NumericType, DateType, TimestampType, TimestampNTZType)):
        return None
    sizes = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > rows_per_stretch)
    parts = math.ceil((sizes.agg(F.max("_rows")).first()[0] or 0) / rows_per_stretch)
    if parts < 2:
        return None
    large = df.select(F.col(key).alias("_large"), F.col(order[0]).alias("_at")).join(F.broadcast(sizes), F.col("_large").eqNullSafe(F.col("_key")))
    cuts = large.groupBy("_key").agg(F.percentile_approx("_at", [i / parts for i in range(1, parts)], 10 * parts).alias("_cuts"))
    return store(cuts, "stretch_cuts")


def _with_stretch(df: DataFrame, key: str, by: str, stretch: str, cuts: DataFrame, how: str) -> DataFrame:
    """Adds the number of the stretch of its key that a row belongs to."""
    before = F.size(F.filter("_cuts", lambda cut: cut <= F.col(by)))
    return df.join(F.broadcast(cuts), df[key].eqNullSafe(F.col("_key")), how) \
        .select(*[df[c] for c in df.columns], F.when(F.col("_cuts").isNull(), 0).otherwise(before).alias(stretch))


def sample_rows(df: DataFrame, fraction: float, seed: int, with_replacement: bool = False,
                row=("_metadata.file_name", "_metadata.row_index")) -> DataFrame:
    """Seeded sample: Bernoulli without replacement, Poisson copies with it.

    The draw for a row hashes the seed with what identifies the row, by default its
    place in its Parquet file.  The same rows come out however the files are split.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(c) for c in row]), 11) / F.lit(2.0 ** 53)
    if not with_replacement:
        return df.where(draw < fraction)
    # A row has more than k copies if its draw exceeds the chance of at most k.
    copies, chance, at_most, k = F.lit(0), math.exp(-fraction), 0.0, 0
    while k <= fraction or chance > 2.0 ** -54:
        at_most += chance
        copies += (draw >= at_most).cast("int")
        k += 1
        chance *= fraction / k
    copy = unique_name("copy")
    return df.withColumn(copy, F.explode(F.array_repeat(F.lit(0), copies))).drop(copy)


def observe_counters(df: DataFrame, name: str, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attaches named aggregate counters to ``df``.

    The counters are filled by whatever action later consumes the returned
    frame (a write, a count), in the same pass over the data.
    """
    obs = Observation(name)
    return df.observe(obs, *[m.alias(k) for k, m in metrics.items()]), obs


def map_partitions_with_resource(df: DataFrame, open_resource: Callable[[], Any],
                                 apply: Callable[[Any, pd.DataFrame], pd.DataFrame],
                                 schema: str, close_resource: Callable[[Any], None] = lambda r: None
                                 ) -> DataFrame:
    """Runs ``apply`` on Arrow batches of each partition with one resource.

    The resource (a connection, a lookup client) is opened once per
    partition, closed even when the partition fails, and batches stream
    through without the partition being held in memory.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_resource()
        try:
            for batch in batches:
                yield apply(resource, batch)
        finally:
            close_resource(resource)

    return df.mapInPandas(run, schema)


def reuse(df: DataFrame, eager: bool = True) -> DataFrame:
    """Materialises ``df`` in the shared checkpoint folder and cuts its lineage.

    Later actions read the saved partitions instead of recomputing the
    plan, and a lost executor does not force a recomputation from the
    sources.  The folder is ``spark.checkpoint.dir`` (see ``work_root``).
    """
    from flowyard.session import work_root

    work_root(df.sparkSession)
    return df.checkpoint(eager=eager)

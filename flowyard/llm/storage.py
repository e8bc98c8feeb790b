"""Shared-folder tables and Arrow streams used by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from flowyard.session import fresh_path, unique_name


def materialise(df: DataFrame, job: str, folder: str | None = None) -> DataFrame:
    """Writes ``df`` under the shared work folder, or in ``folder``, and reads it back.

    Later steps then start from stored files, whichever executors are lost.
    """
    path = f"{folder}/{unique_name(job)}" if folder else fresh_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Sends at most ``rows`` texts at once to a Python worker, so that a run
    of long texts fits its memory."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(key, str(min(rows, int(spark.conf.get(key)) or rows)))


@contextmanager
def passing_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """A new shared folder for tables that nothing needs after the ``with``
    block; it is removed at its end."""
    folder = fresh_path(spark, job)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def located(docs: DataFrame, job: str, stored: bool) -> tuple[DataFrame, list[str]]:
    """``docs`` with two more columns that say where each row is stored (file
    and index in it), and their names.

    A row's place stays the same however often it is read, so a decision on
    one of several identical rows reaches just that row.  With ``stored``,
    ``docs`` are rows of Parquet files as they were read and are used in
    place; all others are stored first.
    """
    places = [unique_name("file"), unique_name("index")]

    def placed(table: DataFrame) -> DataFrame:
        metadata = table.metadataColumn("_metadata")
        return table.withColumns({places[0]: metadata["file_path"], places[1]: metadata["row_index"]})

    if stored:
        try:
            return placed(docs), places
        except AnalysisException:  # rows that come from no file
            pass
    return placed(materialise(docs, job)), places


def draw_rows(rows: DataFrame, keys: Sequence[str], at_most: int) -> DataFrame:
    """All rows, or a sample of nearly ``at_most`` if there are more.

    A row is drawn by a hash of its ``keys``, which must tell rows apart, so every
    task decides for itself.  The sample is five standard deviations smaller
    than allowed, so that it doesn't exceed ``at_most``.
    """
    count = rows.count()
    if count <= at_most:
        return rows
    share = max(0.0, at_most - 5 * at_most ** 0.5) / count
    return rows.filter(F.shiftrightunsigned(F.xxhash64(*keys), 11) < int(share * 2 ** 53))


def first_id(doc_id: Column, row: Column) -> Column:
    """Sort key that puts the smallest id first, null ids last, then stored order."""
    return F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), row.alias("row"))


def byte_slices(column: pa.ChunkedArray | pa.Array) -> tuple[memoryview, np.ndarray, np.ndarray]:
    """One buffer with every value of a string or binary column, and where each
    value starts and ends in it.  A null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, values = column.buffers()
    if not len(column) or values is None:
        return memoryview(b""), np.zeros(len(column), np.int64), np.zeros(len(column), np.int64)
    bounds = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    starts, ends = bounds[:-1], bounds[1:]
    if column.null_count:
        ends = np.where(column.is_valid().to_numpy(zero_copy_only=False), ends, starts)
    return memoryview(values), starts, ends


def small_batches(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most ``size`` bytes of ``column``, or one longer value."""
    for batch in batches:
        _, starts, ends = byte_slices(batch[column])
        total = np.cumsum(ends - starts)
        first = 0
        while first < batch.num_rows:
            before = total[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(total, before + size, "right")))
            yield batch.slice(first, last - first)
            first = last


def groups_of(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from batches sorted by the integer column ``key``,
    each with the bounds of its groups.  Only an unfinished group is held back."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table])
        ids = table[key].to_numpy()
        cuts = np.flatnonzero(ids[1:] != ids[:-1]) + 1
        last = int(cuts[-1]) if len(cuts) else 0
        held = table.slice(last)
        if last:
            yield table.slice(0, last), np.concatenate(([0], cuts))
    if held is not None and held.num_rows:
        yield held, np.array([0, held.num_rows])

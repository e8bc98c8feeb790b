"""Relational databases over JDBC: partitioned reads, bounded-connection
writes, and stream sinks that tolerate a retried micro-batch.

URLs, users and passwords come from the caller (configuration or a secret
store); nothing here holds credentials.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession, functions as F


def read_table_partitioned(spark: SparkSession, url: str, table: str, props: Mapping[str, str], *,
                           column: str, lower: int, upper: int, partitions: int) -> DataFrame:
    """Reads ``table`` in ``partitions`` parallel range queries on ``column``.

    Rows outside ``[lower, upper]`` are still read (by the first and last
    ranges); the bounds only decide how the ranges are cut.
    """
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=dict(props))


def join_by_sql(spark: SparkSession, left: DataFrame, right: DataFrame, left_view: str,
                right_view: str, sql: str) -> DataFrame:
    """Registers two frames as views and runs ``sql`` over them."""
    left.createOrReplaceTempView(left_view)
    right.createOrReplaceTempView(right_view)
    return spark.sql(sql)


def write_table(df: DataFrame, url: str, table: str, props: Mapping[str, str], *,
                max_connections: int, column_types: str | None = None, mode: str = "append") -> None:
    """Writes ``df`` with at most ``max_connections`` parallel connections.

    ``column_types`` (e.g. ``"name VARCHAR(200)"``) sets the column types of
    a table the writer creates; text columns must allow nulls.
    """
    w = df.write.option("numPartitions", max_connections)
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.mode(mode).jdbc(url, table, properties=dict(props))


def idempotent_batch_writer(url: str, table: str, props: Mapping[str, str],
                            connect: Callable[[], Any], max_connections: int = 4):
    """``foreachBatch`` function appending each micro-batch once.

    Rows carry their ``batch_id``.  Before writing, rows already stored for
    that batch id (from an earlier, interrupted attempt) are deleted over a
    DB-API connection from ``connect``, so a batch that runs twice leaves
    exactly one copy.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        conn = connect()
        try:
            cur = conn.cursor()
            cur.execute(f"DELETE FROM {table} WHERE batch_id = ?", (batch_id,))
            conn.commit()
        finally:
            conn.close()
        write_table(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), url, table, props,
                    max_connections=max_connections)
    return write


class RowUpsertWriter:
    """``writeStream.foreach`` writer: one connection per partition and
    epoch, one upsert per row keyed on ``key``, committed on close.

    A retried partition re-applies the same upserts, so rows are stored
    once.  ``upsert_sql`` must be an idempotent statement with one
    placeholder per column in ``columns`` order.
    """

    def __init__(self, connect: Callable[[], Any], upsert_sql: str, columns: Sequence[str]):
        self.connect, self.sql, self.columns = connect, upsert_sql, list(columns)
        self.conn = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.conn = self.connect()
        return True

    def process(self, row: Row) -> None:
        self.conn.cursor().execute(self.sql, tuple(row[c] for c in self.columns))

    def close(self, error) -> None:
        if self.conn is None:
            return
        try:
            if error is None:
                self.conn.commit()
            else:
                self.conn.rollback()
        finally:
            self.conn.close()

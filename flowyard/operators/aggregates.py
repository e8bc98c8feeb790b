"""Keyed and whole-table aggregates.

All of these are single ``groupBy().agg()`` calls, so Spark computes partial
aggregates before the shuffle and a hot key costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def key_stats(df: DataFrame, key: str | Sequence[str], value: str) -> DataFrame:
    """Sum, max, min, count, truncated integer mean and exact mean per key.

    Sums are 64-bit.  The integer mean truncates toward zero; the exact mean
    is a double.  Nulls in ``value`` are ignored.
    """
    keys = [key] if isinstance(key, str) else list(key)
    v = F.col(value)
    total = F.sum(v.cast("bigint"))
    n = F.count(v)
    return (df.groupBy(*keys)
              .agg(total.alias("total"), F.max(v).alias("max_value"), F.min(v).alias("min_value"),
                   n.alias("n"))
              .withColumn("int_mean", F.expr("total div n"))
              .withColumn("mean", F.col("total") / F.col("n")))


def sum_count_mean(df: DataFrame, key: str, value: str) -> DataFrame:
    """Mean per key from its sum and count, both taken in one pass.

    Rows without a key or a value don't count.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    return (rows.groupBy(key).agg(F.sum(F.col(value).cast("bigint")).alias("total"), F.count(F.lit(1)).alias("n"))
                .withColumn("int_mean", F.expr("total div n"))
                .withColumn("mean", F.col("total") / F.col("n")))


def group_sorted_list(df: DataFrame, key: str | Sequence[str], value: str,
                      list_col: str = "values") -> DataFrame:
    """Every value of a key, repeats kept, in ascending order (nulls first).

    The result holds a whole group in one row, so it is meant for groups of
    bounded size; rank or aggregate first when a group can be large.
    Values are collected as structs so that nulls are kept.
    """
    keys = [key] if isinstance(key, str) else list(key)
    gathered = F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"))))
    return df.groupBy(*keys).agg(F.transform(gathered, lambda s: s["v"]).alias(list_col))


def ungroup(df: DataFrame, key: str, list_col: str, value: str) -> DataFrame:
    """Inverse of grouping: one row per list element."""
    return df.select(key, F.explode(list_col).alias(value))


def count_rows(df: DataFrame, *aggs: Column) -> DataFrame:
    """Whole-table reduction: row count plus any extra aggregates, one row."""
    return df.agg(F.count(F.lit(1)).alias("rows"), *aggs)

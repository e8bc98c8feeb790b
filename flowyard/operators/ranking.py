"""Ordering, global top-k and per-group top-n.

Ties are always broken by the listed order columns, so results are unique.
Per-group top-n uses ``row_number`` with a rank filter, which Spark plans as
a ``WindowGroupLimit`` on both sides of the shuffle: each task keeps only its
local top n per group, so a hot group does not ship all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: every task keeps
    its own k best rows and only those reach the final merge.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group under ``order``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def lowest_n_rows(df: DataFrame, key: str, value: str, n: int = 2,
                  pos_col: str = "pos", ascending: bool = True) -> DataFrame:
    """The ``n`` lowest (or highest) values per key as rows with a position.

    Repeated values count separately.
    """
    order = F.col(value).asc() if ascending else F.col(value).desc()
    return top_n_per_group(df.select(key, value), [key], [order], n, pos_col).select(key, pos_col, value)


def lowest_n_list(df: DataFrame, key: str, value: str, n: int = 2,
                  list_col: str = "values", ascending: bool = True) -> DataFrame:
    """The ``n`` lowest (or highest) values per key as one sorted list.

    Only the n kept rows of a key are gathered, never the whole group.
    """
    rows = lowest_n_rows(df, key, value, n, "_pos", ascending)
    ordered = F.sort_array(F.collect_list(F.struct("_pos", value)))
    return rows.groupBy(key).agg(F.transform(ordered, lambda s: s[value]).alias(list_col))


def sort_desc(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Global sort with every key descending (a range-partitioned sort)."""
    return df.orderBy(*[F.col(c).desc() for c in cols])

"""Joins, co-grouping and set operations.

Spark picks the join strategy: a side whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` is broadcast, anything else is a
shuffled sort-merge join, and adaptive execution splits skewed join
partitions at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

JOIN_KINDS = ("inner", "left", "right", "full")


def equi_join(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner",
              null_safe: bool = False) -> DataFrame:
    """Many-to-many equi-join; ``on`` columns are merged into one.

    With ``null_safe`` a null key matches a null key (the keyed-bag join
    rule); the merged key is the non-null side's key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in JOIN_KINDS:
        raise ValueError(f"join kind must be one of {JOIN_KINDS}")
    if not null_safe:
        return left.join(right, keys, how)
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in keys]
    joined = left.join(r, cond, how)
    merged = [F.coalesce(left[c], r[f"_r_{c}"]).alias(c) for c in keys]
    rest_l = [left[c] for c in left.columns if c not in keys]
    rest_r = [r[c] for c in r.columns if not c.startswith("_r_")]
    return joined.select(*merged, *rest_l, *rest_r)


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
            left_list: str, right_list: str) -> DataFrame:
    """Per key, both sides' values as ascending lists (nulls first).

    A key missing on one side gets an empty list, never null.  Each side is
    reduced to one row per key before the (full outer) join, so the join
    moves one row per key and side.
    """
    def gather(df, value, name):
        items = F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"))))
        return df.groupBy(key).agg(F.transform(items, lambda s: s["v"]).alias(name))

    a = gather(left, left_value, left_list)
    b = gather(right, right_value, right_list)
    empty_l = F.array().cast(a.schema[left_list].dataType)
    empty_r = F.array().cast(b.schema[right_list].dataType)
    return (a.join(b, key, "full")
             .select(key, F.coalesce(left_list, empty_l).alias(left_list),
                     F.coalesce(right_list, empty_r).alias(right_list)))


def bag_subtract(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left rows equal (null-safe, all columns) to no right row.

    Left repeats are kept, so this is neither ``EXCEPT`` nor ``EXCEPT ALL``:
    ``[1, 1, 2, 2, null]`` minus ``[2, null]`` is ``[1, 1]``.  The right side
    is deduplicated first, so the anti-join probes one row per value.
    """
    cols = left.columns
    r = right.toDF(*[f"_r_{c}" for c in right.columns]).distinct()
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in cols]
    return left.join(r, cond, "left_anti")


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both inputs (null equals null)."""
    return a.intersect(b)


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenation by column name; repeats kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def all_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every row of ``left`` with every row of ``right``; Spark picks the side to send."""
    return left.crossJoin(right)

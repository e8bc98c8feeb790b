"""Neighbouring rows in a key's order, without sorting a whole key in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def with_neighbours(rows: DataFrame, keys: Sequence[str], order: Sequence[str], part: Column,
                    values: Sequence[str]) -> DataFrame:
    """``rows`` with ``before`` and ``after``, the ``values`` of the row before and
    after each in its key's order, and ``place``, its number in that order.

    ``part`` must cut the order into ranges, such as an hour of a time.  Rows are
    sorted within one range; across ranges only their ends are.  Keys and
    ``part`` must not be null, and ``order`` must tell all rows of a key apart.
    A struct is null where there is no such row.
    """
    rows = rows.withColumn("_part", part)
    value, inside = F.struct(*values), Window.partitionBy(*keys, "_part").orderBy(*order)
    placed = rows.withColumns({"before": F.lag(value).over(inside), "after": F.lead(value).over(inside),
                               "place": F.row_number().over(inside).cast("bigint")})

    ends = rows.groupBy(*keys, "_part").agg(F.min_by(value, F.struct(*order)).alias("first"),
                                            F.max_by(value, F.struct(*order)).alias("last"), F.count(F.lit(1)).alias("n"))
    parts = Window.partitionBy(*keys).orderBy("_part")
    earlier = F.sum("n").over(parts.rowsBetween(Window.unboundedPreceding, -1))
    ends = ends.select(*keys, "_part", F.lag("last").over(parts).alias("_before"), F.lead("first").over(parts).alias("_after"),
                       F.coalesce(earlier, F.lit(0)).alias("_earlier"))
    joined = placed.join(ends, [*keys, "_part"])
    return joined.select(*[c for c in rows.columns if c != "_part"], F.coalesce("before", "_before").alias("before"),
                         F.coalesce("after", "_after").alias("after"), (F.col("place") + F.col("_earlier")).alias("place"))


def with_next_known(rows: DataFrame, keys: Sequence[str], order: Sequence[str], part: Column,
                    values: Sequence[str]) -> DataFrame:
    """``rows`` with ``next_<value>`` for each of ``values``: the first one after the
    row, in its key's order, that isn't null.

    ``part``, ``keys`` and ``order`` are as in ``with_neighbours``; here too only the
    ends of ranges are sorted across a whole key.
    """
    rows = rows.withColumn("_part", part)
    # Sorted backwards, what follows a row has been read already when its turn comes.
    inside = Window.partitionBy(*keys, "_part").orderBy(*[F.desc(c) for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    near = rows.withColumns({f"next_{v}": F.last(v, ignorenulls=True).over(inside) for v in values})

    place = F.struct(*order)
    firsts = rows.groupBy(*keys, "_part").agg(*[F.min_by(v, F.when(F.col(v).isNotNull(), place)).alias(v) for v in values])
    parts = Window.partitionBy(*keys).orderBy(F.desc("_part")).rowsBetween(Window.unboundedPreceding, -1)
    later = firsts.select(*keys, "_part", *[F.last(v, ignorenulls=True).over(parts).alias(f"_{v}") for v in values])
    return near.join(later, [*keys, "_part"]).select(
        *[c for c in rows.columns if c != "_part"], *[F.coalesce(f"next_{v}", f"_{v}").alias(f"next_{v}") for v in values])

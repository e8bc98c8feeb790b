"""Gap-based sessions that stay balanced when one key is very hot.

A session of a key is a maximal run of events in which each event is at
most ``gap`` after the previous one.  The events of most keys are ordered as
they are.  A frequent key (a proxy address can own a tenth of all rows) would
fill a task, so its events are first reduced to fixed time buckets of ``gap`` width.
All events of one bucket lie less than ``gap`` apart, so a bucket never splits a
session; the number of buckets is bounded by the time span divided by the gap,
not by the data volume.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

# Events whose sessions one task builds.
EVENTS_PER_TASK = 300_000
# Groups of keys whose events are counted to find frequent keys.
KEY_GROUPS = 1 << 16


def tasks_for(events: DataFrame, events_per_task: int = EVENTS_PER_TASK) -> int:
    """Number of tasks for work that grows with ``events``, which are counted."""
    return max(1, math.ceil(events.count() / events_per_task))


def gap_sessions(df: DataFrame, key: str, ts_ms: str, gap_ms: int,
                 distinct_of: str | None = None, events_per_task: int = EVENTS_PER_TASK) -> DataFrame:
    """One row per (key, session): start_ms, last_ms, events[, distinct_values].

    ``ts_ms`` is an epoch-millisecond column; rows with a null time are left
    out.  Events exactly ``gap_ms`` apart share a session.  With
    ``distinct_of`` each session also counts the distinct non-null values
    of that column.

    The events are counted first.  Keys are dealt out to one task for every
    ``events_per_task`` of them, so more events make more tasks, not larger ones.
    Only events of frequent keys are reduced before that.
    """
    rows = df.where(F.col(ts_ms).isNotNull())
    tasks = tasks_for(rows, events_per_task)
    time = F.col(ts_ms)
    # Values travel as small sets, so that a bucket is one row.
    value = [] if distinct_of is None else [F.when(F.col(distinct_of).isNotNull(), F.array(distinct_of)).alias("_values")]
    values = [] if distinct_of is None else [F.collect_set(distinct_of).alias("_values")]

    frequent = _in_frequent_group(rows, key, events_per_task // 10) if tasks > 1 else F.lit(False)
    spans = rows.where(~frequent).select(key, time.alias("_lo"), F.lit(0).cast("bigint").alias("_length"), F.lit(1).cast("bigint").alias("_n"), *value)
    if tasks > 1:
        # Dealt out before they are reduced: a task would keep much of its part of the input in memory.
        buckets = rows.where(frequent).withColumn("_bucket", F.floor(time / F.lit(gap_ms))).repartition(tasks, key, "_bucket") \
            .groupBy(key, "_bucket").agg(F.min(time).alias("_lo"), (F.max(time) - F.min(time)).alias("_length"), F.count(F.lit(1)).alias("_n"), *values)
        spans = spans.unionByName(buckets.drop("_bucket"))

    in_order = Window.partitionBy(key).orderBy("_lo")
    end = F.col("_lo") + F.col("_length")
    opens = F.col("_lo") > F.lag(end).over(in_order) + F.lit(gap_ms)
    start = F.max(F.when(F.coalesce("_opens", F.lit(True)), F.col("_lo"))).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sessions = spans.repartition(tasks, key).withColumn("_opens", opens).withColumn("start_ms", start)
    totals = [F.max(end).alias("last_ms"), F.sum("_n").alias("events")]
    if distinct_of is None:
        return sessions.groupBy(key, "start_ms").agg(*totals)
    # One row per value of a span; its events ride on the first one.
    by_value = sessions.select(key, "start_ms", "_lo", "_length", "_n", F.posexplode_outer("_values").alias("_at", "_value")) \
        .withColumn("_n", F.when(F.coalesce("_at", F.lit(0)) == 0, F.col("_n")))
    return by_value.groupBy(key, "start_ms").agg(*totals, F.countDistinct("_value").alias("distinct_values"))


def _in_frequent_group(rows: DataFrame, key: str, most: int) -> Column:
    """Whether a row's key belongs to a group of keys with more than ``most`` rows.

    Counts of groups take little memory, however many keys there are.
    """
    group = F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS))
    sizes = rows.groupBy(group.alias("_group")).agg(F.count(F.lit(1)).alias("_rows"))
    return group.isin([r["_group"] for r in sizes.where(F.col("_rows") > most).collect()])

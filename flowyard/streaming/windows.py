"""Event-time windows and sessions, for streams and tables alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def windowed_counts(events: DataFrame, ts_col: str, key_col: str, size: str,
                    slide: str | None = None, start: str | None = None,
                    watermark: str | None = None) -> DataFrame:
    """Rows per (window, key) in ``[start, end)`` windows aligned to the epoch.

    ``slide`` makes the windows overlap; ``start`` shifts their alignment
    (a 5 s window every 2 s starting at odd seconds uses start ``1 second``).
    With ``watermark``, a stream drops rows for windows already closed in
    append and update modes; complete mode keeps every row.
    """
    if watermark:
        events = events.withWatermark(ts_col, watermark)
    if start:
        w = F.window(ts_col, size, slide or size, start)
    elif slide:
        w = F.window(ts_col, size, slide)
    else:
        w = F.window(ts_col, size)
    return (events.groupBy(w.alias("window"), key_col)
                  .agg(F.count(F.lit(1)).alias("count"))
                  .select(F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), key_col, "count"))


def slide_counts(slots: DataFrame, key_col: str, size: int, slide: int, start: int = 0) -> DataFrame:
    """Rows per (window, key) from counts ``n`` per key and ``second`` (since the epoch).

    Every count is added once, to the first window that holds its second, and
    taken away once, from the first that no longer does.  A window's count is that
    of the window before with both applied.  Times are in seconds; windows
    without rows don't appear.
    """
    def on_grid(second: Column) -> Column:  # the last window start up to a second
        return F.floor((second - start) / slide) * slide + start

    enters, leaves = on_grid(F.col("second") - size) + slide, on_grid(F.col("second")) + slide
    changes = slots.select(key_col, F.explode(F.array(
        F.struct(enters.alias("at"), F.col("n").alias("by")), F.struct(leaves.alias("at"), (-F.col("n")).alias("by")))).alias("c"))
    changes = changes.groupBy(key_col, F.col("c.at").alias("at")).agg(F.sum("c.by").alias("by"))
    key = Window.partitionBy(key_col).orderBy("at")
    counts = changes.select(key_col, "at", F.sum("by").over(key.rowsBetween(Window.unboundedPreceding, 0)).alias("count"),
                            F.lead("at").over(key).alias("until")).where("count > 0")
    windows = counts.select(key_col, "count", F.explode(F.sequence("at", F.col("until") - slide, F.lit(slide).cast("bigint"))).alias("at"))
    return windows.select(F.timestamp_seconds("at").alias("window_start"), F.timestamp_seconds(F.col("at") + size).alias("window_end"),
                          key_col, "count")


def session_counts(events: DataFrame, ts_col: str, key_col: str, gap: str,
                   watermark: str | None = None) -> DataFrame:
    """Per-key sessions: a new session starts after more than ``gap`` idle.

    A session ends at its last event plus the gap; events exactly one gap
    apart share a session.  Without a watermark the session state of a
    stream is kept for all time (complete mode).
    """
    if watermark:
        events = events.withWatermark(ts_col, watermark)
    return (events.groupBy(F.session_window(ts_col, gap).alias("session"), key_col)
                  .agg(F.count(F.lit(1)).alias("count"))
                  .select(key_col, F.col("session.start").alias("session_start"),
                          F.col("session.end").alias("session_end"), "count"))

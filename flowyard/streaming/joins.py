"""Stream joins: stream-static enrichment and event-time interval joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def interval_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                       left_ts: str, right_ts: str, within: str,
                       left_watermark: str | None = None, right_watermark: str | None = None
                       ) -> DataFrame:
    """Left rows joined to right rows of the same key with
    ``left_ts <= right_ts <= left_ts + within`` (both ends included).

    Unmatched left rows appear once with null right columns.  On streams the
    two watermarks bound the join state: a left row is kept until no right
    row can still match it, then emitted unmatched if nothing did.
    """
    if left_watermark:
        left = left.withWatermark(left_ts, left_watermark)
    if right_watermark:
        right = right.withWatermark(right_ts, right_watermark)
    cond = ((left[left_key] == right[right_key])
            & (right[right_ts] >= left[left_ts])
            & (right[right_ts] <= left[left_ts] + F.expr(f"INTERVAL {within}")))
    return left.join(right, cond, "leftOuter")


def enrich_from_static(stream: DataFrame, static: DataFrame, cond, how: str = "left") -> DataFrame:
    """Joins a stream to a static table (stream on the left).

    Inner, left outer, left semi and left anti joins are allowed in this
    direction; Spark broadcasts the static side when its estimated size is
    under the broadcast threshold and shuffles it otherwise.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError("a stream-static join keeps the stream on the left")
    return stream.join(static, cond, how)

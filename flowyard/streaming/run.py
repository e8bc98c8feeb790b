"""Starting, draining and reading back streaming queries.

Every query gets its own checkpoint folder, so a restart resumes from its
committed offsets.  Sinks that must survive a retried micro-batch write each
batch to a folder named by its batch id with overwrite, which makes a second
run of the same batch replace, not duplicate, its rows.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from flowyard.session import unique_name

BATCH_COL = "batch_id"


def start(stream: DataFrame, name: str, checkpoint: str, *, output_mode: str = "append",
          fmt: str | None = None, path: str | None = None, table: str | None = None,
          foreach_batch: Callable[[DataFrame, int], None] | None = None,
          trigger: dict | None = None, options: dict | None = None) -> StreamingQuery:
    """Starts a checkpointed query under ``name`` and a suffix of its own, so
    that two runs of a job can share a session.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default
    ``availableNow``: process everything available, then stop).
    """
    w = (stream.writeStream.queryName(unique_name(name)).outputMode(output_mode)
               .option("checkpointLocation", checkpoint)
               .trigger(**(trigger or {"availableNow": True})))
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if foreach_batch is not None:
        return w.foreachBatch(foreach_batch).start()
    if table is not None:
        return w.toTable(table)
    if fmt is not None:
        w = w.format(fmt)
    return w.start(path) if path is not None else w.start()


def drain(query: StreamingQuery, timed: bool = False) -> StreamingQuery:
    """Waits until a query has processed all available input.

    An ``availableNow`` query stops by itself; a query on a timed trigger
    (``timed``) is stopped once everything available has been processed.
    Re-raises the query's error.
    """
    if timed:
        query.processAllAvailable()
        stop_gracefully(query)
    else:
        query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def stop_gracefully(query: StreamingQuery, poll_s: float = 0.05) -> None:
    """Stops a query once the micro-batch running at the call has finished.

    Waits until no trigger is active or the batch id has moved past the one
    running at the call, then stops.  A batch cut short
    by the stop is re-run from the checkpoint on the next start.
    """
    running = (query.lastProgress or {}).get("batchId", -1)
    while query.isActive:
        if not query.status.get("isTriggerActive"):
            break
        if (query.lastProgress or {}).get("batchId", -1) > running:
            break
        time.sleep(poll_s)
    query.stop()


def batch_writer(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=N``.

    A batch that runs again (after a failure or restart) overwrites its own
    folder, so every batch is stored exactly once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/{BATCH_COL}={batch_id}")
    return write


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All batches written by ``batch_writer``, with their ``batch_id``."""
    return read_folder(spark, path, StructType(list(schema.fields) + [StructField(BATCH_COL, LongType())]))


def read_folder(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A table that batches write to; empty as long as none has."""
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def latest_per_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Newest row per key from an update-mode changelog (by batch id).

    Keys may be null; a null key is its own group.  This is a grouped
    ``max_by`` — one shuffle on the key, combined map-side.
    """
    cols = [c for c in changes.columns if c != BATCH_COL]
    values = [c for c in cols if c not in keys]
    if not values:
        return changes.select(*keys).distinct()
    newest = F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v")
    return changes.groupBy(*keys).agg(newest).select(*keys, *[F.col("_v")[c].alias(c) for c in values]) \
        .select(*cols)


def last_batch(changes: DataFrame) -> DataFrame:
    """Rows of the newest batch of a complete-mode changelog."""
    newest = changes.agg(F.max(BATCH_COL).alias("_b"))
    cols = [c for c in changes.columns if c != BATCH_COL]
    # ``newest`` is a single row, so the broadcast size is fixed.
    return changes.join(F.broadcast(newest), changes[BATCH_COL] == newest["_b"]).select(*cols)


def run_to_result(stream: DataFrame, name: str, base: str, *, output_mode: str = "append",
                  keys: Sequence[str] | None = None, trigger: dict | None = None) -> DataFrame:
    """Runs a stream until its input is drained and returns the final table.

    * append: every emitted row, once;
    * update: the newest row per ``keys``;
    * complete: the rows of the last trigger.
    """
    spark = stream.sparkSession
    out = f"{base}/out"
    q = start(stream, name, f"{base}/checkpoint", output_mode=output_mode,
              foreach_batch=batch_writer(out), trigger=trigger)
    drain(q, timed=bool(trigger) and "availableNow" not in trigger and "once" not in trigger)
    changes = read_batches(spark, out, stream.schema)
    if output_mode == "update":
        return latest_per_key(changes, keys or [])
    if output_mode == "complete":
        return last_batch(changes)
    return changes.drop(BATCH_COL)


def land_in_order(feed: DataFrame, order_col: str, folder: str, arrivals: int) -> Iterator[int]:
    """Appends a stored feed to ``folder`` in ``arrivals`` successive ranges of ``order_col``.

    Yields after each range, so the caller can drain a stream over ``folder``
    before the next one lands.  The stream then meets rows in their order of
    arrival, in several micro-batches, as it would have live.  Rows without an
    order value come with the first range.
    """
    low, high = feed.agg(F.min(order_col), F.max(order_col)).first()
    place = F.coalesce(F.col(order_col), F.lit(low))
    cuts = [low + (high - low + 1) * k // arrivals for k in range(arrivals + 1)] if low is not None else [0, 0]
    for k, (begin, end) in enumerate(zip(cuts, cuts[1:])):
        feed.where((place >= begin) & (place < end)).write.mode("append").parquet(folder)
        yield k


PROGRESS_SCHEMA = ("query string, run_id string, event string, batch_id bigint, trigger_time string, "
                   "input_rows bigint, watermark string")


class ProgressLog(StreamingQueryListener):
    """Keeps every report of the queries that start while it is open.

    A query itself remembers its newest 100 reports only.  Use as a context
    manager; ``table`` has one row per start, micro-batch and stop.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.rows: list[tuple] = []
        self.changed = threading.Condition()

    def __enter__(self) -> ProgressLog:
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, *error) -> None:
        self.spark.streams.removeListener(self)

    def _add(self, run_id, event: str, at: str, batch_id=None, input_rows=None, watermark=None) -> None:
        with self.changed:
            self.rows.append((str(run_id), event, batch_id, at, input_rows, watermark))
            self.changed.notify_all()

    def onQueryStarted(self, event) -> None:
        self._add(event.runId, "start", event.timestamp)

    def onQueryProgress(self, event) -> None:
        p = event.progress
        self._add(p.runId, "progress", p.timestamp, int(p.batchId), int(p.numInputRows),
                  (p.eventTime or {}).get("watermark"))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        now = datetime.now(timezone.utc).isoformat(timespec="milliseconds").replace("+00:00", "Z")
        self._add(event.runId, "stop", now)

    def table(self, queries: dict[str, StreamingQuery]) -> DataFrame:
        """All reports of ``queries``, which must have ended, under the given names."""
        names = {str(q.runId): name for name, q in queries.items()}
        with self.changed:
            # Reports come from a thread of their own; a query's last one is its stop.
            self.changed.wait_for(lambda: names.keys() <= {r[0] for r in self.rows if r[1] == "stop"})
            rows = [(names[r[0]], *r) for r in self.rows if r[0] in names]
        return self.spark.createDataFrame(rows, PROGRESS_SCHEMA)

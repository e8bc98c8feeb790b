"""Per-key running state across micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from flowyard.operators.ordering import with_neighbours
from flowyard.sources.tables import store
from flowyard.streaming import run


def position_writer(base: str, key: str, time: str, order: Sequence[str],
                    running_col: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that numbers each key's records by ``time``, then ``order``.

    The state is one number per key: its records so far.  New records go on from
    there.  If some belong before records of earlier batches, only those later
    ones are read again, and both get new positions.
    """
    places = [time, *order]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = store(batch, "running_position")
        batch.write.mode("overwrite").parquet(f"{base}/records/{run.BATCH_COL}={batch_id}")
        numbers = batch.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct(*places)).alias("_first"))
        totals, moved = numbers.select(key, F.col("_n").alias("_total")), batch
        if batch_id:
            before = spark.read.schema(totals.schema).parquet(f"{base}/totals/{batch_id - 1}")
            earliest = batch.agg(F.min(F.struct(F.col(time).alias("t")))["t"]).first()[0]
            stored = run.read_batches(spark, f"{base}/records", batch.schema).where(F.col(run.BATCH_COL) < batch_id)
            stored = stored if earliest is None else stored.where(F.col(time) >= earliest)
            later = stored.join(numbers, key).where(F.struct(*places) > F.col("_first")).select(*batch.columns)
            moved = batch.unionByName(later)
            totals = totals.unionByName(before).groupBy(key).agg(F.sum("_total").alias("_total"))
        totals = store(totals, "running_position")
        totals.write.mode("overwrite").parquet(f"{base}/totals/{batch_id}")

        minute = F.coalesce(F.floor(F.unix_micros(time) / 60_000_000), F.lit(-(1 << 60)))
        placed = with_neighbours(moved, [key], places, minute, order)
        # What is numbered here are the key's last records.
        ahead = totals.join(moved.groupBy(key).agg(F.count(F.lit(1)).alias("_moved")), key) \
            .select(key, (F.col("_total") - F.col("_moved")).alias("_ahead"))
        placed.join(ahead, key).select(*batch.columns, (F.col("_ahead") + F.col("place")).alias(running_col)) \
            .write.mode("overwrite").parquet(f"{base}/positions/{run.BATCH_COL}={batch_id}")
    return write


def running_position(records: DataFrame, key: str, time: str, order: Sequence[str], base: str,
                     running_col: str = "running") -> DataFrame:
    """For every record, its 1-based position in its key's order by ``time``, then ``order``.

    ``order`` must tell all records apart.  A position holds for all records so
    far and moves on when an earlier one arrives late.  Records with a null key
    are left out; a null time comes first.
    """
    keyed = records.where(F.col(key).isNotNull())
    run.drain(run.start(keyed, "running_position", f"{base}/checkpoint",
                        foreach_batch=position_writer(base, key, time, order, running_col)))
    schema = StructType.fromDDL(f"{running_col} bigint").fields
    positions = run.read_batches(records.sparkSession, f"{base}/positions", StructType(keyed.schema.fields + schema))
    return run.latest_per_key(positions, order).select(*records.columns, running_col)

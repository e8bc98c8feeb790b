"""Enrolment and grade streams: first-arrival dedup, the event-time
interval join, watermark progress, and a table round trip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructType

from flowyard.session import fresh_path, settings, unique_name
from flowyard.sources.tables import SCHEMAS, store, stream_table
from flowyard.streaming import run
from flowyard.streaming.joins import interval_left_join

ENROL_COLUMNS = ["arrival_seq", "enrol_ts", "person_id", "person_name", "age"]
DEDUP_KEYS = ["person_id", "person_name"]


def first_arrival(stream: DataFrame, keys: Sequence[str], order_col: str,
                  ts_col: str | None = None, watermark: str | None = None) -> DataFrame:
    """The row with the smallest ``order_col`` per key.

    Without a watermark this is a streaming aggregate keeping one row per
    key for all time, exact whatever order rows arrive in (run it in update
    mode).  With ``watermark`` it is the bounded form: duplicates are
    dropped while the watermark still covers the first row's time, after
    which its state is released (append mode).
    """
    if watermark:
        return stream.withWatermark(ts_col, watermark).dropDuplicatesWithinWatermark(list(keys))
    cols = [c for c in stream.columns]
    best = F.min_by(F.struct(*cols), F.col(order_col)).alias("_first")
    return stream.groupBy(*keys).agg(best).select("_first.*")


def enrol_dedup(spark: SparkSession, data_dir: str, watermark: str | None = None) -> DataFrame:
    """First arrival of each (person id, name) in the enrolment stream.

    By default the key set is kept for all time and every row counts.  With
    ``watermark`` (e.g. ``"30 seconds"``) the bounded form releases a key's
    state once the watermark passes its first row.
    """
    stream = stream_table(spark, data_dir, "enrol_feed")
    if watermark:
        firsts = first_arrival(stream, DEDUP_KEYS, "arrival_seq", "enrol_ts", watermark)
        return run.run_to_result(firsts, "enrol_dedup", fresh_path(spark, "enrol_dedup"))
    firsts = first_arrival(stream, DEDUP_KEYS, "arrival_seq")
    return run.run_to_result(firsts, "enrol_dedup", fresh_path(spark, "enrol_dedup"),
                             output_mode="update", keys=DEDUP_KEYS)


def _first_sql(table: str) -> str:
    return f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY person_id, person_name ORDER BY arrival_seq) AS rn FROM {table})
WHERE rn = 1"""


ENROL_DEDUP_SQL = _first_sql("enrol_feed")


def first_arrival_writer(out: str, order_col: str):
    """``foreachBatch`` function that appends rows of ``first_arrival`` to ``out``, each once.

    The stream's state holds every key's first row, and a key comes up again with
    each repeat.  As rows arrive in the order of ``order_col``, the new ones are
    those after the last one stored, which each batch hands on.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = None
        if batch_id:
            last = spark.read.schema("last bigint").parquet(f"{out}_last/{batch_id - 1}").first()[0]
        fresh = store(batch if last is None else batch.where(F.col(order_col) > last), "first_arrivals")
        fresh.write.mode("overwrite").parquet(f"{out}/{run.BATCH_COL}={batch_id}")
        fresh.agg(F.coalesce(F.max(order_col), F.lit(last)).cast("bigint").alias("last")) \
            .write.mode("overwrite").parquet(f"{out}_last/{batch_id}")
    return write


JOIN_COLUMNS = ["enrol_seq", "enrol_ts", "person_id", "person_name", "age",
                "grade_seq", "grade_ts", "grade_person_id", "grade_name", "score"]


def interval_join_pipeline(spark: SparkSession, data_dir: str, base: str,
                           within: str = "10 seconds", enrol_watermark: str = "3 seconds",
                           grade_watermark: str = "5 seconds"):
    """Three named queries: deduplicate enrolments, deduplicate grades, and
    left-join them on person with ``enrol_ts <= grade_ts <= enrol_ts + within``.

    The dedup queries keep the first arrival per (person id, name) (see
    ``first_arrival_writer``) and append it to a folder; the join query reads both folders as streams
    under the two watermarks, which bound its state.  Rows that came behind a
    watermark are then joined in a batch of their own, and enrolments without
    any match follow last, so every row counts however late it is.  Returns (result, the three queries by name).
    """
    # No query here waits for a batch without rows: first arrivals come out at
    # once, and enrolments without a match are added at the end.
    with settings(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}):
        return _run_interval_join(spark, data_dir, base, within, enrol_watermark, grade_watermark)


def _run_interval_join(spark: SparkSession, data_dir: str, base: str, within: str, enrol_watermark: str, grade_watermark: str):
    folders = {"enrol": f"{base}/enrol_first", "grade": f"{base}/grade_first"}
    queries = {}
    for side, watermark in (("enrol", enrol_watermark), ("grade", grade_watermark)):
        feed = stream_table(spark, data_dir, f"{side}_feed").withWatermark(f"{side}_ts", watermark)
        name = f"{side}_first_arrivals"
        queries[name] = run.start(first_arrival(feed, DEDUP_KEYS, "arrival_seq"), name, f"{base}/checkpoint_{side}",
                                  output_mode="update", foreach_batch=first_arrival_writer(folders[side], "arrival_seq"))
    for q in queries.values():
        run.drain(q)

    enrol = spark.readStream.schema(SCHEMAS["enrol_feed"]).parquet(folders["enrol"]) \
        .select(*ENROL_COLUMNS).withColumnRenamed("arrival_seq", "enrol_seq")
    grade = spark.readStream.schema(SCHEMAS["grade_feed"]).parquet(folders["grade"]).select(
        F.col("arrival_seq").alias("grade_seq"), "grade_ts", F.col("person_id").alias("grade_person_id"),
        F.col("person_name").alias("grade_name"), "score")
    joined = interval_left_join(enrol, grade, "person_id", "grade_person_id", "enrol_ts", "grade_ts",
                                within, enrol_watermark, grade_watermark).select(*JOIN_COLUMNS)
    queries["enrol_grade_join"] = run.start(joined, "enrol_grade_join", f"{base}/checkpoint_join", fmt="parquet",
                                            path=f"{base}/joined")
    run.drain(queries["enrol_grade_join"])

    matched = spark.read.schema(joined.schema).parquet(f"{base}/joined").where("grade_seq IS NOT NULL")
    enrol = _with_lateness(spark, folders["enrol"], "enrol_feed", "enrol_ts", enrol_watermark) \
        .select(*ENROL_COLUMNS, "late").withColumnsRenamed({"arrival_seq": "enrol_seq", "late": "enrol_late"})
    grade = _with_lateness(spark, folders["grade"], "grade_feed", "grade_ts", grade_watermark).select(
        F.col("arrival_seq").alias("grade_seq"), "grade_ts", F.col("person_id").alias("grade_person_id"),
        F.col("person_name").alias("grade_name"), "score", F.col("late").alias("grade_late"))

    def pairs(left: DataFrame, right: DataFrame) -> DataFrame:
        return interval_left_join(left, right, "person_id", "grade_person_id", "enrol_ts", "grade_ts", within) \
            .where("grade_seq IS NOT NULL").select(*JOIN_COLUMNS)

    late = pairs(enrol.where("enrol_late"), grade).unionByName(pairs(enrol.where("NOT enrol_late"), grade.where("grade_late")))
    matched = matched.unionByName(late).dropDuplicates(["enrol_seq", "grade_seq"])
    alone = enrol.join(matched.select("enrol_seq"), "enrol_seq", "left_anti")
    alone = alone.select(*[F.col(c) if c in enrol.columns else F.lit(None).cast(joined.schema[c].dataType).alias(c)
                           for c in JOIN_COLUMNS])
    return matched.unionByName(alone), queries


def _with_lateness(spark: SparkSession, folder: str, table: str, ts: str, watermark: str) -> DataFrame:
    """The first arrivals in ``folder``; ``late`` marks those behind the watermark
    that earlier batches set, which a stream over the folder may have dropped."""
    rows = run.read_batches(spark, folder, StructType.fromDDL(SCHEMAS[table]))
    newest = rows.groupBy(run.BATCH_COL).agg(F.max(ts).alias("newest"))
    # One row per micro-batch, so a single task can order them.
    before = Window.orderBy(run.BATCH_COL).rowsBetween(Window.unboundedPreceding, -1)
    limits = newest.select(run.BATCH_COL, (F.max("newest").over(before) - F.expr(f"INTERVAL {watermark}")).alias("limit"))
    return rows.join(limits, run.BATCH_COL).withColumn("late", F.coalesce(F.col(ts) <= F.col("limit"), F.lit(False)))


def enrol_grade_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolments with the grades of the same person up to ten seconds later.

    The watermark of each query and micro-batch is stored beside the result, in
    the folder ``watermarks``.
    """
    base = fresh_path(spark, "enrol_grade_interval_join")
    with run.ProgressLog(spark) as log:
        result, queries = interval_join_pipeline(spark, data_dir, base)
        log.table(queries).write.parquet(f"{base}/watermarks")
    return result


ENROL_GRADE_INTERVAL_JOIN_SQL = f"""
WITH e AS ({_first_sql("enrol_feed")}), g AS ({_first_sql("grade_feed")})
SELECT e.arrival_seq AS enrol_seq, e.enrol_ts, e.person_id, e.person_name, e.age,
       g.arrival_seq AS grade_seq, g.grade_ts, g.person_id AS grade_person_id, g.person_name AS grade_name, g.score
FROM e LEFT JOIN g ON e.person_id = g.person_id AND g.grade_ts >= e.enrol_ts
                  AND g.grade_ts <= e.enrol_ts + INTERVAL 10 SECOND
"""


def stream_watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, stop and per-batch watermark of each query of the interval join.

    One row per event: ``progress`` rows carry the batch id, its input rows and
    the event-time watermark the batch ran under; ``start`` and ``stop`` carry
    the query's own times.
    """
    with run.ProgressLog(spark) as log:
        _result, queries = interval_join_pipeline(spark, data_dir, fresh_path(spark, "watermark_progress"))
        return log.table(queries)


def enrol_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends the enrolment stream to a catalog table, then reads that
    table's appends back as a second stream.  Each query has its own
    checkpoint.  Returns what the second stream delivered."""
    base = fresh_path(spark, "enrol_table_roundtrip")
    table = unique_name("enrolments")
    q = run.start(stream_table(spark, data_dir, "enrol_feed"), "enrol_to_table", f"{base}/checkpoint_write",
                  table=table)
    run.drain(q)
    back = spark.readStream.table(table)
    return run.run_to_result(back, "enrol_from_table", f"{base}/read").select(*ENROL_COLUMNS)


ENROL_TABLE_ROUNDTRIP_SQL = "SELECT * FROM enrol_feed"

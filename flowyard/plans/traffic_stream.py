"""Streaming rollups of the access log.

The log is read as a file stream in stored order; every row counts however
late it arrives, so no watermark drops any.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from flowyard.session import fresh_path, settings
from flowyard.sources.tables import stream_table
from flowyard.streaming import run

# Sketch accuracy for the streaming estimate: about 2 % relative standard
# deviation, a quarter of the per-key state of a 1 % sketch.  Every key's
# sketch is rewritten to the state store when it changes, so state size is
# what a micro-batch costs.
STREAM_SKETCH_RSD = 0.02


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    log = stream_table(spark, data_dir, "access_log")
    # The UTC calendar day is computed from the epoch, so it does not
    # depend on the session time zone.
    utc_day = F.date_from_unix_date(F.floor(F.col("epoch_ms") / F.lit(86_400_000)).cast("int"))
    return log.select(F.timestamp_millis("epoch_ms").alias("event_ts"), utc_day.alias("utc_day"), "site", "ip")


def hourly_site_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and exact distinct visitors per site in 1 h event-time windows.

    Each micro-batch is reduced to one count per (window, site, ip) and stored
    under its batch id, so the stream keeps no state and a batch that runs
    again after a restart replaces its own counts.  The final rows are rolled
    up from all batches and written to a table.
    """
    base = fresh_path(spark, "hourly_site_traffic")
    return hourly_traffic(_events(spark, data_dir), base)


def hourly_traffic(events: DataFrame, base: str) -> DataFrame:
    """The hourly table at ``base/table``, from a stream of (event_ts, site, ip)."""
    spark = events.sparkSession
    keys = ["window_start", "window_end", "site", "ip"]
    events = events.withColumn("w", F.window("event_ts", "1 hour")) \
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "site", "ip")
    store = run.batch_writer(f"{base}/out")

    def store_counts(batch: DataFrame, batch_id: int) -> None:
        store(batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")), batch_id)

    run.drain(run.start(events, "hourly_site_traffic", f"{base}/checkpoint", foreach_batch=store_counts))
    counts = run.read_batches(spark, f"{base}/out", StructType(events.schema.fields + [StructField("n", LongType())]))
    per_ip = counts.groupBy(*keys).agg(F.sum("n").alias("n"))
    final = per_ip.groupBy("window_start", "window_end", "site").agg(F.sum("n").alias("pv"), F.count("ip").alias("uv"))
    final.write.mode("overwrite").parquet(f"{base}/table")
    return spark.read.parquet(f"{base}/table")


HOURLY_SITE_TRAFFIC_SQL = """
SELECT make_timestamp(CAST(floor(epoch_ms / 3600000) * 3600000 * 1000 AS BIGINT)) AS window_start,
       make_timestamp(CAST((floor(epoch_ms / 3600000) + 1) * 3600000 * 1000 AS BIGINT)) AS window_end,
       site, count(*) AS pv, count(DISTINCT ip) AS uv
FROM access_log GROUP BY 1, 2, site
"""


def daily_visitors_approx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact views and sketch-estimated distinct visitors per UTC day and site.

    The state per (day, site) is a fixed-size HyperLogLog++ sketch plus a
    count, whatever the number of visitors.
    """
    ev = _events(spark, data_dir)
    daily = ev.groupBy(F.col("utc_day").alias("day"), "site").agg(
        F.count(F.lit(1)).alias("pv"), F.approx_count_distinct("ip", STREAM_SKETCH_RSD).alias("uv_approx"))
    return run.run_to_result(daily, "daily_visitors_approx_stream",
                             fresh_path(spark, "daily_visitors_approx_stream"),
                             output_mode="update", keys=["day", "site"])


# An address is blocked for a day if it made more than this percentage of all
# requests of the day before; so a day's list has fewer than 100 addresses.
FLOOD_PERCENT = 1
# Shuffled data that one task adds up.  Sums take several times as much memory.
BLOCK_LIST_TASK = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


def block_list_writer(base: str):
    """``foreachBatch`` function that keeps three tables laid out by day.

    ``requests`` holds each batch's counts per site and address, ``blocked`` the
    block list of each day, ``traffic`` what was allowed and blocked per site.  A
    batch renews the lists of the days after those it has requests of, then the
    traffic of all these days; other days stay as they are.  Late requests thus
    change later days too, and a batch that runs again changes nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        with settings(batch.sparkSession, BLOCK_LIST_TASK):
            renew_days(batch, batch_id)

    def renew_days(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = batch.groupBy("day", "site", "ip").agg(F.count(F.lit(1)).alias("n"))
        counts.write.mode("overwrite").partitionBy("day").parquet(f"{base}/requests/{run.BATCH_COL}={batch_id}")

        def renew(table: DataFrame, name: str) -> None:
            table.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
                .partitionBy("day").parquet(f"{base}/{name}")

        requests = run.read_batches(spark, f"{base}/requests", StructType.fromDDL("site string, ip string, n bigint, day date"))
        requests = requests.where(F.col(run.BATCH_COL) <= batch_id)
        days = [r.day for r in requests.where(F.col(run.BATCH_COL) == batch_id).select("day").distinct().collect()]
        if not days:
            return
        by_ip = requests.where(F.col("day").isin(days)).groupBy("day", "ip").agg(F.sum("n").alias("n"))
        total = by_ip.groupBy("day").agg(F.sum("n").alias("total"))
        flooding = by_ip.join(F.broadcast(total), "day").where(F.col("n") * 100 > F.col("total") * FLOOD_PERCENT)
        # A row without address stands for each day, so that an empty list replaces an older one.
        lists = flooding.select("day", "ip").unionByName(total.select("day", F.lit(None).cast("string").alias("ip")))
        renew(lists.select(F.date_add("day", 1).alias("day"), "ip"), "blocked")

        touched = sorted({*days, *(d + timedelta(days=1) for d in days)})
        blocked = spark.read.schema("ip string, day date").parquet(f"{base}/blocked") \
            .where(F.col("day").isin(touched) & F.col("ip").isNotNull()).withColumn("listed", F.lit(True))
        judged = requests.where(F.col("day").isin(touched)).join(F.broadcast(blocked), ["day", "ip"], "left")
        listed = F.col("listed").isNotNull()
        renew(judged.groupBy("day", "site").agg(F.sum(F.when(listed, 0).otherwise(F.col("n"))).alias("allowed"),
                                                F.sum(F.when(listed, F.col("n")).otherwise(0)).alias("blocked")), "traffic")
    return write


def traffic_without_floods(requests: DataFrame, base: str) -> DataFrame:
    """(day, site, allowed, blocked) of a stream of (day, site, ip)."""
    run.drain(run.start(requests, "site_traffic_block_list", f"{base}/checkpoint", foreach_batch=block_list_writer(base)))
    return run.read_folder(requests.sparkSession, f"{base}/traffic", "site string, allowed bigint, blocked bigint, day date") \
        .select("day", "site", "allowed", "blocked")


def site_traffic_block_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per day and site, with those of flooding addresses apart.

    The block list changes daily with the requests of the day before.
    """
    events = _events(spark, data_dir).select(F.col("utc_day").alias("day"), "site", "ip")
    return traffic_without_floods(events, fresh_path(spark, "site_traffic_block_list"))


SITE_TRAFFIC_BLOCK_LIST_SQL = """
WITH r AS (SELECT CAST(make_timestamp(epoch_ms * 1000) AS DATE) AS day, site, ip FROM access_log),
b AS (SELECT day + 1 AS day, ip FROM (SELECT day, ip, count(*) AS n FROM r GROUP BY day, ip)
      JOIN (SELECT day, count(*) AS total FROM r GROUP BY day) USING (day) WHERE n * 100 > total)
SELECT r.day, site, count(*) FILTER (b.ip IS NULL) AS allowed, count(b.ip) AS blocked
FROM r LEFT JOIN b ON b.day = r.day AND b.ip = r.ip GROUP BY r.day, site
"""

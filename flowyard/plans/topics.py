"""Message-topic jobs over stored Kafka records (key, value, topic,
partition, offset, timestamp).

The same functions run on a live ``format("kafka")`` stream; here the
records come from a stored copy of the topic, read as a table or as a file
stream.  Keys and values are UTF-8 bytes; a null key is its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from flowyard.functions.text import split_drop_trailing
from flowyard.operators.ordering import with_neighbours
from flowyard.session import fresh_path
from flowyard.sources import kafka
from flowyard.sources.tables import read_table, store, stream_table
from flowyard.streaming import run
from flowyard.streaming.state import running_position
from flowyard.streaming.windows import slide_counts, windowed_counts

# Replay positions used by ``kafka_replay_from_offset``: topic pattern and
# the one partition that starts later than its earliest record.
REPLAY_PATTERN = "shop-actions.*"
REPLAY_POSITIONS = {"shop-actions": {0: 22}}


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kafka_records")


def records_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "kafka_records")


def kafka_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record from the earliest offset with key and value decoded, as a
    stream that keeps its progress in the checkpoint."""
    return run.run_to_result(kafka.decode_records(records_stream(spark, data_dir)), "kafka_decode",
                             fresh_path(spark, "kafka_decode"))


KAFKA_DECODE_SQL = """
SELECT decode(key) AS key, decode(value) AS value, topic, partition, "offset", "timestamp"
FROM kafka_records
"""


def kafka_replay_from_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of topics matching the pattern, one partition replayed from offset 22."""
    return kafka.replay_from(records(spark, data_dir), REPLAY_PATTERN, REPLAY_POSITIONS)


KAFKA_REPLAY_FROM_OFFSET_SQL = """
SELECT decode(key) AS key, decode(value) AS value, topic, partition, "offset" FROM kafka_records
WHERE regexp_full_match(topic, 'shop-actions.*')
  AND NOT (topic = 'shop-actions' AND partition = 0 AND "offset" < 22)
"""


def kafka_offset_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-open offset range and record count per (topic, partition).

    The stream writes a ledger row per micro-batch and partition beside the
    main output (folder ``ledger``); the main output rolls the batches up.
    """
    base = fresh_path(spark, "kafka_offset_ledger")
    ledger = f"{base}/ledger"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        kafka.offset_ranges(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
            .write.mode("overwrite").parquet(f"{ledger}/batch={batch_id}")

    q = run.start(records_stream(spark, data_dir).select("topic", "partition", "offset"),
                  "kafka_offset_ledger", f"{base}/checkpoint", foreach_batch=per_batch)
    run.drain(q)
    batches = spark.read.schema(
        "topic string, partition int, from_offset bigint, until_offset bigint, records bigint, batch_id bigint"
    ).parquet(ledger)
    return (batches.groupBy("topic", "partition")
                   .agg(F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset"),
                        F.sum("records").alias("records")))


KAFKA_OFFSET_LEDGER_SQL = """
SELECT topic, partition, min("offset") AS from_offset, max("offset") + 1 AS until_offset, count(*) AS records
FROM kafka_records GROUP BY topic, partition
"""


def token_counts(records_df: DataFrame) -> DataFrame:
    """Running counts of comma-separated tokens in record values."""
    value = F.col("value").cast("string")
    tokens = records_df.select(F.explode(split_drop_trailing(value, ",")).alias("token"))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("line", F.concat_ws(",", "token", F.col("count").cast("string")))


TOKEN_TRIGGER = {"processingTime": "1 minute"}


def kafka_token_counts(spark: SparkSession, data_dir: str, trigger: dict | None = None) -> DataFrame:
    """Token counts emitted as ``token,count`` lines for changed tokens only.

    Update mode emits just the tokens whose count changed in a trigger,
    which fires once a minute; the run ends once all available records are
    processed.  The final table keeps each token's newest line.
    """
    trigger = trigger or TOKEN_TRIGGER
    counts = token_counts(records_stream(spark, data_dir))
    return run.run_to_result(counts, "kafka_token_counts", fresh_path(spark, "kafka_token_counts"),
                             output_mode="update", keys=["token"], trigger=trigger)


KAFKA_TOKEN_COUNTS_SQL = """
WITH v AS (SELECT decode(value) AS s FROM kafka_records WHERE value IS NOT NULL),
t AS (SELECT CASE WHEN s = '' THEN [''] WHEN rtrim(s, ',') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(s, ','), ',') END AS toks FROM v),
c AS (SELECT tok AS token, count(*) AS count FROM (SELECT unnest(toks) AS tok FROM t) GROUP BY tok)
SELECT token, count, token || ',' || CAST(count AS VARCHAR) AS line FROM c
"""


ACTIONS = {"views": "view", "carts": "cart", "buys": "buy"}


def shop_report_writer(base: str, part_rows: int = 1 << 16):
    """``foreachBatch`` function that counts actions per item and hour without resent records.

    A record is a resend if the one before it in its partition has the same key
    and value.  Every batch stores the last record of each partition for the
    next batch to start from.  Partitions are compared in ranges of offsets, as
    a topic may have few of them.  Records without a key and value in UTF-8 are
    stored under ``unreadable``.
    """
    place = ["topic", "partition"]
    record = F.struct("key", "value")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = store(batch.select(*place, "offset", "key", "value", "timestamp").withColumn("new", F.lit(True)), "item_action_hours")
        last = rows.groupBy(*place).agg(F.max_by(F.struct("offset", "key", "value", "timestamp"), "offset").alias("r")).select(*place, "r.*")
        if batch_id:
            earlier = spark.read.schema(last.schema).parquet(f"{base}/last/{batch_id - 1}")
            last = last.unionByName(earlier.join(last, place, "left_anti"))
            rows = rows.unionByName(earlier.withColumn("new", F.lit(False)))
        last.write.mode("overwrite").parquet(f"{base}/last/{batch_id}")

        ordered = with_neighbours(rows, place, ["offset"], F.floor(F.col("offset") / part_rows), ["key", "value"]).where("new")
        key, value = F.col("key").cast("string"), F.col("value").cast("string")
        readable = F.coalesce(F.is_valid_utf8(key) & F.is_valid_utf8(value), F.lit(False))
        ordered.where(~readable).select(*place, "offset", "key", "value", "timestamp") \
            .write.mode("overwrite").parquet(f"{base}/unreadable/{run.BATCH_COL}={batch_id}")
        counted = ordered.where(readable & ~record.eqNullSafe(F.col("before"))) \
            .select(F.window("timestamp", "1 hour")["start"].alias("hour_start"), key.alias("item"), F.split(value, ",", -1).alias("actions"))
        totals = [F.sum(F.expr(f"size(filter(actions, a -> a = '{name}'))")).alias(col) for col, name in ACTIONS.items()]
        counted.groupBy("hour_start", "item").agg(F.count(F.lit(1)).alias("records"), *totals) \
            .write.mode("overwrite").parquet(f"{base}/counts/{run.BATCH_COL}={batch_id}")
    return write


def shop_report(topic: DataFrame, base: str) -> DataFrame:
    """(hour_start, item, records, views, carts, buys) of a stream of records; running it
    again on the same ``base`` goes on where the last run ended."""
    run.drain(run.start(topic, "item_action_hours", f"{base}/checkpoint", foreach_batch=shop_report_writer(base)))
    columns = ["records", *ACTIONS]
    schema = "hour_start timestamp, item string, " + ", ".join(f"{c} bigint" for c in columns)
    counts = run.read_batches(topic.sparkSession, f"{base}/counts", StructType.fromDDL(schema))
    return counts.groupBy("hour_start", "item").agg(*[F.sum(c).alias(c) for c in columns])


def item_action_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, carts and purchases per item and hour, without resent records."""
    return shop_report(records_stream(spark, data_dir), fresh_path(spark, "item_action_hours"))


ITEM_ACTION_HOURS_SQL = """
WITH r AS (SELECT *, row_number() OVER o AS n, lag(key) OVER o AS k, lag(value) OVER o AS v FROM kafka_records
           WINDOW o AS (PARTITION BY topic, partition ORDER BY "offset")),
c AS (SELECT make_timestamp(CAST(floor(epoch_ms("timestamp") / 3600000) * 3600000000 AS BIGINT)) AS hour_start,
             decode(key) AS item, string_split(decode(value), ',') AS actions
      FROM r WHERE key IS NOT NULL AND value IS NOT NULL
        AND NOT (n > 1 AND k IS NOT DISTINCT FROM key AND v IS NOT DISTINCT FROM value))
SELECT hour_start, item, count(*) AS records, sum(len(list_filter(actions, lambda a: a = 'view'))) AS views,
       sum(len(list_filter(actions, lambda a: a = 'cart'))) AS carts, sum(len(list_filter(actions, lambda a: a = 'buy'))) AS buys
FROM c GROUP BY hour_start, item
"""


def _keyed(df: DataFrame) -> DataFrame:
    return df.withColumn("key", F.col("key").cast("string"))


def key_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per key over everything seen so far; all keys every batch."""
    totals = _keyed(records_stream(spark, data_dir)).groupBy("key").agg(F.count(F.lit(1)).alias("total"))
    return run.run_to_result(totals, "key_running_totals", fresh_path(spark, "key_running_totals"),
                             output_mode="complete")


KEY_RUNNING_TOTALS_SQL = "SELECT decode(key) AS key, count(*) AS total FROM kafka_records GROUP BY 1"


def key_running_count_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every record with a key, the key's running total at that record."""
    recs = _keyed(records_stream(spark, data_dir)).select("key", "topic", "partition", "offset", "timestamp")
    return running_position(recs, "key", "timestamp", ["topic", "partition", "offset"],
                            fresh_path(spark, "key_running_count_per_record")).drop("timestamp")


KEY_RUNNING_COUNT_PER_RECORD_SQL = """
SELECT decode(key) AS key, topic, partition, "offset",
       row_number() OVER (PARTITION BY key ORDER BY "timestamp", topic, partition, "offset") AS running
FROM kafka_records WHERE key IS NOT NULL
"""


def _key_windows(spark, data_dir, name, size, slide=None, start=None) -> DataFrame:
    counts = windowed_counts(_keyed(records_stream(spark, data_dir)), "timestamp", "key", size, slide, start)
    return run.run_to_result(counts, name, fresh_path(spark, name), output_mode="complete")


def key_tumbling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per key in 5 s tumbling windows."""
    return _key_windows(spark, data_dir, "key_tumbling_counts", "5 seconds")


def key_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per key over the last 5 s, every second."""
    return _key_windows(spark, data_dir, "key_sliding_counts", "5 seconds", "1 second")


def key_sliding_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per key in 5 s windows every 2 s, starting at odd seconds.

    The stream counts each record once, in its second; windows then slide over
    these counts, adding new seconds and removing expired ones.
    """
    second = F.floor(F.unix_micros("timestamp") / 1_000_000).alias("second")
    slots = _keyed(records_stream(spark, data_dir)).groupBy("key", second).agg(F.count(F.lit(1)).alias("n"))
    slots = run.run_to_result(slots, "key_sliding_incremental", fresh_path(spark, "key_sliding_incremental"),
                              output_mode="update", keys=["key", "second"])
    return slide_counts(slots, "key", 5, 2, 1).select("window_start", "window_end", "key", "count")


def _windows_sql(size_ms: int, slide_ms: int, offset_ms: int) -> str:
    k = -(-size_ms // slide_ms)
    return f"""
WITH r AS (SELECT decode(key) AS key, epoch_ms("timestamp") AS ms FROM kafka_records),
s AS (SELECT key, ms, CAST(floor((ms - {offset_ms}) / {slide_ms}) * {slide_ms} + {offset_ms} AS BIGINT) AS last_start FROM r),
w AS (SELECT key, ms, last_start - i * {slide_ms} AS ws FROM s, range(0, {k}) t(i))
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + {size_ms}) * 1000) AS window_end,
       key, count(*) AS count
FROM w WHERE ms >= ws AND ms < ws + {size_ms} GROUP BY ws, key
"""


KEY_TUMBLING_COUNTS_SQL = _windows_sql(5000, 5000, 0)
KEY_SLIDING_COUNTS_SQL = _windows_sql(5000, 1000, 0)
KEY_SLIDING_INCREMENTAL_SQL = _windows_sql(5000, 2000, 1000)

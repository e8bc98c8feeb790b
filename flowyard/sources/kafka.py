"""Message-topic records: source options, decoding, replay positions and
publishing.

The transport (bootstrap servers, security) is configuration passed in by
the caller; no broker address lives in code.  The same transforms apply to
a live Kafka stream and to any frame with Kafka's record schema (key,
value, topic, partition, offset, timestamp), such as a stored copy of a
topic.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def source_options(transport: Mapping[str, str], *, topic: str | None = None,
                   pattern: str | None = None, starting: str | Mapping | None = "earliest",
                   max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options for ``readStream.format("kafka")``.

    ``starting`` is ``"earliest"``, ``"latest"`` or a mapping
    ``{topic: {partition: offset}}`` (see ``starting_offsets_json``).  A new
    query starts where ``starting`` says; afterwards progress is kept in the
    query checkpoint, not committed to the broker.
    """
    opts = {f"kafka.{k}" if not k.startswith("kafka.") else k: v for k, v in transport.items()}
    if topic:
        opts["subscribe"] = topic
    if pattern:
        opts["subscribePattern"] = pattern
    if starting is not None:
        opts["startingOffsets"] = starting if isinstance(starting, str) else starting_offsets_json(starting)
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def starting_offsets_json(positions: Mapping[str, Mapping[int, int]]) -> str:
    """Kafka ``startingOffsets`` JSON; -2 means earliest and -1 latest."""
    return json.dumps({t: {str(p): int(o) for p, o in parts.items()} for t, parts in positions.items()})


def read_topic(spark: SparkSession, options: Mapping[str, str], stream: bool = True) -> DataFrame:
    reader = spark.readStream if stream else spark.read
    return reader.format("kafka").options(**options).load()


def decode_records(records: DataFrame, with_timestamp: bool = True) -> DataFrame:
    """Key and value decoded from UTF-8 bytes (null stays null), with metadata."""
    cols = [F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
            "topic", "partition", "offset"]
    if with_timestamp:
        cols.append("timestamp")
    return records.select(*cols)


def replay_condition(pattern: str, positions: Mapping[str, Mapping[int, int]]) -> Column:
    """Rows a pattern subscription starting at ``positions`` would deliver.

    Topics must fully match ``pattern``; a listed (topic, partition) starts
    at its offset, every other partition at its earliest record.
    """
    cond = F.col("topic").rlike("^(?:" + pattern + ")$")
    for topic, parts in positions.items():
        for part, offset in parts.items():
            skip = (F.col("topic") == topic) & (F.col("partition") == part) & (F.col("offset") < offset)
            cond = cond & ~skip
    return cond


def replay_from(records: DataFrame, pattern: str, positions: Mapping[str, Mapping[int, int]]) -> DataFrame:
    """Decoded records of a stored topic copy as the subscription would replay them."""
    return decode_records(records.where(replay_condition(pattern, positions)), with_timestamp=False)


def offset_ranges(records: DataFrame, *extra_keys: str) -> DataFrame:
    """Half-open offset range and record count per (topic, partition)."""
    return (records.groupBy(*extra_keys, "topic", "partition")
                   .agg(F.min("offset").alias("from_offset"),
                        (F.max("offset") + 1).alias("until_offset"),
                        F.count(F.lit(1)).alias("records")))


def publish(records: DataFrame, topic: str, transport: Mapping[str, str]) -> None:
    """Writes (key, value) string records to ``topic`` (batch)."""
    opts = {f"kafka.{k}" if not k.startswith("kafka.") else k: v for k, v in transport.items()}
    records.select("key", "value").write.format("kafka").options(**opts).option("topic", topic).save()


def topic_matches(pattern: str, topic: str) -> bool:
    return re.fullmatch(pattern, topic) is not None


def publish_stream(records: DataFrame, topic: str, transport: Mapping[str, str], checkpoint: str):
    """Starts a query publishing a stream of (key, value) records to ``topic``."""
    opts = {f"kafka.{k}" if not k.startswith("kafka.") else k: v for k, v in transport.items()}
    return (records.select("key", "value").writeStream.format("kafka").options(**opts)
                   .option("topic", topic).option("checkpointLocation", checkpoint).start())

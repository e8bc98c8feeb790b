"""Stream sources: directories of new files, sockets and the rate source.

A directory source treats every file that appears as new input; declare
the schema (no inference on a stream) and cap intake per trigger with
``max_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def _reader(spark: SparkSession, max_files: int | None):
    r = spark.readStream
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r


def text_dir_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Lines of each new text file (column ``line``)."""
    return _reader(spark, max_files).text(path).withColumnRenamed("value", "line")


def csv_dir_stream(spark: SparkSession, path: str, schema: str, sep: str = ",",
                   max_files: int | None = None) -> DataFrame:
    """Rows of new headerless CSV files under a declared schema; a missing
    field or a value that does not fit its type is null."""
    return _reader(spark, max_files).schema(schema).option("sep", sep).option("header", "false") \
        .option("mode", "PERMISSIVE").csv(path)


def json_dir_stream(spark: SparkSession, path: str, schema: str, max_files: int | None = None) -> DataFrame:
    """Rows of new JSON-lines files under a declared schema; absent fields
    are null."""
    return _reader(spark, max_files).schema(schema).json(path)


def parse_space_separated(lines: DataFrame, schema_ddl: str) -> DataFrame:
    """Typed columns from space-separated ``line`` values, one field per
    declared column in order (extra fields ignored, bad values null)."""
    from pyspark.sql.types import _parse_datatype_string

    schema = _parse_datatype_string(schema_ddl)
    parts = F.split("line", " ", -1)
    return lines.select(*[F.get(parts, i).try_cast(f.dataType).alias(f.name)
                          for i, f in enumerate(schema.fields)])


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket (not replayable: for trials, not production)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load() \
        .withColumnRenamed("value", "line")


def rate_rows(spark: SparkSession, rows_per_batch: int, partitions: int = 1) -> DataFrame:
    """(timestamp, value) rows, a fixed number per micro-batch, repeatable."""
    return (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch)
                 .option("numPartitions", partitions).load())


def console_sink_options(rows: int = 20, truncate: bool = False) -> dict:
    """Options that print each batch on the driver (small results only)."""
    return {"numRows": str(rows), "truncate": str(truncate).lower()}

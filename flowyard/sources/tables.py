"""Declared schemas and readers for the workload's Parquet tables.

Every table is read with its declared schema, so a reader never infers types
and a stream can be opened on the same folder.  Column selection and filters
written after ``read_table`` reach the Parquet scan (pruning and pushdown).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowyard.session import fresh_path

# Declared column layout of each input table (DDL, in stored column order).
SCHEMAS: dict[str, str] = {
    "access_log": "ip string, region string, visit_date string, epoch_ms bigint, "
                  "user_id string, site string, action string",
    "prose_lines": "doc_name string, line_no int, line string",
    "temp_readings": "reading_date string, temp int",
    "member_files": "file_name string, line_no int, line string",
    "score_files": "file_name string, line_no int, line string",
    "word_feed": "seq bigint, line string",
    "kafka_records": "key binary, value binary, topic string, partition int, offset bigint, "
                     "timestamp timestamp, timestampType int",
    "subjects": "subject_id bigint, subject_name string",
    "score_events": "seq bigint, line string",
    "enrol_feed": "arrival_seq bigint, enrol_ts timestamp, person_id bigint, "
                  "person_name string, age int",
    "grade_feed": "arrival_seq bigint, grade_ts timestamp, person_id bigint, "
                  "person_name string, score int",
}

ACCESS_LOG_COLUMNS = ["ip", "region", "visit_date", "epoch_ms", "user_id", "site", "action"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table under its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def store(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` written to a new folder of the shared work folder and read back.

    Several steps can then start from them, whichever executors are lost, and
    Spark knows their size when it plans a join.
    """
    path = fresh_path(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def set_aside(rows: DataFrame, job: str, path: str | None = None) -> None:
    """Stores input that ``job`` could not use at ``path``, by default in a new
    folder ``<job>_rejected/<run>`` of the shared work folder."""
    rows.write.parquet(path or fresh_path(rows.sparkSession, f"{job}_rejected"))


def _stream_glob(path: str) -> str:
    # The file stream source lists a folder or a glob; a path that names a
    # single file is turned into a glob that matches exactly that file.
    return path[:-1] + "[" + path[-1] + "]"


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a table folder: each new Parquet file is new input."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_glob(table_path(data_dir, name)))


def read_json_files(spark: SparkSession, path: str, schema: str | None = None,
                    corrupt_col: str = "_corrupt_record") -> DataFrame:
    """JSON-lines files; without ``schema`` the schema is inferred (fields in
    name order, absent fields null).  Malformed lines are kept aside in
    ``corrupt_col`` rather than failing the read."""
    reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_col)
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)

"""Member records landing as lines of files: typed loads under a declared
schema, a spec-built schema or a record type; JSON loads; SQL over views;
catalog tables; per-partition tagging; streams; and an upsert.

A ``.txt`` line is ``id name age`` split on one space; a line is valid with
at least three fields where id and age are decimal integers (optional sign,
surrounding white space ignored) that fit bigint and int.  Invalid lines are
quarantined with their file name and line number.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from typing import NewType, get_type_hints

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from flowyard.functions.parse import is_json_object, parse_int
from flowyard.operators.ordering import with_neighbours
from flowyard.operators.partitions import map_partitions_with_resource
from flowyard.session import fresh_path, unique_name
from flowyard.sources import catalog
from flowyard.sources.tables import read_table, set_aside, store, stream_table
from flowyard.streaming import run

MEMBER_DDL = "id bigint, name string, age int"
# Type names allowed in ``name:Type:nullable`` schema specs and their SQL types.
SPEC_TYPES = {"Long": "bigint", "Int": "int", "String": "string"}
MEMBER_SPEC = ("id:Long:false", "name:String:true", "age:Int:false")

Long = NewType("Long", int)
Int = NewType("Int", int)
_RECORD_TYPES = {Long: "bigint", Int: "int", str: "string"}


@dataclasses.dataclass
class Member:
    """The member record type; its fields become columns in name order."""
    id: Long
    name: str
    age: Int


def schema_from_spec(specs: Sequence[str]) -> StructType:
    """StructType from ``name:Type:nullable`` strings (Type from SPEC_TYPES)."""
    fields = []
    for spec in specs:
        name, type_name, nullable = spec.split(":")
        fields.append(StructField(name, _parse_datatype_string(SPEC_TYPES[type_name]),
                                  nullable.strip().lower() == "true"))
    return StructType(fields)


def schema_from_record(cls) -> StructType:
    """StructType of a dataclass, fields sorted by name."""
    hints = get_type_hints(cls)
    return StructType([StructField(f.name, _parse_datatype_string(_RECORD_TYPES[hints[f.name]]), True)
                       for f in sorted(dataclasses.fields(cls), key=lambda f: f.name)])


def member_lines(spark: SparkSession, data_dir: str, ext: str) -> DataFrame:
    files = read_table(spark, data_dir, "member_files")
    return files.where(F.col("file_name").endswith(ext))


def parse_space_members(lines: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined lines) of space-separated member lines.

    Empty lines give nothing.  With ``strict`` the job fails on the first
    invalid line instead of quarantining it.
    """
    parts = F.split("line", " ", -1)
    rid = parse_int(F.get(parts, 0), "bigint")
    age = parse_int(F.get(parts, 2), "int")
    ok = F.coalesce((F.size(parts) >= 3) & rid.isNotNull() & age.isNotNull(), F.lit(False))
    checked = lines.where(F.col("line") != "").select(
        "file_name", "line_no", "line", rid.alias("id"), F.get(parts, 1).alias("name"), age.alias("age"),
        ok.alias("_ok"))
    if strict:
        checked = checked.withColumn("_ok", F.when(F.col("_ok"), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("invalid member line "), F.col("file_name"), F.lit(":"),
                                   F.col("line_no").cast("string")))))
    valid = checked.where("_ok").select("file_name", "line_no", "id", "name", "age")
    bad = checked.where(~F.col("_ok")).select("file_name", "line_no", "line")
    return valid, bad


def members_load_declared(spark: SparkSession, data_dir: str, strict: bool = False,
                          rejected: str | None = None) -> DataFrame:
    """Typed rows of valid member lines.

    Invalid lines are stored at ``rejected`` (see ``set_aside``) with their
    file name and line number; with ``strict`` the first one fails the job.
    """
    valid, bad = parse_space_members(member_lines(spark, data_dir, ".txt"), strict)
    set_aside(bad, "members_load", rejected)
    return valid


MEMBERS_DECLARED_SQL = """
txt AS (SELECT file_name, line_no, string_split(line, ' ') AS p FROM member_files
        WHERE suffix(file_name, '.txt') AND line <> ''),
members AS (
  SELECT file_name, line_no,
         TRY_CAST(regexp_extract(p[1], '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT) AS id, p[2] AS name,
         TRY_CAST(regexp_extract(p[3], '^\\s*([+-]?[0-9]+)\\s*$', 1) AS INTEGER) AS age
  FROM txt WHERE len(p) >= 3),
valid AS (SELECT * FROM members WHERE id IS NOT NULL AND age IS NOT NULL)
"""
MEMBERS_LOAD_DECLARED_SQL = "WITH " + MEMBERS_DECLARED_SQL + "SELECT * FROM valid"


def apply_schema(rows: DataFrame, schema: StructType, leading: Sequence[str] = ()) -> DataFrame:
    """Casts ``rows`` to ``schema`` (field order and nullability).

    Non-nullable fields must already be free of nulls; coalescing with a
    typed literal records that guarantee in the output schema.
    """
    cols = [F.col(c) for c in leading]
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if not f.nullable:
            c = F.coalesce(c, F.lit(0).cast(f.dataType) if f.dataType.typeName() != "string" else F.lit(""))
        cols.append(c.alias(f.name))
    return rows.select(*cols)


def members_load_spec(spark: SparkSession, data_dir: str, specs: Sequence[str] = MEMBER_SPEC,
                      rejected: str | None = None) -> DataFrame:
    """The declared load with its schema built from spec strings.

    A valid line has all three fields, so non-nullable ones hold no null;
    invalid lines are stored at ``rejected``.
    """
    valid = members_load_declared(spark, data_dir, rejected=rejected)
    return apply_schema(valid, schema_from_spec(specs), ["file_name", "line_no"])


def members_load_record_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared load with columns from the ``Member`` record type (age, id, name)."""
    valid, _bad = parse_space_members(member_lines(spark, data_dir, ".txt"))
    return apply_schema(valid, schema_from_record(Member))


MEMBERS_LOAD_RECORD_CLASS_SQL = "WITH " + MEMBERS_DECLARED_SQL + "SELECT age, id, name FROM valid"


def member_names_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct member names by SQL over a temporary view of the loaded rows."""
    view = unique_name("members")
    members_load_declared(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT DISTINCT name FROM {view}")


MEMBER_NAMES_SQL_SQL = "WITH " + MEMBERS_DECLARED_SQL + "SELECT DISTINCT name FROM valid"


# -- JSON ---------------------------------------------------------------------

def _ddl_from_variant_schema(text: str) -> str:
    """from_json schema for an inferred variant schema; conflicting types
    (``VARIANT``) are read as their JSON text."""
    return text.replace("OBJECT<", "STRUCT<").replace("VARIANT", "STRING")


def load_json_lines(lines: DataFrame, declared: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows, corrupt lines) of JSON-lines text with an inferred schema.

    Empty lines are skipped.  A line that is not one JSON object is kept aside
    as a corrupt record.  The schema is inferred by one distributed
    aggregate over all valid lines; fields come in name order, a field with
    mixed JSON types is read as text, and an absent key gives null.
    ``declared`` gives the types of fields that must exist whatever the lines
    hold; a string takes a number in plain decimal.  The last of repeated
    keys counts.
    """
    text = lines.where(F.col("line") != "")
    objects = text.where(is_json_object("line"))
    inferred = objects.agg(F.schema_of_variant_agg(F.try_parse_json("line")).alias("s")).first()["s"]
    if not inferred or not inferred.startswith("OBJECT<"):
        inferred = "OBJECT<>"
    schema = _parse_datatype_string(_ddl_from_variant_schema(inferred))
    fields = {f.name: f for f in schema.fields}
    for name, kind in (declared or {}).items():
        fields[name] = StructField(name, _parse_datatype_string(kind), True)
    schema = StructType([fields[k] for k in sorted(fields)])
    rows = objects.select(F.from_json("line", schema).alias("_j")).select("_j.*")
    corrupt = text.where(~is_json_object("line"))
    return rows, corrupt.select(*[c for c in ("file_name", "line_no", "line") if c in text.columns])


def member_json_load(spark: SparkSession, data_dir: str, rejected: str | None = None) -> DataFrame:
    """Members of JSON lines, the age as text; corrupt lines are stored at ``rejected``."""
    rows, corrupt = load_json_lines(member_lines(spark, data_dir, ".json"),
                                    {"age": "string", "id": "bigint", "name": "string"})
    set_aside(corrupt, "member_json_load", rejected)
    return rows


def parse_json_members(lines: DataFrame) -> DataFrame:
    """(id, name, age) of JSON member lines under the declared schema.

    A value of another JSON type than declared gives null for that field;
    lines that are not one JSON object give no row.
    """
    objects = lines.where((F.col("line") != "") & is_json_object("line"))
    read = objects.select(F.from_json("line", "id bigint, name variant, age int").alias("_j")).select("_j.*")
    is_text = F.schema_of_variant("name") == "STRING"
    return read.withColumn("name", F.when(is_text, F.try_variant_get("name", "$", "string")))


def parse_csv_members(lines: DataFrame) -> DataFrame:
    """(id, name, age) of comma-separated member lines under the declared
    schema; missing fields and non-integers give null, extra fields are
    ignored, an empty name stays one, values are not trimmed.  Quotes have no
    meaning."""
    parts = F.split("line", ",", -1)
    return lines.where(F.col("line") != "").select(
        parse_int(F.get(parts, 0), "bigint", trim=False).alias("id"), F.get(parts, 1).alias("name"),
        parse_int(F.get(parts, 2), "int", trim=False).alias("age"))


def member_csv_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """New comma-separated member lines as a stream under the declared schema."""
    lines = stream_table(spark, data_dir, "member_files").where(F.col("file_name").endswith(".csv"))
    return run.run_to_result(parse_csv_members(lines), "member_csv_stream", fresh_path(spark, "member_csv_stream"))


MEMBER_CSV_STREAM_SQL = """
WITH p AS (SELECT string_split(line, ',') AS f FROM member_files WHERE suffix(file_name, '.csv') AND line <> '')
SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
       f[2] AS name,
       CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS age
FROM p
"""


def member_json_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """New JSON member lines as a stream under the declared schema."""
    lines = stream_table(spark, data_dir, "member_files").where(F.col("file_name").endswith(".json"))
    return run.run_to_result(parse_json_members(lines), "member_json_stream",
                             fresh_path(spark, "member_json_stream"))


def member_text_stream_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-separated member lines parsed as they land and appended to a
    catalog table; the checkpoint makes a restart resume without loss or
    duplicates.  Returns the table."""
    lines = stream_table(spark, data_dir, "member_files").where(F.col("file_name").endswith(".txt"))
    valid, _bad = parse_space_members(lines)
    table = unique_name("members_stream")
    q = run.start(valid.select("id", "name", "age"), "member_text_stream",
                  f"{fresh_path(spark, 'member_text_stream')}/checkpoint", table=table)
    run.drain(q)
    return spark.table(table)


MEMBER_TEXT_STREAM_TO_TABLE_SQL = "WITH " + MEMBERS_DECLARED_SQL + "SELECT id, name, age FROM valid"


# -- per-partition tagging -----------------------------------------------------

class _Tagger:
    """A per-partition resource that appends a fixed tag to lines."""

    def __init__(self, tag: str):
        self.tag = tag
        self.open = True

    def close(self) -> None:
        self.open = False


def tag_lines(lines: DataFrame, tag: str = "selected", mode: str = "lazy") -> DataFrame:
    """(file_name, line_no, tagged) with ``tagged = line + tag``.

    One tagger is opened per partition and closed even on failure.  Modes
    give the same rows: ``lazy`` tags each Arrow batch as it streams
    through, ``rows`` calls the tagger once per row, and ``buffered``
    gathers a partition's batches first (holding the partition in memory).
    """
    def apply(tagger: _Tagger, batch: pd.DataFrame) -> pd.DataFrame:
        if mode == "rows":
            tagged = [line + tagger.tag for line in batch["line"]]
        else:
            tagged = batch["line"] + tagger.tag
        return pd.DataFrame({"file_name": batch["file_name"], "line_no": batch["line_no"], "tagged": tagged})

    schema = "file_name string, line_no int, tagged string"
    if mode == "buffered":
        def run_buffered(batches):
            tagger = _Tagger(tag)
            try:
                held = list(batches)
                if held:
                    yield apply(tagger, pd.concat(held, ignore_index=True))
            finally:
                tagger.close()
        return lines.select("file_name", "line_no", "line").mapInPandas(run_buffered, schema)
    return map_partitions_with_resource(lines.select("file_name", "line_no", "line"),
                                        lambda: _Tagger(tag), apply, schema, lambda t: t.close())


def member_lines_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_lines(read_table(spark, data_dir, "member_files"))


MEMBER_LINES_TAGGED_SQL = "SELECT file_name, line_no, line || 'selected' AS tagged FROM member_files"


# -- catalog -------------------------------------------------------------------

def append_members_to_catalog(spark: SparkSession, rows: DataFrame, database: str, table: str) -> DataFrame:
    """Creates the database (made current while working) and a Parquet
    member table if absent, appends ``rows`` with a qualified insert, and
    persists the same rows as a managed table ``<table>_snapshot``.
    Returns the member table."""
    qualified = f"{database}.{table}"
    members = rows.select("id", "name", "age")
    previous = spark.catalog.currentDatabase()
    catalog.ensure_database(spark, database)
    spark.catalog.setCurrentDatabase(database)
    try:
        catalog.ensure_table(spark, qualified, MEMBER_DDL)
        catalog.insert_into(spark, members, qualified)
        catalog.save_as_table(members, f"{qualified}_snapshot")
    finally:
        spark.catalog.setCurrentDatabase(previous)
    return spark.table(qualified)


def catalog_member_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run on a fresh database: the member table holds the loaded rows."""
    return append_members_to_catalog(spark, members_load_declared(spark, data_dir),
                                     unique_name("members_db"), "members")


CATALOG_MEMBER_TABLE_SQL = "WITH " + MEMBERS_DECLARED_SQL + "SELECT id, name, age FROM valid"


def member_table_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member table written by one run, read back by its qualified name."""
    database = unique_name("members_db")
    append_members_to_catalog(spark, members_load_declared(spark, data_dir), database, "members")
    return spark.table(f"{database}.members")


WORKLOAD_TABLES = ("access_log", "prose_lines", "temp_readings", "member_files", "score_files",
                   "word_feed", "kafka_records", "subjects", "score_events", "enrol_feed", "grade_feed")


def catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The workload tables registered in a fresh database, then the catalog's
    databases, that database's tables and the functions, as one table."""
    database = unique_name("workload")
    catalog.register_tables(spark, data_dir, database, WORKLOAD_TABLES)
    return catalog.catalog_listing(spark, database)


# -- upsert --------------------------------------------------------------------

def parse_member_records(lines: DataFrame) -> DataFrame:
    """Valid (file_name, line_no, id, name, age) records of every format.

    ``.txt`` splits on one space and ``.csv`` on ``,`` (id, name, age, extra
    fields ignored); ``.json`` is one object, and nothing else, whose age may be
    quoted digits.  A record is valid when id and age are integers and the name
    is a non-empty text.
    """
    fname = F.col("file_name")
    sep = F.when(fname.endswith(".txt"), " ").when(fname.endswith(".csv"), ",")
    parts = F.split(F.col("line"), sep, -1)
    is_json = fname.endswith(".json")
    j = F.col("_j")
    is_text = F.schema_of_variant(j["name"]) == "STRING"
    rid = F.when(is_json, j["id"]).otherwise(parse_int(F.get(parts, 0), "bigint"))
    name = F.when(is_json, F.when(is_text, F.try_variant_get(j["name"], "$", "string"))).otherwise(F.get(parts, 1))
    age = F.when(is_json, parse_int(j["age"], "int")).otherwise(parse_int(F.get(parts, 2), "int"))
    whole = F.when(is_json & is_json_object("line"), F.from_json("line", "id bigint, name variant, age string"))
    recs = lines.where(F.col("line") != "").withColumn("_j", whole).select(
        "file_name", "line_no", rid.alias("id"), name.alias("name"), age.alias("age"))
    return recs.where(F.col("id").isNotNull() & F.col("age").isNotNull()
                      & F.col("name").isNotNull() & (F.col("name") != ""))


MEMBER_RUN_SCHEMA = "id bigint, name string, age int, file_name string, line_no int"


def newest_per_member(records: DataFrame) -> DataFrame:
    """Per id, the record with the greatest (file_name, line_no)."""
    newest = F.max_by(F.struct("name", "age", "file_name", "line_no"), F.struct("file_name", "line_no")).alias("_r")
    return records.groupBy("id").agg(newest).select("id", "_r.*")


def _runs(batches: int, since: int = 0) -> list[int]:
    """The stored runs that cover the batches after the first ``since`` of ``batches``.

    Run n ends with the n-th batch and covers as many as the lowest set bit of n says.
    """
    runs = []
    while batches > since:
        runs.append(batches)
        batches &= batches - 1
    return runs


def upsert_writer(table: str):
    """``foreachBatch`` merge of a batch's newest records into the members table.

    The table is kept as a few runs of doubling length.  A batch is merged with the
    short runs right before it, so after n batches a record has been written about
    log n times, and at most log n runs are read.  A batch that runs again
    writes the same run and changes nothing.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        n = batch_id + 1
        records = parse_member_records(batch)
        for run_ in _runs(n - 1, since=n & (n - 1)):
            records = records.unionByName(batch.sparkSession.read.schema(MEMBER_RUN_SCHEMA).parquet(f"{table}/run={run_}"))
        newest_per_member(records).write.mode("overwrite").parquet(f"{table}/run={n}")
    return merge


def read_members(spark: SparkSession, table: str, batches: int) -> DataFrame:
    """One current row per member id after the first ``batches`` batches of ``upsert_writer``."""
    if not batches:
        records = spark.createDataFrame([], MEMBER_RUN_SCHEMA)
    else:
        records = spark.read.schema(MEMBER_RUN_SCHEMA).parquet(*[f"{table}/run={n}" for n in _runs(batches)])
    return newest_per_member(records).select("id", "name", "age", F.col("file_name").alias("source_file"))


def member_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per member id, merged from landing files as they arrive."""
    base = fresh_path(spark, "member_upsert")
    q = run.start(stream_table(spark, data_dir, "member_files"), "member_upsert", f"{base}/checkpoint",
                  foreach_batch=upsert_writer(f"{base}/members"))
    run.drain(q)
    return read_members(spark, f"{base}/members", q.lastProgress["batchId"] + 1 if q.lastProgress else 0)


# -- history -------------------------------------------------------------------

def versions(records: DataFrame, part_lines: int = 1 << 16) -> DataFrame:
    """Each version of a member's name and age, and the records that began and ended it.

    A version starts with a record that differs from the member's record before
    it.  Neighbours are found file by file, so a member with very many records
    is spread over tasks.
    """
    place = ["file_name", "line_no"]
    part = F.struct("file_name", F.floor(F.col("line_no") / part_lines).alias("lines"))
    content = F.struct("name", "age")
    changes = with_neighbours(records, ["id"], place, part, ["name", "age"]).where(~content.eqNullSafe(F.col("before"))) \
        .select("id", *place, "name", "age")
    return with_neighbours(changes, ["id"], place, part, place).select(
        "id", F.col("place").cast("int").alias("version"), "name", "age", F.col("file_name").alias("from_file"),
        F.col("line_no").alias("from_line"), F.col("after.file_name").alias("until_file"), F.col("after.line_no").alias("until_line"))


def member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every member over all files in their order."""
    return versions(store(parse_member_records(read_table(spark, data_dir, "member_files")), "member_history"))


MEMBER_JSON_STREAM_SQL = """
WITH o AS (SELECT line FROM member_files
           WHERE suffix(file_name, '.json') AND line <> '' AND json_valid(line) AND json_type(line) = 'OBJECT')
SELECT CASE WHEN json_type(line, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(line, '$.id') AS BIGINT) END AS id,
       CASE WHEN json_type(line, '$.name') = 'NULL' THEN NULL ELSE json_extract_string(line, '$.name') END AS name,
       CASE WHEN json_type(line, '$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(line, '$.age') AS INTEGER) END AS age
FROM o
"""

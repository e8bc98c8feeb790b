"""Score lines from a socket-like feed: parsing, enrichment from a static
subject table, stateless transforms, per-batch allow lists, and class
statistics by SQL over a stream.

A feed line ``name,subject_id,score`` is usable when it has at least three
fields and fields 2 and 3 are decimal integers once surrounding white
space is ignored; the name is field 1 as written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from flowyard.functions.parse import parse_int
from flowyard.plans.scores import parse_score_lines
from flowyard.session import fresh_path, unique_name
from flowyard.sources.tables import read_table, set_aside, stream_table
from flowyard.streaming import run
from flowyard.streaming.joins import enrich_from_static

PARSED_COLUMNS = ["seq", "name", "subject_id", "score"]


def parse_score_events(lines: DataFrame, with_flag: bool = False) -> DataFrame:
    """(seq, name, subject_id, score) of usable lines; a stream works too."""
    parts = F.split("line", ",", -1)
    subject = parse_int(F.get(parts, 1), "int")
    score = parse_int(F.get(parts, 2), "int")
    usable = (F.size(parts) >= 3) & subject.isNotNull() & score.isNotNull()
    parsed = lines.select("seq", F.get(parts, 0).alias("name"), subject.alias("subject_id"),
                          score.alias("score"), "line", F.coalesce(usable, F.lit(False)).alias("_usable"))
    if with_flag:
        return parsed
    return parsed.where("_usable").select(*PARSED_COLUMNS)


def score_events_parse(spark: SparkSession, data_dir: str, rejected: str | None = None) -> DataFrame:
    """Typed rows of usable score lines; the others are stored at ``rejected``."""
    lines = read_table(spark, data_dir, "score_events")
    flagged = parse_score_events(lines, with_flag=True)
    set_aside(flagged.where("NOT _usable").select("seq", "line"), "score_events", rejected)
    return flagged.where("_usable").select(*PARSED_COLUMNS)


SCORE_EVENTS_SQL = """
parsed AS (
  SELECT seq, string_split(line, ',')[1] AS name,
         TRY_CAST(regexp_extract(string_split(line, ',')[2], '^\\s*([+-]?[0-9]+)\\s*$', 1) AS INTEGER) AS subject_id,
         TRY_CAST(regexp_extract(string_split(line, ',')[3], '^\\s*([+-]?[0-9]+)\\s*$', 1) AS INTEGER) AS score
  FROM score_events WHERE len(string_split(line, ',')) >= 3),
usable AS (SELECT * FROM parsed WHERE subject_id IS NOT NULL AND score IS NOT NULL)
"""

SCORE_EVENTS_PARSE_SQL = "WITH " + SCORE_EVENTS_SQL + "SELECT seq, name, subject_id, score FROM usable"


def score_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_score_events(stream_table(spark, data_dir, "score_events"))


def score_subject_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream score lines left-joined to subject names; both keys kept."""
    scores = score_events_stream(spark, data_dir)
    subjects = read_table(spark, data_dir, "subjects").select(F.col("subject_id").alias("id"), "subject_name")
    joined = enrich_from_static(scores, subjects, scores["subject_id"] == subjects["id"], "left")
    out = joined.select(*PARSED_COLUMNS, "id", "subject_name")
    return run.run_to_result(out, "score_subject_enrich", fresh_path(spark, "score_subject_enrich"))


SCORE_SUBJECT_ENRICH_SQL = "WITH " + SCORE_EVENTS_SQL + """
SELECT u.seq, u.name, u.subject_id, u.score, s.subject_id AS id, s.subject_name
FROM usable u LEFT JOIN subjects s ON u.subject_id = s.subject_id
"""


def score_subject_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream score lines whose subject exists in the static table."""
    scores = score_events_stream(spark, data_dir)
    subjects = read_table(spark, data_dir, "subjects").select(F.col("subject_id").alias("id"))
    kept = enrich_from_static(scores, subjects, scores["subject_id"] == subjects["id"], "left_semi")
    return run.run_to_result(kept, "score_subject_semi", fresh_path(spark, "score_subject_semi"))


SCORE_SUBJECT_SEMI_SQL = "WITH " + SCORE_EVENTS_SQL + """
SELECT seq, name, subject_id, score FROM usable u WHERE u.subject_id IN (SELECT subject_id FROM subjects)
"""


def scale_scores(df: DataFrame) -> DataFrame:
    """Stateless table function: the score times one hundred; null where that doesn't fit."""
    return df.select("seq", "name", "subject_id", F.try_multiply("score", F.lit(100)).alias("score_x100"))


def scaled_scores_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled = score_events_stream(spark, data_dir).transform(scale_scores)
    return run.run_to_result(scaled, "scaled_scores_stream", fresh_path(spark, "scaled_scores_stream"))


SCALED_SCORES_STREAM_SQL = "WITH " + SCORE_EVENTS_SQL + """
SELECT seq, name, subject_id, score * 100 AS score_x100 FROM usable
"""


def stepped_allow_list(batch_id: int) -> Sequence[int]:
    """Subject ids allowed in a batch: 1 to 5 for the first five batches
    (ids 0..4), then 10 to 15."""
    return range(1, 6) if batch_id < 5 else range(10, 16)


def dynamic_filter_writer(path: str, allow_for: Callable[[int], Sequence[int]]):
    """``foreachBatch`` function that reloads the allow list for each batch
    and writes the batch's allowed rows to ``path/batch_id=N``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        allowed = list(allow_for(batch_id))
        batch.where(F.col("subject_id").isin(allowed)) \
            .write.mode("overwrite").parquet(f"{path}/{run.BATCH_COL}={batch_id}")
    return write


def stream_dynamic_filter(spark: SparkSession, data_dir: str,
                          allow_for: Callable[[int], Sequence[int]] = stepped_allow_list,
                          arrivals: int = 10) -> DataFrame:
    """Score lines kept by an allow list that is reloaded every micro-batch.

    The feed is replayed in ``arrivals`` micro-batches in its order of arrival.
    Returns the kept rows with the ``batch_id`` that admitted them.
    """
    base = fresh_path(spark, "stream_dynamic_filter")
    feed = read_table(spark, data_dir, "score_events")
    for _ in run.land_in_order(feed, "seq", f"{base}/landing", arrivals):
        stream = parse_score_events(spark.readStream.schema(feed.schema).parquet(f"{base}/landing"))
        run.drain(run.start(stream, "stream_dynamic_filter", f"{base}/checkpoint",
                            foreach_batch=dynamic_filter_writer(f"{base}/out", allow_for)))
    return run.read_batches(spark, f"{base}/out", stream.schema)


PASS_MARK = 60


def class_pass_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class, count and mean of scores at or above 60, by SQL on a stream.

    The CSV lines are parsed under the declared three-column layout, the
    stream is registered as a view and queried in SQL; the complete result
    is kept in a memory table named after the query while it runs (one row
    per class, so small).  Returns the final table.
    """
    lines = stream_table(spark, data_dir, "score_files")
    view = unique_name("score_lines")
    parse_score_lines(lines).createOrReplaceTempView(view)
    stats = spark.sql(
        f"SELECT class_name, count(1) AS cnt, avg(score) AS avg_score "
        f"FROM {view} WHERE score >= {PASS_MARK} GROUP BY class_name")
    q = run.start(stats, "class_pass_stats", f"{fresh_path(spark, 'class_pass_stats')}/checkpoint",
                  output_mode="complete", fmt="memory")
    run.drain(q)
    return spark.table(q.name)


CLASS_PASS_STATS_SQL = """
WITH scored AS (
  SELECT string_split(line, ',')[2] AS class_name,
         CASE WHEN regexp_full_match(coalesce(string_split(line, ',')[3], ''), '[+-]?[0-9]+')
              THEN TRY_CAST(string_split(line, ',')[3] AS INTEGER) END AS score
  FROM score_files WHERE line <> '')
SELECT class_name, count(*) AS cnt, avg(score) AS avg_score FROM scored WHERE score >= 60 GROUP BY class_name
"""

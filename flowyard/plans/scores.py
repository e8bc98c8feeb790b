"""Exam-score jobs over headerless ``student,class,score`` CSV lines.

Parsing (shared by every job here): empty lines are skipped, a line splits
on ``,``; field 1 is the student, field 2 the class and field 3 the score,
taken as written; a missing field is null and extra fields are ignored; a
score that is not an optional-sign decimal integer is null.  Out-of-range
scores are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from flowyard.functions.parse import field, fields, parse_int
from flowyard.operators.aggregates import group_sorted_list, key_stats, ungroup
from flowyard.operators.ranking import lowest_n_list, lowest_n_rows, top_n_per_group
from flowyard.operators.relational import all_pairs
from flowyard.session import fresh_path
from flowyard.sources.tables import read_table



def parse_score_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, student, class_name, score) per non-empty line."""
    parts = fields("line", ",")
    return (lines.where(F.col("line") != "")
                 .select("file_name", "line_no", parts.alias("_f"))
                 .select("file_name", "line_no",
                         field("_f", 0).alias("student"), field("_f", 1).alias("class_name"),
                         parse_int(field("_f", 2), trim=False).alias("score")))


def scored_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_score_lines(read_table(spark, data_dir, "score_files"))


def _with_scores(spark, data_dir) -> DataFrame:
    return scored_lines(spark, data_dir).where(F.col("score").isNotNull())


# DuckDB form of the parsing rule, shared by the SQL below.
SCORED_LINES_SQL = """
scored AS (
  SELECT file_name, line_no, string_split(line, ',')[1] AS student,
         string_split(line, ',')[2] AS class_name,
         CASE WHEN regexp_full_match(coalesce(string_split(line, ',')[3], ''), '[+-]?[0-9]+')
              THEN TRY_CAST(string_split(line, ',')[3] AS INTEGER) END AS score
  FROM score_files WHERE line <> '')
"""


def student_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student: total, max, min, count, truncated and exact mean."""
    s = key_stats(_with_scores(spark, data_dir), "student", "score")
    return s.select("student", "total", F.col("max_value").alias("max_score"),
                    F.col("min_value").alias("min_score"), "n", "int_mean", "mean")


STUDENT_SCORE_STATS_SQL = "WITH " + SCORED_LINES_SQL + """
SELECT student, sum(score)::BIGINT AS total, max(score) AS max_score, min(score) AS min_score,
       count(score) AS n, CAST(trunc(sum(score) / count(score)) AS BIGINT) AS int_mean,
       sum(score) / count(score) AS mean
FROM scored WHERE score IS NOT NULL GROUP BY student
"""


def lowest_two_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's two lowest scores as rows with pos 1 and 2."""
    return lowest_n_rows(_with_scores(spark, data_dir), "student", "score", 2, "pos")


LOWEST_TWO_SCORES_SQL = "WITH " + SCORED_LINES_SQL + """
SELECT student, CAST(pos AS INTEGER) AS pos, score FROM (
  SELECT student, score, row_number() OVER (PARTITION BY student ORDER BY score) AS pos
  FROM scored WHERE score IS NOT NULL) WHERE pos <= 2
"""


def lowest_two_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's two lowest scores as an ascending list."""
    return lowest_n_list(_with_scores(spark, data_dir), "student", "score", 2, "scores")


LOWEST_TWO_LIST_SQL = "WITH " + SCORED_LINES_SQL + """
SELECT student, list(score ORDER BY score) AS scores FROM (
  SELECT student, score, row_number() OVER (PARTITION BY student ORDER BY score) AS pos
  FROM scored WHERE score IS NOT NULL) WHERE pos <= 2 GROUP BY student
"""


def student_score_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of a student's scores, repeats kept, in one ascending list."""
    return group_sorted_list(_with_scores(spark, data_dir), "student", "score", "scores")


STUDENT_SCORE_LISTS_SQL = "WITH " + SCORED_LINES_SQL + """
SELECT student, list(score ORDER BY score) AS scores FROM scored WHERE score IS NOT NULL GROUP BY student
"""


def student_score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score lists expanded back to one (student, score) row per element."""
    return ungroup(student_score_lists(spark, data_dir), "student", "scores", "score")


STUDENT_SCORE_ROWS_SQL = "WITH " + SCORED_LINES_SQL + """
SELECT student, score FROM scored WHERE score IS NOT NULL
"""


def class_top_students(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Per class, the ``n`` students with the highest mean score.

    Means are computed per (class, student) first; the ranking then sorts
    one row per student, never the raw lines of a class.
    """
    means = (_with_scores(spark, data_dir).groupBy("class_name", "student")
             .agg(F.avg("score").alias("mean"), F.count("score").alias("n")))
    ranked = top_n_per_group(means, ["class_name"], [F.desc("mean"), F.asc("student")], n)
    return ranked.select("class_name", "rank", "student", "mean", "n")


CLASS_TOP_STUDENTS_SQL = "WITH " + SCORED_LINES_SQL + """
SELECT class_name, CAST(rank AS INTEGER) AS rank, student, mean, n FROM (
  SELECT class_name, student, mean, n,
         row_number() OVER (PARTITION BY class_name ORDER BY mean DESC, student) AS rank
  FROM (SELECT class_name, student, avg(score) AS mean, count(score) AS n
        FROM scored WHERE score IS NOT NULL GROUP BY class_name, student))
WHERE rank <= 3
"""


def subject_class_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (subject, class) pair for a planning grid.

    Classes are the distinct non-null class names of the score lines.
    """
    classes = scored_lines(spark, data_dir).where(F.col("class_name").isNotNull()) \
        .select("class_name").distinct()
    subjects = read_table(spark, data_dir, "subjects")
    return all_pairs(classes, subjects) \
        .select("subject_id", "subject_name", "class_name")


SUBJECT_CLASS_PAIRS_SQL = "WITH " + SCORED_LINES_SQL + """
SELECT s.subject_id, s.subject_name, c.class_name
FROM subjects s CROSS JOIN (SELECT DISTINCT class_name FROM scored WHERE class_name IS NOT NULL) c
"""


# -- validated ingest ---------------------------------------------------------

def validate_score_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits non-empty lines into valid rows and quarantined lines.

    A line is valid with exactly three fields, a non-empty student and
    class, and a score written as plain digits from 0 to 100.
    """
    parts = F.split("line", ",", -1)
    score = parse_int(F.get(parts, 2), trim=False, signed=False)
    checked = (lines.where(F.col("line") != "")
                    .select("file_name", "line_no", "line",
                            F.get(parts, 0).alias("student"), F.get(parts, 1).alias("class_name"),
                            score.alias("score"),
                            ((F.size(parts) == 3) & (F.get(parts, 0) != "") & (F.get(parts, 1) != "")
                             & score.between(0, 100)).alias("_ok")))
    ok = F.coalesce(F.col("_ok"), F.lit(False))
    valid = checked.where(ok).select("file_name", "line_no", "student", "class_name", "score")
    bad = checked.where(~ok).select("file_name", "line_no", "line")
    return valid, bad


def ingest_score_files(lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Writes valid rows to ``table`` and invalid lines to ``quarantine``."""
    spark = lines.sparkSession
    valid, bad = validate_score_lines(lines)
    valid.write.mode("overwrite").parquet(table)
    bad.write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(table)


def score_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    base = fresh_path(spark, "score_files_ingest")
    return ingest_score_files(read_table(spark, data_dir, "score_files"),
                              f"{base}/scores", f"{base}/quarantine")


SCORE_FILES_INGEST_SQL = """
SELECT file_name, line_no, string_split(line, ',')[1] AS student, string_split(line, ',')[2] AS class_name,
       CAST(string_split(line, ',')[3] AS INTEGER) AS score
FROM score_files
WHERE line <> '' AND len(string_split(line, ',')) = 3
  AND string_split(line, ',')[1] <> '' AND string_split(line, ',')[2] <> ''
  AND regexp_full_match(string_split(line, ',')[3], '[0-9]+')
  AND TRY_CAST(string_split(line, ',')[3] AS INTEGER) BETWEEN 0 AND 100
"""

"""Enrolment and grade tables: keyed joins, co-grouping and means.

Both feeds are keyed by ``person_id``.  Joins are many to many; Spark
broadcasts a side only when its estimated size is under the broadcast
threshold, otherwise it shuffles both sides on ``person_id`` and adaptive
execution splits a skewed key's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from flowyard.operators.aggregates import sum_count_mean
from flowyard.operators.relational import cogroup, equi_join
from flowyard.sources.tables import read_table


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    enrol = read_table(spark, data_dir, "enrol_feed").select(
        "person_id", F.col("arrival_seq").alias("enrol_seq"), "age")
    grade = read_table(spark, data_dir, "grade_feed").select(
        "person_id", F.col("arrival_seq").alias("grade_seq"), "score")
    return enrol, grade


def enrol_grade_join(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    """Enrolments joined to grades on person id (``how``: inner/left/right/full)."""
    enrol, grade = _sides(spark, data_dir)
    return equi_join(enrol, grade, "person_id", how).select(
        "person_id", "enrol_seq", "age", "grade_seq", "score")


def enrol_grade_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrol_grade_join(spark, data_dir, "inner")


def enrol_grade_left(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrol_grade_join(spark, data_dir, "left")


def enrol_grade_right(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrol_grade_join(spark, data_dir, "right")


def enrol_grade_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrol_grade_join(spark, data_dir, "full")


def _join_sql(kind: str) -> str:
    return f"""
SELECT coalesce(e.person_id, g.person_id) AS person_id, e.arrival_seq AS enrol_seq, e.age,
       g.arrival_seq AS grade_seq, g.score
FROM enrol_feed e {kind} JOIN grade_feed g ON e.person_id = g.person_id
"""


ENROL_GRADE_INNER_SQL = _join_sql("INNER")
ENROL_GRADE_LEFT_SQL = _join_sql("LEFT")
ENROL_GRADE_RIGHT_SQL = _join_sql("RIGHT")
ENROL_GRADE_FULL_SQL = _join_sql("FULL")


def enrol_grade_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person, all enrolment ages and all grade scores as sorted lists."""
    enrol = read_table(spark, data_dir, "enrol_feed")
    grade = read_table(spark, data_dir, "grade_feed")
    return cogroup(enrol, grade, "person_id", "age", "score", "ages", "scores")


ENROL_GRADE_COGROUP_SQL = """
WITH a AS (SELECT person_id, list(age ORDER BY age NULLS FIRST) AS ages FROM enrol_feed GROUP BY person_id),
     b AS (SELECT person_id, list(score ORDER BY score NULLS FIRST) AS scores FROM grade_feed GROUP BY person_id)
SELECT coalesce(a.person_id, b.person_id) AS person_id, coalesce(a.ages, []::INTEGER[]) AS ages,
       coalesce(b.scores, []::INTEGER[]) AS scores
FROM a FULL JOIN b ON a.person_id = b.person_id
"""


def person_mean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean grade per person with its sum and count."""
    grade = read_table(spark, data_dir, "grade_feed")
    return sum_count_mean(grade, "person_id", "score").select(
        "person_id", "total", "n", "int_mean", "mean")


PERSON_MEAN_SCORE_SQL = """
SELECT person_id, sum(score)::BIGINT AS total, count(score) AS n,
       CAST(trunc(sum(score) / count(score)) AS BIGINT) AS int_mean, sum(score) / count(score) AS mean
FROM grade_feed WHERE score IS NOT NULL GROUP BY person_id
"""

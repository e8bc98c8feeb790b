"""How well subjects are scored once the strength of their students is allowed for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from flowyard.operators.graph import connected_components
from flowyard.plans.score_events import parse_score_events
from flowyard.sources.tables import read_table, store


def _beyond_students(cells: DataFrame, amount: Column) -> DataFrame:
    """(subject_id, rest): per subject, the part of ``amount`` that its students' means leave open."""
    student = Window.partitionBy("name")
    mean = F.sum("amount").over(student) / F.sum("n").over(student)
    return cells.withColumn("amount", amount).select("subject_id", (F.col("amount") - F.col("n") * mean).alias("rest")) \
        .groupBy("subject_id").agg(F.sum("rest").alias("rest"))


def additive_levels(scores: DataFrame, max_error: float = 1e-8) -> DataFrame:
    """(subject_id, scores, mean_score, level) from (name, subject_id, score).

    Explains each score as strength of the student plus level of the subject, with
    the smallest sum of squared errors.  Within subjects connected by common
    students the mean level over all scores equals the mean score.

    Levels come from the conjugate gradient method: each turn reads the sums per
    student and subject once, and all that it carries over is a stored row per
    subject.  It ends when the errors still to be explained are under
    ``max_error`` of the scores.
    """
    cells = store(scores.groupBy("name", "subject_id").agg(F.count(F.lit(1)).alias("n"), F.sum("score").cast("double").alias("total")),
                  "subject_levels")
    subjects = store(cells.groupBy("subject_id").agg(F.sum("n").alias("scores"), F.sum("total").alias("sum")), "subject_levels")

    def left_open(state: DataFrame, amount: Column) -> DataFrame:
        return state.join(_beyond_students(cells.join(state, "subject_id"), amount), "subject_id")

    start = subjects.withColumn("level", F.col("sum") / F.col("scores"))
    state = store(left_open(start, F.col("total") - F.col("n") * F.col("level"))
                  .withColumn("step", F.col("rest") / F.col("scores")).withColumnRenamed("rest", "error"), "subject_levels")
    size = F.sum(F.col("error") ** 2 / F.col("scores"))
    error, whole = state.agg(size, F.sum(F.col("sum") ** 2 / F.col("scores"))).first()
    while error and error > max_error ** 2 * whole:
        state = store(left_open(state, F.col("n") * F.col("step")), "subject_levels")
        length = error / state.agg(F.sum(F.col("step") * F.col("rest"))).first()[0]
        state = state.withColumns({"level": F.col("level") + length * F.col("step"), "error": F.col("error") - length * F.col("rest")})
        before, error = error, state.agg(size).first()[0]
        state = state.withColumn("step", F.col("error") / F.col("scores") + error / before * F.col("step")).drop("rest")

    links = cells.select(F.min("subject_id").over(Window.partitionBy("name")).alias("a"), F.col("subject_id").alias("b"))
    groups = connected_components(links.distinct()).withColumnRenamed("node", "subject_id")
    group = Window.partitionBy(F.coalesce("component", "subject_id"))
    shift = F.sum(F.col("sum") - F.col("scores") * F.col("level")).over(group) / F.sum("scores").over(group)
    return state.join(groups, "subject_id", "left").select(
        "subject_id", "scores", (F.col("sum") / F.col("scores")).alias("mean_score"), (F.col("level") + shift).alias("level"))


def fair_subject_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subject of the score lines with its plain mean and its level among equally strong students."""
    levels = additive_levels(parse_score_events(read_table(spark, data_dir, "score_events")))
    names = read_table(spark, data_dir, "subjects")
    return levels.join(names, "subject_id", "left").select(
        F.col("subject_id").cast("int").alias("subject_id"), "subject_name", "scores", "mean_score", "level")

"""Daily temperature readings: monthly hottest days, sorted readings, and a forecast."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from flowyard.functions.parse import date_parts
from flowyard.operators.ranking import sort_desc, top_n_per_group
from flowyard.sources.tables import read_table, store


def usable_readings(readings: DataFrame) -> DataFrame:
    """(year, month, day, temp) of readings with a parsable date and a temp.

    Dates split on ``-`` into three integers; padding and surrounding white
    space are allowed and no calendar check is made.  Dates are parsed only
    where there is a temp, which also keeps Spark from moving the parsing
    below an aggregate that gives the temp.
    """
    y, m, d = (F.when(F.col("temp").isNotNull(), part) for part in date_parts("reading_date"))
    parsed = readings.select(y.alias("year"), m.alias("month"), d.alias("day"), "temp")
    return parsed.where(F.col("year").isNotNull() & F.col("month").isNotNull()
                        & F.col("day").isNotNull() & F.col("temp").isNotNull())


def monthly_hottest_days(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Per (year, month), the ``n`` hottest distinct days at their daily maximum.

    Readings are reduced to one maximum per date text, so that each text is
    parsed once, then to one per day, so that a month ranks few rows.
    """
    readings = read_table(spark, data_dir, "temp_readings").groupBy("reading_date").agg(F.max("temp").alias("temp"))
    daily = usable_readings(readings).groupBy("year", "month", "day").agg(F.max("temp").alias("max_temp"))
    ranked = top_n_per_group(daily, ["year", "month"], [F.desc("max_temp"), F.asc("day")], n)
    return ranked.select("year", "month", "rank", "day", "max_temp")


USABLE_READINGS_SQL = """
parts AS (SELECT string_split(reading_date, '-') AS p, temp FROM temp_readings
          WHERE reading_date IS NOT NULL AND temp IS NOT NULL),
usable AS (
  SELECT TRY_CAST(regexp_extract(p[1], '^\\s*([+-]?[0-9]+)\\s*$', 1) AS INTEGER) AS year,
         TRY_CAST(regexp_extract(p[2], '^\\s*([+-]?[0-9]+)\\s*$', 1) AS INTEGER) AS month,
         TRY_CAST(regexp_extract(p[3], '^\\s*([+-]?[0-9]+)\\s*$', 1) AS INTEGER) AS day, temp
  FROM parts WHERE len(p) = 3),
readings AS (SELECT * FROM usable WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL)
"""

MONTHLY_HOTTEST_DAYS_SQL = "WITH " + USABLE_READINGS_SQL + """
SELECT year, month, CAST(rank AS INTEGER) AS rank, day, max_temp FROM (
  SELECT year, month, day, max_temp,
         row_number() OVER (PARTITION BY year, month ORDER BY max_temp DESC, day) AS rank
  FROM (SELECT year, month, day, max(temp) AS max_temp FROM readings GROUP BY year, month, day))
WHERE rank <= 2
"""


def readings_sorted_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable reading sorted by year, month and temperature, descending."""
    r = usable_readings(read_table(spark, data_dir, "temp_readings"))
    return sort_desc(r.select("year", "month", "day", "temp"), ["year", "month", "temp"])


READINGS_SORTED_DESC_SQL = "WITH " + USABLE_READINGS_SQL + """
SELECT year, month, day, temp FROM readings ORDER BY year DESC, month DESC, temp DESC
"""


LEARN_UNTIL = "2020-01-01"
_HARMONICS = 3
# The weight, in readings, of the assumption that there is no season; it keeps a
# forecast from few or one-sided readings near their mean.
_CAUTION = 3.0


def calendar_day(c) -> Column:
    """The date of a ``y-m-d`` text with optional padding and white space around
    it, or null when there is no such day."""
    text = F.trim(F.regexp_replace(c, r"\A\s+|\s+\z", ""))
    return F.when(text.rlike(r"\A[0-9]+-[0-9]{1,2}-[0-9]{1,2}\z"), text.try_cast("date"))


def season(day) -> list[Column]:
    """The place of a day in the year as sines and cosines, after a constant."""
    angle = F.dayofyear(day) * (2 * math.pi / 365.25)
    return [F.lit(1.0)] + [f(k * angle) for k in range(1, _HARMONICS + 1) for f in (F.sin, F.cos)]


def learn_season(daily: DataFrame) -> np.ndarray | None:
    """Weights of ``season`` that fit the readings of (day, readings, total) best.

    Spark adds up the products of all terms; only their sums, one for each pair
    of terms, reach the driver.
    """
    terms = season("day")
    pairs = [(i, j) for i in range(len(terms)) for j in range(i + 1)]
    sums = daily.agg(*[F.sum(terms[i] * terms[j] * F.col("readings")) for i, j in pairs],
                     *[F.sum(t * F.col("total")) for t in terms]).first()
    if sums[0] is None:
        return None
    products = np.zeros((len(terms),) * 2)
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value
    products += np.diag([0.0] + [_CAUTION] * (len(terms) - 1))
    return np.linalg.solve(products, np.array(sums[len(pairs):], float))


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every day with readings from 2020 on, their mean beside the one expected
    from the yearly course of earlier readings."""
    readings = read_table(spark, data_dir, "temp_readings").where("temp IS NOT NULL").groupBy("reading_date") \
        .agg(F.count(F.lit(1)).alias("readings"), F.sum("temp").alias("total"))
    daily = store(readings.groupBy(calendar_day("reading_date").alias("day")).agg(
        F.sum("readings").alias("readings"), F.sum("total").alias("total")).where("day IS NOT NULL"), "temperature_forecast")
    weights = learn_season(daily.where(F.col("day") < LEARN_UNTIL))
    predicted = F.lit(None).cast("double")
    if weights is not None:
        predicted = sum((t * float(w) for t, w in zip(season("day"), weights)), F.lit(0.0))
    return daily.where(F.col("day") >= LEARN_UNTIL).select(
        "day", "readings", (F.col("total") / F.col("readings")).alias("mean_temp"), predicted.alias("predicted"))

"""Purchases in the access log: where buyers came from, and who will buy next.

Users are rows with a user id that is neither null nor empty; sites are compared
exactly as stored.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from flowyard.operators.ordering import with_neighbours, with_next_known
from flowyard.plans.sites import DAY_MS, HOUR_MS, known_users
from flowyard.session import store_model
from flowyard.sources.tables import read_table, store


# -- sources ----------------------------------------------------------------------

def last_other_site(log: DataFrame) -> DataFrame:
    """(user_id, site, epoch_ms, source_site) per distinct purchase: the other site
    that its user viewed last before it; of several at that moment the first by name.

    A user's views are ordered backwards in time, then by site.  Behind a purchase
    come the site viewed last and the one before the user's latest change of site;
    at least one of them isn't the site of the purchase.
    """
    log = known_users(log).select("user_id", (-F.col("epoch_ms")).alias("back"), "site", "action")
    hour = F.floor(F.col("back") / HOUR_MS)
    views = log.where("action = 'View'").select("user_id", "back", "site").distinct()
    views = with_neighbours(views, ["user_id"], ["back", "site"], hour, ["site"]).select(
        "user_id", "back", F.lit(False).alias("bought"), "site", F.col("site").alias("viewed"),
        F.when(F.col("after.site") != F.col("site"), F.col("after.site")).alias("changed"))
    purchases = log.where("action = 'Buy'").select("user_id", "back", F.lit(True).alias("bought"), "site").distinct()
    # At the same moment views stand before the purchase, so they don't count as earlier.
    rows = with_next_known(views.unionByName(purchases, allowMissingColumns=True), ["user_id"], ["back", "bought", "site"], hour,
                           ["viewed", "changed"])
    source = F.when(F.col("next_viewed") != F.col("site"), F.col("next_viewed")).otherwise(F.col("next_changed"))
    return rows.where("bought").select("user_id", "site", (-F.col("back")).alias("epoch_ms"), source.alias("source_site"))


def purchase_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every site the other sites that its buyers had viewed last, with their
    number of purchases and share of the site's; null where there was no such view."""
    counts = last_other_site(read_table(spark, data_dir, "access_log")).groupBy("site", "source_site") \
        .agg(F.count(F.lit(1)).alias("purchases"))
    return counts.withColumn("share", F.col("purchases") / F.sum("purchases").over(Window.partitionBy("site")))


PURCHASE_SOURCES_SQL = """
WITH v AS (SELECT DISTINCT user_id, site, epoch_ms FROM access_log WHERE user_id <> '' AND action = 'View'),
b AS (SELECT DISTINCT user_id, site, epoch_ms FROM access_log WHERE user_id <> '' AND action = 'Buy'),
s AS (SELECT b.site, v.site AS source_site,
             row_number() OVER (PARTITION BY b.user_id, b.site, b.epoch_ms ORDER BY v.epoch_ms DESC NULLS LAST, v.site) AS n
      FROM b LEFT JOIN v ON v.user_id = b.user_id AND v.site <> b.site AND v.epoch_ms < b.epoch_ms)
SELECT site, source_site, count(*) AS purchases, count(*) / sum(count(*)) OVER (PARTITION BY site) AS share
FROM s WHERE n = 1 GROUP BY site, source_site
"""


# -- forecast ---------------------------------------------------------------------

WEEK_MS = 7 * DAY_MS
FORECAST_FROM_MS = 1_750_636_800_000  # 2025-06-23 00:00 UTC
_SIGNS = ["requests", "purchases", "recent"]


def _activity(at_ms: int) -> Column:
    """What a user did in the two weeks before a moment, and whether they bought in the week after it."""
    def rows(start: int, end: int, more: Column = F.lit(True)) -> Column:
        return F.count_if((F.col("epoch_ms") >= at_ms + start * WEEK_MS) & (F.col("epoch_ms") < at_ms + end * WEEK_MS) & more)

    buys = F.coalesce(F.col("action") == "Buy", F.lit(False))
    return F.struct(F.log1p(rows(-2, 0)).alias("requests"), F.log1p(rows(-2, 0, buys)).alias("purchases"),
                    F.log1p(rows(-1, 0)).alias("recent"), (rows(0, 1, buys) > 0).alias("bought"))


def purchase_forecast(spark: SparkSession, data_dir: str, from_ms: int = FORECAST_FROM_MS) -> DataFrame:
    """Every user seen before ``from_ms`` with the chance that they buy in the week
    from then on, and whether they did.

    A logistic regression learns from the week before ``from_ms`` how purchases
    follow from the activity of the two weeks before it.  Two imagined users
    without activity, one of whom buys, keep it defined where nobody or
    everybody bought.
    """
    log = known_users(read_table(spark, data_dir, "access_log"))
    users = store(log.groupBy("user_id").agg(F.min("epoch_ms").alias("first_ms"), _activity(from_ms - WEEK_MS).alias("learn"),
                                             _activity(from_ms).alias("now")), "purchase_forecast")
    imagined = spark.range(2).select(*[F.lit(0.0).alias(c) for c in _SIGNS], (F.col("id") == 1).alias("bought"))
    examples = users.where(F.col("first_ms") < from_ms - WEEK_MS).select("learn.*").unionByName(imagined)
    signs = VectorAssembler(inputCols=_SIGNS, outputCol="signs")
    model = LogisticRegression(featuresCol="signs", labelCol="label", probabilityCol="chances") \
        .fit(signs.transform(examples.withColumn("label", F.col("bought").cast("double"))))
    forecast = store_model(spark, model, "purchase_forecast") \
        .transform(signs.transform(users.where(F.col("first_ms") < from_ms).select("user_id", "now.*")))
    return forecast.select("user_id", vector_to_array("chances")[1].alias("probability"), "bought")

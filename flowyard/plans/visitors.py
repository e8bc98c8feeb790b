"""Visitors of the access log: their sessions by day, retention, households,
peaks, abandoned carts, and a cube of all subtotals.

A visitor is an address; a user is a user id that is neither null nor empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from flowyard.operators.graph import connected_components
from flowyard.operators.ordering import with_neighbours
from flowyard.operators.sessions import gap_sessions, tasks_for
from flowyard.plans.sites import DAY_MS, HOUR_MS, known_users
from flowyard.session import fresh_path
from flowyard.sources.tables import read_table, store, stream_table
from flowyard.streaming import run

SESSION_GAP_MS = HOUR_MS // 2


def utc_day(ms: str) -> Column:
    return F.date_from_unix_date(F.floor(F.col(ms) / DAY_MS).cast("int"))


def site_sessions_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per address and day of their first request, with percentiles of their duration.

    Sessions start more than 30 minutes apart, so a day has fewer than 48 to sort.
    """
    sessions = gap_sessions(read_table(spark, data_dir, "access_log").select("ip", "epoch_ms"), "ip", "epoch_ms", SESSION_GAP_MS)
    daily = sessions.groupBy("ip", utc_day("start_ms").alias("day")).agg(
        F.sort_array(F.collect_list(F.col("last_ms") - F.col("start_ms"))).alias("durations"))
    return daily.select("ip", "day", F.size("durations").cast("bigint").alias("sessions"), *[
        F.expr(f"durations[int((size(durations) * {p} + 99) div 100) - 1]").alias(f"p{p}_ms") for p in (50, 90, 99)])


SITE_SESSIONS_PER_DAY_SQL = """
WITH o AS (SELECT ip, epoch_ms, coalesce(epoch_ms > lag(epoch_ms) OVER (PARTITION BY ip ORDER BY epoch_ms) + 1800000, true) AS opens
           FROM access_log),
n AS (SELECT ip, epoch_ms, sum(opens::INT) OVER (PARTITION BY ip ORDER BY epoch_ms RANGE UNBOUNDED PRECEDING) AS s FROM o),
s AS (SELECT ip, min(epoch_ms) AS a, max(epoch_ms) - min(epoch_ms) AS d FROM n GROUP BY ip, s)
SELECT ip, CAST(make_timestamp(a * 1000) AS DATE) AS day, count(*) AS sessions, quantile_disc(d, 0.5) AS p50_ms,
       quantile_disc(d, 0.9) AS p90_ms, quantile_disc(d, 0.99) AS p99_ms
FROM s GROUP BY 1, 2
"""


def visitor_retention_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week of first activity, how many of its users were active in each later week.

    A user is reduced to the weeks of their activity before anything is shuffled.
    """
    week = F.floor((F.floor(F.col("epoch_ms") / DAY_MS) + 3) / 7)  # the epoch was a Thursday
    users = known_users(read_table(spark, data_dir, "access_log")).groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    active = users.select(F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week"))
    counts = active.groupBy("cohort", (F.col("week") - F.col("cohort")).cast("int").alias("weeks_later")).agg(F.count(F.lit(1)).alias("users"))
    first = F.max(F.when(F.col("weeks_later") == 0, F.col("users"))).over(Window.partitionBy("cohort"))
    return counts.select(F.date_from_unix_date((F.col("cohort") * 7 - 3).cast("int")).alias("cohort_week"), "weeks_later",
                         first.alias("cohort_users"), "users", (F.col("users") / first).alias("share"))


VISITOR_RETENTION_WEEKS_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', make_timestamp(epoch_ms * 1000)) AS DATE) AS w
           FROM access_log WHERE user_id <> ''),
c AS (SELECT user_id, min(w) AS cohort_week FROM a GROUP BY user_id),
n AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST((w - cohort_week) // 7 AS INTEGER) AS weeks_later, cohort_users, count(*) AS users, count(*) / cohort_users AS share
FROM a JOIN c USING (user_id) JOIN n USING (cohort_week) GROUP BY cohort_week, w, cohort_users
"""


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct addresses by day, region and site, with all subtotals.

    Rows are first counted per group and address.  Each level then has one row per
    address and group, which are counted where they lie, so that the grand
    total doesn't gather all addresses in one task.  Levels are added up one by
    one, so that a task holds the groups of one level at a time.
    """
    parts = ["day", "region", "site"]
    log = read_table(spark, data_dir, "access_log").select(utc_day("epoch_ms").alias("day"), "region", "site", "ip")
    counts = store(log.groupBy(*parts, "ip").agg(F.count(F.lit(1)).alias("n")), "traffic_cube")

    def level(split: list[str]) -> DataFrame:
        by_ip = counts.groupBy(*split, "ip").agg(F.sum("n").alias("n"))
        groups = by_ip.groupBy(*split).agg(F.sum("n").alias("pv"), F.count(F.lit(1)).alias("visitors")).where("pv > 0")
        return groups.select(*[c for p in parts for c in (
            F.lit(p not in split).alias(f"all_{p}s"),
            (F.col(p) if p in split else F.lit(None).cast(counts.schema[p].dataType)).alias(p))], "pv", "visitors")

    return reduce(DataFrame.unionByName, [level([p for i, p in enumerate(parts) if k >> i & 1]) for k in range(8)])


TRAFFIC_CUBE_SQL = """
WITH r AS (SELECT CAST(make_timestamp(epoch_ms * 1000) AS DATE) AS day, region, site, ip FROM access_log)
SELECT grouping(day) = 1 AS all_days, day, grouping(region) = 1 AS all_regions, region, grouping(site) = 1 AS all_sites, site,
       count(*) AS pv, count(DISTINCT ip) AS visitors
FROM r GROUP BY CUBE (day, region, site)
"""


def visitors_online_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hour the most addresses online at once, and since when.

    A request keeps its address online for 30 minutes.  Comings and goings are
    added up per hour first; only these sums are ordered over the whole log.  Moments
    and hours are dealt out to more tasks the more requests there are.
    """
    log = read_table(spark, data_dir, "access_log").select("ip", "epoch_ms")
    tasks = tasks_for(log)
    sessions = gap_sessions(log, "ip", "epoch_ms", SESSION_GAP_MS)
    changes = sessions.select(F.explode(F.array(
        F.struct(F.col("start_ms").alias("at"), F.lit(1).alias("by")),
        F.struct((F.col("last_ms") + SESSION_GAP_MS).alias("at"), F.lit(-1).alias("by")))).alias("c")).select("c.*")
    changes = store(changes.repartition(tasks, "at").groupBy("at").agg(F.sum("by").alias("by")).withColumn("hour", F.floor(F.col("at") / HOUR_MS)),
                    "visitors_online_peak")
    order = Window.orderBy("hour")
    hours = changes.groupBy("hour").agg(F.sum("by").alias("by")).select(
        "hour", F.sum("by").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("after"), "by",
        F.coalesce(F.lead("hour").over(order), F.col("hour") + 1).alias("until"))
    # An hour starts with those online before it; hours without any change keep them.
    starts = hours.select(F.explode(F.sequence("hour", F.col("until") - 1)).alias("h"), "hour", "after", "by").select(
        F.col("h").alias("hour"), F.when(F.col("h") == F.col("hour"), F.col("after") - F.col("by")).otherwise(F.col("after")).alias("by"))
    points = changes.select("hour", "at", "by").unionByName(starts.withColumn("at", F.col("hour") * HOUR_MS)).repartition(tasks, "hour")
    online = F.sum("by").over(Window.partitionBy("hour").orderBy("at"))  # rows of the same moment count together
    peaks = points.select("hour", F.struct(online.alias("n"), (-F.col("at")).alias("earliest")).alias("moment")) \
        .groupBy("hour").agg(F.max("moment").alias("m")).where("m.n > 0")
    return peaks.select(F.timestamp_millis(F.col("hour") * HOUR_MS).alias("hour_start"), F.col("m.n").alias("peak"),
                        F.timestamp_millis(-F.col("m.earliest")).alias("peak_ts"))


def visitor_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user with their household: users who share private addresses, also over others.

    An address of two or three users is private; one of more users links nobody.
    """
    seen = store(known_users(read_table(spark, data_dir, "access_log")).select("ip", "user_id").distinct(), "visitor_households")
    private = seen.groupBy("ip").agg(F.count(F.lit(1)).alias("n"), F.min("user_id").alias("a")).where("n IN (2, 3)")
    links = seen.join(private, "ip").where("user_id != a").select("a", F.col("user_id").alias("b"))
    groups = connected_components(links)
    users = seen.select("user_id").distinct().join(groups.withColumnRenamed("node", "user_id"), "user_id", "left") \
        .select("user_id", F.coalesce("component", "user_id").alias("household"))
    return users.join(users.groupBy("household").agg(F.count(F.lit(1)).alias("members")), "household").select("user_id", "household", "members")


# -- carts ------------------------------------------------------------------------

def abandoned_carts(log: DataFrame, base: str) -> DataFrame:
    """(user_id, site, cart_ts, due_ts) of carts followed by neither a purchase nor
    another cart of the user on the site for a day, from a stream of log rows.

    Each batch stores its carts and purchases once and the latest time it saw.
    Whatever comes late is there when the reminders are drawn up, so they don't
    depend on how the stream was cut.
    """
    spark = log.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        steps = known_users(batch).where(F.col("action").isin("Cart", "Buy")).select("user_id", "site", "epoch_ms", "action").distinct()
        steps.write.mode("overwrite").parquet(f"{base}/steps/{run.BATCH_COL}={batch_id}")
        batch.agg(F.max("epoch_ms").alias("latest")).write.mode("overwrite").parquet(f"{base}/latest/{run.BATCH_COL}={batch_id}")

    run.drain(run.start(log, "cart_reminders", f"{base}/checkpoint", foreach_batch=write))
    latest = run.read_folder(spark, f"{base}/latest", "latest bigint").agg(F.max("latest")).first()[0] or 0
    steps = run.read_folder(spark, f"{base}/steps", "user_id string, site string, epoch_ms bigint, action string").distinct()
    # At the same time a purchase comes after a cart, as it takes the reminder back.
    steps = store(steps.withColumn("buys", F.col("action") == "Buy"), "cart_reminders")
    ordered = with_neighbours(steps, ["user_id", "site"], ["epoch_ms", "buys"], F.floor(F.col("epoch_ms") / DAY_MS), ["epoch_ms"])
    due = F.col("epoch_ms") + DAY_MS
    left = ordered.where(~F.col("buys") & (due <= latest) & F.coalesce(F.col("after.epoch_ms") > due, F.lit(True)))
    return left.select("user_id", "site", F.timestamp_millis("epoch_ms").alias("cart_ts"), F.timestamp_millis(due).alias("due_ts"))


def cart_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts that their user left for 24 hours without buying."""
    log = stream_table(spark, data_dir, "access_log").select("user_id", "site", "epoch_ms", "action")
    return abandoned_carts(log, fresh_path(spark, "cart_reminders"))


CART_REMINDERS_SQL = """
WITH s AS (SELECT DISTINCT user_id, site, epoch_ms AS t, action FROM access_log WHERE user_id <> '' AND action IN ('Cart', 'Buy'))
SELECT user_id, site, make_timestamp(t * 1000) AS cart_ts, make_timestamp((t + 86400000) * 1000) AS due_ts FROM s
WHERE action = 'Cart' AND t + 86400000 <= (SELECT max(epoch_ms) FROM access_log)
  AND NOT EXISTS (SELECT 1 FROM s o WHERE o.user_id = s.user_id AND o.site = s.site AND o.t <= s.t + 86400000
                  AND (o.t > s.t OR o.t = s.t AND o.action = 'Buy'))
"""

"""Web-traffic jobs over the access log.

The log is large and skewed: one proxy address and one site each carry
about a tenth of all rows.  Every job here is a single scan with pushed-down
filters and pruned columns, followed by aggregates that combine map-side
before the shuffle, so a hot key costs one partial row per task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from flowyard.operators.partitions import (
    cluster_and_sort, coalesce_partitions, observe_counters, partition_profile as profile,
    rebalance, sample_rows, tasks_for_size,
)
from flowyard.operators.ranking import top_k, top_n_per_group
from flowyard.operators.relational import bag_subtract
from flowyard.operators.sessions import gap_sessions
from flowyard.session import fresh_path
from flowyard.sources.tables import ACCESS_LOG_COLUMNS, SCHEMAS, read_table, store

SAMPLE_SEED = 42
SESSION_GAP_MS = 30 * 60 * 1000
# Relative standard deviation of the distinct-visitor sketch: about 1 %
# typical error, with a fixed-size sketch per group.
VISITOR_SKETCH_RSD = 0.01


def access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log under its declared seven-field schema."""
    return read_table(spark, data_dir, "access_log")


def _pv(log: DataFrame, *keys: str) -> DataFrame:
    return log.groupBy(*keys).agg(F.count(F.lit(1)).alias("pv"))


# -- top sites ------------------------------------------------------------

def top_sites_by_views(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` sites with most requests; ties by site name ascending."""
    pv = _pv(access_log(spark, data_dir), "site")
    return top_k(pv, [F.desc("pv"), F.asc("site")], k).select("rank", "site", "pv")


TOP_SITES_BY_VIEWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY pv DESC, site) AS INTEGER) AS rank, site, pv
FROM (SELECT site, count(*) AS pv FROM access_log GROUP BY site)
ORDER BY pv DESC, site LIMIT 5
"""


def top_sites_by_visitors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` sites with most distinct visitor addresses (exact).

    The distinct count is planned as an aggregate on (site, ip) first, which
    spreads a hot site over many tasks, then a count per site.
    """
    log = access_log(spark, data_dir)
    uv = log.groupBy("site").agg(F.countDistinct("ip").alias("uv"))
    return top_k(uv, [F.desc("uv"), F.asc("site")], k).select("rank", "site", "uv")


TOP_SITES_BY_VISITORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY uv DESC, site) AS INTEGER) AS rank, site, uv
FROM (SELECT site, count(DISTINCT ip) AS uv FROM access_log GROUP BY site)
ORDER BY uv DESC, site LIMIT 5
"""


def daily_site_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views, distinct addresses and distinct known users per site and day."""
    log = access_log(spark, data_dir)
    user = F.when(F.col("user_id") != "", F.col("user_id"))
    return (log.groupBy("visit_date", "site")
               .agg(F.count(F.lit(1)).alias("pv"), F.countDistinct("ip").alias("uv"),
                    F.countDistinct(user).alias("users")))


DAILY_SITE_TRAFFIC_SQL = """
SELECT visit_date, site, count(*) AS pv, count(DISTINCT ip) AS uv,
       count(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS users
FROM access_log GROUP BY visit_date, site
"""


def top_sites_per_region(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Per region (null is its own region), the ``n`` sites with most views."""
    pv = _pv(access_log(spark, data_dir), "region", "site")
    ranked = top_n_per_group(pv, ["region"], [F.desc("pv"), F.asc("site")], n)
    return ranked.select("region", "rank", "site", "pv")


TOP_SITES_PER_REGION_SQL = """
SELECT region, CAST(rank AS INTEGER) AS rank, site, pv FROM (
  SELECT region, site, pv, row_number() OVER (PARTITION BY region ORDER BY pv DESC, site) AS rank
  FROM (SELECT region, site, count(*) AS pv FROM access_log GROUP BY region, site))
WHERE rank <= 3
"""


def approx_site_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact views and sketch-estimated distinct addresses per site.

    The HyperLogLog++ sketch has a fixed size per group, so the estimate
    costs the same memory whether a site has ten or ten billion visitors.
    """
    log = access_log(spark, data_dir)
    return (log.groupBy("site")
               .agg(F.count(F.lit(1)).alias("pv"),
                    F.approx_count_distinct("ip", VISITOR_SKETCH_RSD).alias("uv_approx")))


# -- sessions, sets and lookups ---------------------------------------------

def visitor_sessions(spark: SparkSession, data_dir: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions per visitor address with an inactivity gap (30 minutes).

    A session ends at its last request plus the gap.  Built with
    ``gap_sessions``, which stays balanced for the hot proxy address.
    """
    log = access_log(spark, data_dir).select("ip", "epoch_ms", "site")
    s = gap_sessions(log, "ip", "epoch_ms", gap_ms, distinct_of="site")
    return s.select(
        "ip",
        F.timestamp_millis("start_ms").alias("session_start"),
        F.timestamp_millis(F.col("last_ms") + F.lit(gap_ms)).alias("session_end"),
        F.col("events").alias("requests"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("sites"))


VISITOR_SESSIONS_SQL = """
WITH o AS (
  SELECT ip, epoch_ms, site,
         CASE WHEN epoch_ms > coalesce(lag(epoch_ms) OVER (PARTITION BY ip ORDER BY epoch_ms), -1e18) + 1800000
              THEN 1 ELSE 0 END AS opens
  FROM access_log),
s AS (
  SELECT ip, epoch_ms, site,
         sum(opens) OVER (PARTITION BY ip ORDER BY epoch_ms, opens DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o)
SELECT ip, make_timestamp(min(epoch_ms) * 1000) AS session_start,
       make_timestamp((max(epoch_ms) + 1800000) * 1000) AS session_end,
       count(*) AS requests, count(DISTINCT site) AS sites
FROM s GROUP BY ip, sid
"""


def distinct_visitor_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user_id, action) pairs; null equals null, nothing folded."""
    return access_log(spark, data_dir).select("user_id", "action").distinct()


DISTINCT_VISITOR_ACTIONS_SQL = "SELECT DISTINCT user_id, action FROM access_log"


def _action_users(spark: SparkSession, data_dir: str, action: str) -> DataFrame:
    log = access_log(spark, data_dir)
    return log.where(F.col("action") == action).select("user_id")


def viewers_without_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids of View rows whose user never bought (bag subtraction).

    Each View row stays (repeats kept); a null id is removed when some Buy
    row has a null id.
    """
    return bag_subtract(_action_users(spark, data_dir, "View"), _action_users(spark, data_dir, "Buy"))


VIEWERS_WITHOUT_PURCHASE_SQL = """
SELECT v.user_id FROM access_log v
WHERE v.action = 'View'
  AND NOT EXISTS (SELECT 1 FROM access_log b WHERE b.action = 'Buy' AND b.user_id IS NOT DISTINCT FROM v.user_id)
"""


def viewers_who_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct user ids with at least one View row and one Buy row.

    One grouped pass over the two actions instead of intersecting two scans;
    null is a user id like any other.
    """
    log = access_log(spark, data_dir).where(F.col("action").isin("View", "Buy"))
    flags = log.groupBy("user_id").agg(
        F.max((F.col("action") == "View").cast("int")).alias("viewed"),
        F.max((F.col("action") == "Buy").cast("int")).alias("bought"))
    return flags.where((F.col("viewed") == 1) & (F.col("bought") == 1)).select("user_id")


VIEWERS_WHO_BOUGHT_SQL = """
SELECT user_id FROM access_log WHERE action = 'View'
INTERSECT
SELECT user_id FROM access_log WHERE action = 'Buy'
"""


def login_register_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids of every Login row and every Register row, repeats kept.

    The concatenation of the two selections is read in one scan with one
    pushed-down ``IN`` filter rather than two scans of the log.
    """
    log = access_log(spark, data_dir)
    return log.where(F.col("action").isin("Login", "Register")).select("user_id")


LOGIN_REGISTER_UNION_SQL = """
SELECT user_id FROM access_log WHERE action = 'Login'
UNION ALL
SELECT user_id FROM access_log WHERE action = 'Register'
"""

# Sites kept by ``allowed_site_rows`` unless the caller passes its own list.
DEFAULT_ALLOWED_SITES = ("www.hotpot-deals.example", "www.boqido.example")


def filter_by_allow_list(df: DataFrame, col: str, allowed) -> DataFrame:
    """Rows whose ``col`` equals an entry of ``allowed`` exactly.

    A few values given as a Python sequence become an ``IN`` filter that
    reaches the Parquet scan.  A list of any length is held as a table with
    the column ``col``, and Spark chooses how to join it.
    """
    if isinstance(allowed, DataFrame):
        return df.join(allowed.select(col), col, "left_semi")
    return df.where(F.col(col).isin(list(allowed)))


def allowed_site_rows(spark: SparkSession, data_dir: str,
                      allowed=DEFAULT_ALLOWED_SITES) -> DataFrame:
    """Log rows whose site is on the allow list (exact match)."""
    return filter_by_allow_list(access_log(spark, data_dir), "site", allowed)


ALLOWED_SITE_ROWS_SQL = """
SELECT * FROM access_log WHERE site IN ('www.hotpot-deals.example', 'www.boqido.example')
"""


# -- whole-table reductions and counters -------------------------------------

def log_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total requests and the first and last request time (UTC)."""
    log = access_log(spark, data_dir)
    return log.agg(F.count(F.lit(1)).alias("requests"),
                   F.timestamp_millis(F.min("epoch_ms")).alias("first_ts"),
                   F.timestamp_millis(F.max("epoch_ms")).alias("last_ts"))


LOG_ROW_COUNT_SQL = """
SELECT count(*) AS requests, make_timestamp(min(epoch_ms) * 1000) AS first_ts,
       make_timestamp(max(epoch_ms) * 1000) AS last_ts FROM access_log
"""

LONG_ACTION_CHARS = 100


def log_counter_metrics() -> dict:
    """The side counters observed over a pass of the log."""
    return {
        "rows": F.count(F.lit(1)),
        "null_users": F.count(F.when(F.col("user_id").isNull() | (F.col("user_id") == ""), 1)),
        "long_actions": F.count(F.when(F.length("action") > LONG_ACTION_CHARS, 1)),
        "max_epoch_ms": F.max("epoch_ms"),
    }


def export_log(df: DataFrame, target: str) -> None:
    """Writes log rows to ``target`` as JSON lines, one file per partition.

    Spark's file commit protocol publishes a task's file only when the task
    commits, so a retried or speculative task leaves no duplicate rows.
    """
    df.write.mode("overwrite").json(target)


def site_day_rollup(log: DataFrame, tasks: int) -> DataFrame:
    """Page views, distinct addresses and distinct known users per site and day.

    Visits are dealt out to ``tasks`` by visitor before they are reduced.  Most visitors come to a
    site once or twice a day, so a task that reduced its part of the log would keep
    nearly all of it in memory.
    """
    user = F.when(F.col("user_id") != "", F.col("user_id"))
    by_ip, by_user = F.col("kind") == "ip", F.col("kind") == "user"
    visitors = (log.select("visit_date", "site", "ip", user.alias("user"))
                   .unpivot(["visit_date", "site"], ["ip", "user"], "kind", "visitor")
                   .where(by_ip | F.col("visitor").isNotNull())
                   .repartition(tasks, "visit_date", "site", "kind", "visitor")
                   .groupBy("visit_date", "site", "kind", "visitor").agg(F.count(F.lit(1)).alias("visits")))
    return (visitors.groupBy("visit_date", "site")
                    .agg(F.sum(F.when(by_ip, F.col("visits"))).alias("pv"),
                         F.count(F.when(by_ip, F.col("visitor"))).alias("uv"),
                         F.count(F.when(by_user, F.col("visitor"))).alias("users")))


def log_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters observed while the daily traffic rollup reads the log.

    The rollup (views and visitors per site and day) is written to a
    folder; the counters ride on its single scan.  Returns one row: rows,
    null_users, long_actions and max_epoch_ms.
    """
    observed, obs = observe_counters(access_log(spark, data_dir), "log_counters",
                                     **log_counter_metrics())
    rollup = site_day_rollup(observed, tasks_for_size(observed))
    rollup.write.mode("overwrite").parquet(fresh_path(spark, "daily_site_traffic"))
    values = obs.get
    return spark.createDataFrame(
        [(values["rows"], values["null_users"], values["long_actions"], values["max_epoch_ms"])],
        "rows bigint, null_users bigint, long_actions bigint, max_epoch_ms bigint")


LOG_COUNTERS_SQL = """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE user_id IS NULL OR user_id = '') AS null_users,
       count(*) FILTER (WHERE length(action) > 100) AS long_actions,
       max(epoch_ms) AS max_epoch_ms
FROM access_log
"""


def log_export_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports the log partition by partition and returns what the target holds."""
    target = fresh_path(spark, "log_export")
    export_log(access_log(spark, data_dir), target)
    return spark.read.schema(SCHEMAS["access_log"]).json(target)


LOG_EXPORT_PER_PARTITION_SQL = "SELECT * FROM access_log"


# -- sampling and partition layout -------------------------------------------

def site_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                seed: int = SAMPLE_SEED) -> DataFrame:
    """Seeded Bernoulli sample of log rows (each kept with ``fraction``)."""
    return sample_rows(access_log(spark, data_dir), fraction, seed)


def log_sample_with_replacement(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                                seed: int = SAMPLE_SEED) -> DataFrame:
    """Seeded sample with replacement: each row copied a Poisson number of times."""
    return sample_rows(access_log(spark, data_dir), fraction, seed, with_replacement=True)


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per input partition of the log."""
    return profile(access_log(spark, data_dir))


def rebalance_log(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Log rows spread evenly over ``n`` partitions, tagged with their origin."""
    return rebalance(access_log(spark, data_dir), n, "origin")


def coalesce_log(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Log rows in at most ``n`` partitions, merged without a shuffle."""
    return coalesce_partitions(access_log(spark, data_dir), n)


COALESCE_LOG_SQL = "SELECT * FROM access_log"
REBALANCE_LOG_SQL = "SELECT *, 0 AS origin FROM access_log"


def log_clustered_by_site(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """Log rows hash-partitioned by site, each partition sorted by site and time."""
    return cluster_and_sort(access_log(spark, data_dir), "site", ["site", "epoch_ms"], n)


LOG_CLUSTERED_BY_SITE_SQL = "SELECT * FROM access_log"


# -- ingest and publish ------------------------------------------------------

INGEST_SCHEMA = SCHEMAS["access_log"] + ", event_ts timestamp"
INGEST_COLUMNS = ACCESS_LOG_COLUMNS + ["event_ts"]


# Rows that one task checks for repeats and writes.
ROWS_PER_TASK = 1_000_000


def ingest_access_log(log: DataFrame, target: str, rows_per_task: int = ROWS_PER_TASK) -> tuple[DataFrame, int]:
    """Deduplicates and types the raw log into a table partitioned by day.

    Rows equal in all seven columns (nulls equal) are kept once; each kept
    row gains ``event_ts`` and an empty user id becomes null.  The table at
    ``target`` is overwritten as a whole, so a rerun over the same input
    leaves it unchanged.  Returns the table and the number of repeated rows
    removed, both counted during the single write pass.

    Days are lined up by their number of rows and cut into tasks of
    ``rows_per_task``.  A row's hash is its place within its day, so repeated rows
    share a task, and the shuffle that finds them also lays out the files.
    """
    spark = log.sparkSession
    seen, obs_in = observe_counters(log, "ingest_in", rows=F.count(F.lit(1)))
    days = store(log.groupBy(F.col("visit_date").alias("_day")).agg(F.count(F.lit(1)).alias("_rows")), "access_log_days")
    before = F.sum("_rows").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_rows")
    tasks = max(1, math.ceil((days.agg(F.sum("_rows")).first()[0] or 0) / rows_per_task))
    place = F.col("_before") + F.pmod(F.xxhash64(*ACCESS_LOG_COLUMNS), F.col("_rows"))
    spread = seen.join(F.broadcast(days.withColumn("_before", before)), seen["visit_date"].eqNullSafe(F.col("_day"))) \
        .withColumn("_task", F.floor(place / rows_per_task).cast("int")) \
        .repartitionById(tasks, "_task")
    kept = spread.dropDuplicates([*ACCESS_LOG_COLUMNS, "_task"])
    typed = kept.select(
        *[F.when(F.col(c) != "", F.col(c)).alias(c) if c == "user_id" else F.col(c)
          for c in ACCESS_LOG_COLUMNS],
        F.timestamp_millis("epoch_ms").alias("event_ts"))
    written, obs_out = observe_counters(typed, "ingest_out", rows=F.count(F.lit(1)))
    (written.write.mode("overwrite").partitionBy("visit_date").parquet(target))
    removed = obs_in.get["rows"] - obs_out.get["rows"]
    table = spark.read.schema(INGEST_SCHEMA).parquet(target).select(*INGEST_COLUMNS)
    return table, removed


def access_log_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The deduplicated, typed log table, read back from ``target/table``.

    ``target/removed`` holds one row with the number of repeated rows removed.
    """
    target = target or fresh_path(spark, "access_log")
    table, removed = ingest_access_log(access_log(spark, data_dir), f"{target}/table")
    spark.range(1).select(F.lit(removed).cast("bigint").alias("removed_rows")) \
        .write.mode("overwrite").json(f"{target}/removed")
    return table


ACCESS_LOG_INGEST_SQL = """
SELECT ip, region, visit_date, epoch_ms, CASE WHEN user_id = '' THEN NULL ELSE user_id END AS user_id,
       site, action, make_timestamp(epoch_ms * 1000) AS event_ts
FROM (SELECT DISTINCT * FROM access_log)
"""


def log_as_records(log: DataFrame) -> DataFrame:
    """Keyed string records for a message topic: key = site, value = the
    seven fields joined by tabs, a null written as the empty string."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ACCESS_LOG_COLUMNS]
    return log.select(F.col("site").alias("key"), F.concat_ws("\t", *fields).alias("value"))


def kafka_publish_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records that publishing the log produces (see ``sources.kafka``)."""
    return log_as_records(access_log(spark, data_dir))


KAFKA_PUBLISH_LOG_SQL = """
SELECT site AS key,
       concat_ws(chr(9), coalesce(ip, ''), coalesce(region, ''), coalesce(visit_date, ''),
                 coalesce(CAST(epoch_ms AS VARCHAR), ''), coalesce(user_id, ''), coalesce(site, ''),
                 coalesce(action, '')) AS value
FROM access_log
"""

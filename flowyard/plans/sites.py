"""How sites of the access log relate: moves between them, shared audiences,
purchases and the trend of their traffic.

Users are rows with a user id that is neither null nor empty; sites are compared
exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from flowyard.operators.ordering import with_neighbours
from flowyard.operators.ranking import top_n_per_group
from flowyard.sources.tables import read_table, store

DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def known_users(log: DataFrame) -> DataFrame:
    return log.where(F.col("user_id") != "")


# -- flow between sites -----------------------------------------------------------

def site_moves(log: DataFrame) -> DataFrame:
    """(site, target, moves): how often users went from one site straight to another.

    A user's distinct (time, site) pairs are ordered by time, then site.
    """
    visits = known_users(log).select("user_id", "epoch_ms", "site").distinct()
    ordered = with_neighbours(visits, ["user_id"], ["epoch_ms", "site"], F.floor(F.col("epoch_ms") / HOUR_MS), ["site"])
    moves = ordered.where(F.col("after.site") != F.col("site"))
    return moves.groupBy("site", F.col("after.site").alias("target")).agg(F.count(F.lit(1)).alias("moves"))


def flow_rank(nodes: DataFrame, moves: DataFrame, follow: float = 0.85, max_error: float = 0.001) -> DataFrame:
    """(site, score): the share of time that a reader spends on each site who
    follows the moves with chance ``follow`` and else goes to any site.  From a
    site that nobody leaves they go to any site as well.

    ``nodes`` has a row per site.  Each round's scores are stored and the next
    one starts from them.  As a round shrinks the total distance to the solution
    by ``follow`` at least, the change in a round bounds what is still missing:
    rounds end once that is under ``max_error`` of the smallest score.
    """
    left = moves.groupBy("site").agg(F.sum("moves").alias("left"))
    shares = store(moves.join(left, "site").select("site", "target", (F.col("moves") / F.col("left")).alias("share")), "flow_rank")
    nodes = store(nodes.join(left, "site", "left").select("site", F.col("left").isNull().alias("end")), "flow_rank")
    count = nodes.count()
    if not count:
        return nodes.select("site", F.lit(0.0).alias("score"))
    scores = nodes.select("site", "end", F.lit(1.0 / count).alias("score"))
    at_ends = scores.where("end").agg(F.sum("score")).first()[0] or 0.0
    while True:
        arriving = shares.join(scores.select("site", "score"), "site").groupBy(F.col("target").alias("site")) \
            .agg(F.sum(F.col("score") * F.col("share")).alias("arriving"))
        anywhere = (1 - follow) / count + follow * at_ends / count
        score = F.lit(anywhere) + follow * F.coalesce("arriving", F.lit(0.0))
        scores = store(scores.select("site", "end", F.col("score").alias("before")).join(arriving, "site", "left")
                       .select("site", "end", "before", score.alias("score")), "flow_rank")
        change, smallest, at_ends = scores.agg(F.sum(F.abs(F.col("score") - F.col("before"))), F.min("score"),
                                               F.coalesce(F.sum(F.when(F.col("end"), F.col("score"))), F.lit(0.0))).first()
        if change * follow / (1 - follow) <= max_error * smallest:
            return scores.select("site", "score")


def site_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site with the moves that enter it and its score in the flow of users."""
    log = read_table(spark, data_dir, "access_log")
    moves = store(site_moves(log), "site_flow_rank")
    scores = flow_rank(known_users(log).select("site").distinct(), moves)
    entered = moves.groupBy(F.col("target").alias("site")).agg(F.sum("moves").alias("moves_in"))
    return scores.join(entered, "site", "left").select("site", F.coalesce("moves_in", F.lit(0)).alias("moves_in"), "score")


# -- shared audiences -------------------------------------------------------------

def shared_audience(visits: DataFrame, block: int = 250) -> DataFrame:
    """(a, b, shared) for sites a < b with users in common, from distinct (user_id, site);
    sites are best given as numbers.

    A user's sites are dealt into blocks of about ``block`` and every two blocks
    meet in one task, so a user of very many sites keeps many tasks busy.  Pairs
    are counted where they arise, before anything is shuffled.
    """
    sites = visits.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    dealt = visits.join(sites, "user_id").withColumn("blocks", F.ceil(F.col("n") / block)) \
        .withColumn("own", F.pmod(F.xxhash64("site"), F.col("blocks")))
    left = dealt.select("user_id", F.col("own").alias("i"), F.explode(F.expr("sequence(own, blocks - 1)")).alias("j"), F.col("site").alias("x"))
    right = dealt.select("user_id", F.explode(F.expr("sequence(0L, own)")).alias("i"), F.col("own").alias("j"), F.col("site").alias("y"))
    pairs = left.join(right, ["user_id", "i", "j"]).where((F.col("i") < F.col("j")) | (F.col("x") < F.col("y")))
    return pairs.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.count(F.lit(1)).alias("shared"))


def related_sites(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For every site the ``n`` others whose users overlap most with its own.

    Similarity is the number of users seen on both sites over the number seen on
    at least one; ties go by name.
    """
    visits = store(known_users(read_table(spark, data_dir, "access_log")).select("user_id", "site").distinct(), "related_sites")
    sites = store(visits.groupBy("site").agg(F.count(F.lit(1)).alias("users")).withColumn("number", F.monotonically_increasing_id()),
                  "related_sites")
    pairs = store(shared_audience(visits.join(sites, "site").select("user_id", F.col("number").alias("site"))), "related_sites")

    both = pairs.union(pairs.select("b", "a", "shared"))
    own = sites.select("site", F.col("number").alias("a"), F.col("users").alias("own_users"))
    other = sites.select(F.col("site").alias("related_site"), F.col("number").alias("b"), "users")
    both = both.join(own, "a").join(other, "b").select(
        "site", "related_site", F.col("shared").alias("shared_users"),
        (F.col("shared") / (F.col("own_users") + F.col("users") - F.col("shared"))).alias("similarity"))
    ranked = top_n_per_group(both, ["site"], [F.desc("similarity"), F.asc("related_site")], n)
    return ranked.select("site", "rank", "related_site", "shared_users", "similarity")


RELATED_SITES_SQL = """
WITH v AS (SELECT DISTINCT user_id, site FROM access_log WHERE user_id <> ''),
s AS (SELECT site, count(*) AS n FROM v GROUP BY site),
p AS (SELECT a.site, b.site AS related_site, count(*) AS shared_users
      FROM v a JOIN v b ON a.user_id = b.user_id AND a.site <> b.site GROUP BY 1, 2),
q AS (SELECT p.*, shared_users / (s.n + r.n - shared_users) AS similarity
      FROM p JOIN s ON s.site = p.site JOIN s r ON r.site = related_site)
SELECT site, CAST(rank AS INTEGER) AS rank, related_site, shared_users, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY site ORDER BY similarity DESC, related_site) AS rank FROM q)
WHERE rank <= 10
"""


# -- purchases --------------------------------------------------------------------

def site_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, how many users viewed, then filled a cart, then bought.

    A step counts at or after the first time of the step before it.  Each step
    keeps one time per user and site, which the next one is compared with, so no
    user's rows are ever sorted.
    """
    log = known_users(read_table(spark, data_dir, "access_log"))
    key = ["site", "user_id"]

    def step(action: str, reached: DataFrame | None = None) -> DataFrame:
        rows = log.where(F.col("action") == action).select(*key, "epoch_ms")
        if reached is not None:
            rows = rows.join(reached, key).where("epoch_ms >= reached")
        return rows.groupBy(*key).agg(F.min("epoch_ms").alias("reached"))

    viewed = step("View")
    carted = step("Cart", viewed)
    bought = step("Buy", carted)
    steps = [users.select("site", *[F.lit(int(k == n)).alias(name) for k, name in enumerate(("viewers", "carted", "bought"))])
             for n, users in enumerate((viewed, carted, bought))]
    return steps[0].union(steps[1]).union(steps[2]).groupBy("site").agg(
        *[F.sum(name).alias(name) for name in ("viewers", "carted", "bought")])


SITE_PURCHASE_FUNNEL_SQL = """
WITH v AS (SELECT site, user_id, min(epoch_ms) AS t FROM access_log WHERE user_id <> '' AND action = 'View' GROUP BY ALL),
c AS (SELECT site, user_id, min(epoch_ms) AS t FROM access_log l JOIN v USING (site, user_id)
      WHERE action = 'Cart' AND epoch_ms >= v.t GROUP BY ALL),
b AS (SELECT DISTINCT site, user_id FROM access_log l JOIN c USING (site, user_id) WHERE action = 'Buy' AND epoch_ms >= c.t)
SELECT v.site, count(*) AS viewers, count(c.user_id) AS carted, count(b.user_id) AS bought
FROM v LEFT JOIN c USING (site, user_id) LEFT JOIN b USING (site, user_id) GROUP BY v.site
"""


# -- trend ------------------------------------------------------------------------

def site_traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of every site on every day of the log, with the mean of the last
    seven days and the change against the same day of the week before."""
    day = F.date_from_unix_date(F.floor(F.col("epoch_ms") / DAY_MS).cast("int"))
    counts = store(read_table(spark, data_dir, "access_log").groupBy("site", day.alias("day")).agg(F.count(F.lit(1)).alias("pv")),
                   "site_traffic_trend")
    first, last = counts.agg(F.min("day"), F.max("day")).first()
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    quiet = counts.select("site").distinct().select("site", F.explode(days).alias("day"), F.lit(0).cast("bigint").alias("pv"))
    daily = counts.unionByName(quiet).groupBy("site", "day").agg(F.sum("pv").alias("pv"))
    site = Window.partitionBy("site").orderBy("day")
    return daily.select("day", "site", "pv", F.avg("pv").over(site.rowsBetween(-6, 0)).alias("avg_7d"),
                        (F.col("pv") - F.lag("pv", 7).over(site)).alias("week_change"))


SITE_TRAFFIC_TREND_SQL = """
WITH c AS (SELECT site, CAST(make_timestamp(epoch_ms * 1000) AS DATE) AS day, count(*) AS pv FROM access_log GROUP BY ALL),
d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c),
g AS (SELECT d.day, s.site, coalesce(pv, 0) AS pv FROM d CROSS JOIN (SELECT DISTINCT site FROM c) s
      LEFT JOIN c ON c.day = d.day AND c.site = s.site)
SELECT day, site, pv, avg(pv) OVER (PARTITION BY site ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d,
       pv - lag(pv, 7) OVER (PARTITION BY site ORDER BY day) AS week_change
FROM g
"""

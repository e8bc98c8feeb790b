"""Visitor jobs on a built log, against SQL and plain Python."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from flowyard.operators.graph import connected_components
from flowyard.plans import visitors
from tests.sqlcheck import rows
from tests.test_sites import LOG, START, duck_rows
from tests.test_streamed_reports import replay

HALF_HOUR, HOUR, DAY = 1_800_000, 3_600_000, 86_400_000


@pytest.fixture(scope="module")
def log_rows():
    rng = random.Random(11)
    out = []
    for n in range(1500):
        user = rng.choice([None, "", *[f"u{i}" for i in range(60)]])
        ip = f"10.0.0.{rng.randrange(40)}" if not user else f"10.0.{int(user[1:]) // 2 + rng.choice([0, 0, 0, 0, 0, 1])}.1" if rng.random() < 0.9 else "9.9.9.9"
        at = START + rng.randrange(40) * DAY // 2 + rng.choice([0, HALF_HOUR, HALF_HOUR + 1, 5, rng.randrange(HOUR)])
        out.append((ip, rng.choice([None, "north", "Süd"]), "2025-06-02", at, user, rng.choice(["a", "b", "B"]), rng.choice(["View", "Cart", "Cart", "Buy", None])))
    return out + out[:100]


@pytest.fixture(scope="module")
def log_dir(spark, log_rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("log"))
    spark.createDataFrame(log_rows, LOG).coalesce(1).write.parquet(f"{folder}/access_log.parquet")
    return folder


@pytest.mark.parametrize("job,sql", [
    (visitors.site_sessions_per_day, visitors.SITE_SESSIONS_PER_DAY_SQL), (visitors.visitor_retention_weeks, visitors.VISITOR_RETENTION_WEEKS_SQL),
    (visitors.traffic_cube, visitors.TRAFFIC_CUBE_SQL), (visitors.cart_reminders, visitors.CART_REMINDERS_SQL)],
    ids=lambda x: getattr(x, "__name__", ""))
def test_built_log_matches_sql(spark, log_dir, tmp_path, job, sql):
    got = rows(job(spark, log_dir))
    assert got and got == duck_rows(sql, log_dir, tmp_path)


def test_online_peaks(spark, log_rows, log_dir):
    times = defaultdict(set)
    for ip, _, _, at, *_ in log_rows:
        times[ip].add(at)

    def online(m):
        return sum(any(t <= m < t + HALF_HOUR for t in own) for own in times.values())

    moments = {t for own in times.values() for t in own}
    want = {}
    for hour in {m // HOUR for t in moments for m in (t, t + HALF_HOUR - 1)}:
        n, at = max((online(m), -m) for m in {hour * HOUR} | {m for m in moments if m // HOUR == hour})
        want[hour * HOUR] = (n, -at)
    ms = lambda t: round(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert {ms(r.hour_start): (r.peak, ms(r.peak_ts)) for r in visitors.visitors_online_peak(spark, log_dir).collect()} == want


def test_hours_of_more_requests_take_more_tasks(spark, log_dir, monkeypatch):
    want = sorted(visitors.visitors_online_peak(spark, log_dir).collect())
    monkeypatch.setattr(visitors, "tasks_for", lambda log: log.count() // 200)
    peaks = visitors.visitors_online_peak(spark, log_dir)
    assert peaks.rdd.getNumPartitions() == 8 and sorted(peaks.collect()) == want


def test_households(spark, log_rows, log_dir):
    users = defaultdict(set)
    for ip, *_, user, _site, _action in log_rows:
        if user:
            users[ip].add(user)
    home = {u: u for own in users.values() for u in own}
    for own in users.values():
        if len(own) in (2, 3):
            joined = {home[u] for u in own}
            home = {u: min(joined) if h in joined else h for u, h in home.items()}
    sizes = Counter(home.values())
    assert 1 < len(sizes) < len(home)
    assert {r.user_id: (r.household, r.members) for r in visitors.visitor_households(spark, log_dir).collect()} \
        == {u: (h, sizes[h]) for u, h in home.items()}


def test_components_of_a_star_and_a_chain(spark):
    """A hub with very many links and a long chain both end at their smallest node."""
    star = spark.range(1, 100_001).selectExpr("id AS a", "0L AS b")
    chain = spark.range(200_000, 200_300).selectExpr("id AS a", "id + 1 AS b")
    found = connected_components(star.union(chain)).groupBy("component").count().collect()
    assert {r.component: r["count"] for r in found} == {0: 100_001, 200_000: 301}


def test_reminders_follow_late_purchases(spark, scratch, log_rows, log_dir, tmp_path):
    steps = [(*r[3:], n) for n, r in enumerate(log_rows)]
    got = replay(spark, steps, "epoch_ms bigint, user_id string, site string, action string, n bigint", "n", scratch, 4, visitors.abandoned_carts)
    assert Counter((r.user_id, r.site, r.cart_ts.isoformat(), r.due_ts.isoformat()) for r in got) == duck_rows(visitors.CART_REMINDERS_SQL, log_dir, tmp_path)

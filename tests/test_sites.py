"""Jobs on how sites relate, on built logs with ties, repeats, nulls and busy users."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from flowyard.operators.ordering import with_neighbours
from flowyard.plans import sites
from pyspark.sql import functions as F

from tests.sqlcheck import duck, rows

LOG = "ip string, region string, visit_date string, epoch_ms bigint, user_id string, site string, action string"
START = 1_748_822_400_000


@pytest.fixture(scope="module")
def log_rows():
    rng = random.Random(5)
    users = [f"u{i}" for i in range(40)] + ["busy"] * 30 + [None, ""]
    out = []
    for _ in range(3000):
        user = rng.choice(users)
        site = f"s{rng.randrange(60 if user == 'busy' else 12)}" if rng.random() < 0.95 else rng.choice(["S1", "s1 ", ""])
        at = START + rng.randrange(20) * 3_600_000 * 7 + rng.randrange(3) * 1000
        out.append(("1.1.1.1", None, "2025-06-02", at, user, site, rng.choice(["View", "Cart", "Buy", "View?q=1", None])))
    out += out[:200]
    out += [("1.1.1.1", None, "2025-06-02", START + 10 * 86_400_000, "last", s, "View") for s in ("end", "s1", "end")]
    out.append(("1.1.1.1", None, "2025-06-02", START, "alone", "island", "Buy"))
    return out


@pytest.fixture(scope="module")
def log_dir(spark, log_rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("log"))
    spark.createDataFrame(log_rows, LOG).coalesce(1).write.parquet(f"{folder}/access_log.parquet")
    return folder


def duck_rows(sql, folder, tmp_path):
    """DuckDB's rows over the one file of the built log."""
    import glob
    import os
    os.symlink(glob.glob(f"{folder}/access_log.parquet/*.parquet")[0], tmp_path / "access_log.parquet")
    return duck(sql, str(tmp_path))


def test_neighbours_match_plain_order(spark):
    rng = random.Random(1)
    data = [(rng.choice("ab"), t, rng.choice([None, "x", "y"])) for t in rng.sample(range(200), 90)] + [("c", 500, None)]
    want = set()
    for key in "abc":
        times = sorted(t for k, t, _ in data if k == key)
        for i, t in enumerate(times):
            want.add((key, t, times[i - 1] if i else None, times[i + 1] if i + 1 < len(times) else None, i + 1))
    df = spark.createDataFrame(data, "k string, t int, v string")
    got = with_neighbours(df, ["k"], ["t"], F.floor(F.col("t") / 10), ["t", "v"]).collect()
    values = {(k, t): v for k, t, v in data}
    assert {(r.k, r.t, r.before and r.before.t, r.after and r.after.t, r.place) for r in got} == want
    assert all(r.before is None or r.before.v == values[r.k, r.before.t] for r in got)


def test_flow_rank_matches_dense_solution(spark, log_rows, log_dir):
    visits = defaultdict(set)
    for *_, at, user, site, _action in log_rows:
        if user:
            visits[user].add((at, site))
    moves = Counter()
    for seen in visits.values():
        ordered = [site for _, site in sorted(seen)]
        moves.update((a, b) for a, b in zip(ordered, ordered[1:]) if a != b)
    names = sorted({s for seen in visits.values() for _, s in seen})
    n, place = len(names), {s: i for i, s in enumerate(names)}
    step = np.zeros((n, n))
    for (a, b), count in moves.items():
        step[place[b], place[a]] = count
    left = step.sum(0)
    step = np.where(left > 0, step / np.where(left > 0, left, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
    got = {r.site: r for r in sites.site_flow_rank(spark, log_dir).collect()}
    assert got.keys() == place.keys() and (left == 0).any()
    for name, r in got.items():
        assert r.moves_in == sum(c for (_, b), c in moves.items() if b == name)
        assert abs(r.score / exact[place[name]] - 1) < 0.001
    assert abs(sum(r.score for r in got.values()) - 1) < 1e-6


def test_flow_rank_without_users(spark, tmp_path):
    spark.createDataFrame([("1.1.1.1", None, "2025-06-02", START, None, "s", "View")], LOG).write.parquet(f"{tmp_path}/access_log.parquet")
    assert sites.site_flow_rank(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("block", [1000, 7])
def test_shared_audience_deals_busy_users(spark, log_rows, block):
    seen = defaultdict(set)
    for *_, user, site, _action in log_rows:
        if user:
            seen[user].add(site)
    want = Counter((a, b) for s in seen.values() for a in s for b in s if a < b)
    visits = spark.createDataFrame([(u, s) for u, own in seen.items() for s in own], "user_id string, site string")
    assert {(r.a, r.b): r.shared for r in sites.shared_audience(visits, block).collect()} == want


@pytest.mark.parametrize("job,sql", [(sites.related_sites, sites.RELATED_SITES_SQL),
                                     (sites.site_purchase_funnel, sites.SITE_PURCHASE_FUNNEL_SQL),
                                     (sites.site_traffic_trend, sites.SITE_TRAFFIC_TREND_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_built_log_matches_sql(spark, log_dir, tmp_path, job, sql):
    assert rows(job(spark, log_dir)) == duck_rows(sql, log_dir, tmp_path)


def test_funnel_matches_plain_python(spark, log_rows, log_dir):
    times = defaultdict(list)
    for *_, at, user, site, action in log_rows:
        if user:
            times[site, user, action].append(at)
    want = defaultdict(lambda: [0, 0, 0])
    for site, user in {k[:2] for k in times}:
        reached = 0
        for step, action in enumerate(("View", "Cart", "Buy")):
            reached = min((t for t in times[site, user, action] if t >= reached), default=None)
            if reached is None:
                break
            want[site][step] += 1
    assert {r.site: [r.viewers, r.carted, r.bought] for r in sites.site_purchase_funnel(spark, log_dir).collect()} == want

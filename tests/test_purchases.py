"""Sources and forecasts of purchases, on built logs with ties, repeats, nulls and a busy user."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowyard.operators.ordering import with_next_known
from flowyard.operators.partitions import observe_counters
from flowyard.plans import purchases
from tests.sqlcheck import rows

LOG = "ip string, region string, visit_date string, epoch_ms bigint, user_id string, site string, action string"
FROM = purchases.FORECAST_FROM_MS
DAY = 86_400_000


def write_log(spark, folder, data):
    spark.createDataFrame([("1.1.1.1", None, "2025-06-02", at, user, site, action) for at, user, site, action in data], LOG) \
        .write.parquet(f"{folder}/access_log.parquet")
    return str(folder)


def test_next_known_matches_plain_order(spark):
    rng = random.Random(3)
    data = [(rng.choice("ab"), t, rng.choice([None, None, "x", "y"]), rng.choice([None, 1, 2])) for t in rng.sample(range(200), 90)]
    got = with_next_known(spark.createDataFrame(data, "k string, t int, v string, w int"), ["k"], ["t"], F.floor(F.col("t") / 10), ["v", "w"])

    def after(row, i):
        return next((r[i] for r in sorted(data, key=lambda r: r[1]) if r[0] == row[0] and r[1] > row[1] and r[i] is not None), None)

    assert Counter(map(tuple, got.collect())) == Counter((*r, after(r, 2), after(r, 3)) for r in data)


def test_sources_match_plain_python(spark, tmp_path):
    rng = random.Random(8)
    users = ["a", "b", "busy", "busy", "busy", None, ""]
    data = [(FROM + rng.randrange(12) * DAY // 20 + rng.randrange(3), rng.choice(users), rng.choice(["s", "S", "s ", "t", "é"]),
             rng.choice(["View", "View", "Buy", "View?q=1", None])) for _ in range(600)]
    data += data[:50] + [(FROM, "new", "s", "Buy"), (FROM, "new", "t", "View"), (FROM - 1, "new", "s", "View"),
                         (FROM - 40 * DAY, "old", "t", "View"), (FROM, "old", "s", "Buy")]
    counts = Counter()
    for at, user, site in {r[:3] for r in data if r[1] and r[3] == "Buy"}:
        views = [(-t, s.encode(), s) for t, u, s, action in data if u == user and action == "View" and s != site and t < at]
        counts[site, min(views)[2] if views else None] += 1
    bought = Counter()
    for (site, _), n in counts.items():
        bought[site] += n
    want = Counter((site, source, n, round(n / bought[site], 6)) for (site, source), n in counts.items())
    assert ("s", None) in counts
    assert rows(purchases.purchase_sources(spark, write_log(spark, tmp_path, data))) == want


@pytest.fixture(scope="module")
def habits():
    """Half of the users come often and buy in most weeks, the others hardly ever."""
    rng = random.Random(4)
    data = []
    for i in range(400):
        for week in range(-3, 1):
            for _ in range(rng.randrange(4, 9) if i % 2 else rng.randrange(2)):
                data.append((FROM + week * 7 * DAY + rng.randrange(7 * DAY), f"u{i}", "s", "View"))
            if rng.random() < (0.7 if i % 2 else 0.05):
                data.append((FROM + week * 7 * DAY + rng.randrange(7 * DAY), f"u{i}", "s", "Buy"))
    return data + [(FROM - 1, None, "s", "Buy"), (FROM - 1, "", "s", "Buy"), (FROM - 1, "quiet", "s", None), (FROM, "later", "s", "Buy")]


def test_forecast_of_later_purchases(spark, tmp_path, habits):
    got = {r.user_id: r for r in purchases.purchase_forecast(spark, write_log(spark, tmp_path, habits)).collect()}
    assert got.keys() == {u for at, u, *_ in habits if u and at < FROM}
    buyers = {u for at, u, _, action in habits if action == "Buy" and at >= FROM}
    assert {u for u, r in got.items() if r.bought} == buyers & got.keys()
    yes, no = [[r.probability for r in got.values() if r.bought == b] for b in (True, False)]
    assert sum((a > b) + (a == b) / 2 for a in yes for b in no) > 0.8 * len(yes) * len(no)
    assert abs(sum(yes + no) / len(yes) - 1) < 0.25


def test_forecast_knows_only_the_past(spark, tmp_path, habits):
    whole = purchases.purchase_forecast(spark, write_log(spark, tmp_path / "whole", habits)).collect()
    past = purchases.purchase_forecast(spark, write_log(spark, tmp_path / "past", [r for r in habits if r[0] < FROM])).collect()
    assert {r.user_id: pytest.approx(r.probability, abs=1e-6) for r in past} == {r.user_id: r.probability for r in whole}
    assert not any(r.bought for r in past)


def test_forecast_after_counters_were_observed(spark, tmp_path, habits):
    seen, counters = observe_counters(spark.range(3), "seen", rows=F.count(F.lit(1)))
    assert seen.count() == counters.get["rows"] == 3
    got = purchases.purchase_forecast(spark, write_log(spark, tmp_path, habits)).collect()
    assert {r.user_id for r in got} == {u for at, u, *_ in habits if u and at < FROM}


@pytest.mark.parametrize("data", [[], [(FROM - 1, "a", "s", "View")], [(FROM - 10 * DAY, "a", "s", "View"), (FROM - 5 * DAY, "a", "s", "Buy")]])
def test_forecast_with_hardly_any_past(spark, tmp_path, data):
    got = purchases.purchase_forecast(spark, write_log(spark, tmp_path, data)).collect()
    assert len(got) == len({r[1] for r in data}) and all(0 <= r.probability <= 1 and r.bought is False for r in got)

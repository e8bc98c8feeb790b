"""Streamed reports that must not depend on how their input is cut into batches."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flowyard.plans import topics, traffic_stream
from flowyard.streaming import run

START = dt.datetime(2025, 6, 9)
T0 = int(START.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def replay(spark, rows, schema, order, folder, arrivals, job):
    """The job's result after the rows came in ``arrivals`` parts, with a restart before each."""
    feed = spark.createDataFrame(rows, schema)
    for _ in run.land_in_order(feed.coalesce(1), order, f"{folder}/landing", arrivals):
        result = job(spark.readStream.schema(feed.schema).parquet(f"{folder}/landing"), f"{folder}/job")
    return result.collect()


RECORDS = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int, n bigint"


@pytest.mark.parametrize("arrivals", [1, 7])
def test_shop_report(spark, scratch, arrivals):
    rng = random.Random(4)
    rows, want, last, unreadable, offsets = [], defaultdict(Counter), {}, set(), Counter()
    for n in range(400):
        place = (rng.choice(["a", "b"]), rng.randrange(2))
        record = last.get(place) if rng.random() < 0.3 and place in last else (
            rng.choice([b"lamp", b"stone", None, b"\xff"]), rng.choice([b"view,view,buy", b"", b"cart", b"views,,cart,", None, b"\xc3"]))
        offsets[place] += rng.choice([1, 1, 70_000])
        at = START + dt.timedelta(minutes=rng.randrange(180))
        rows.append((*record, *place, offsets[place], at, 0, n))
        key, value = record
        if key in (None, b"\xff") or value in (None, b"\xc3"):
            unreadable.add((*place, offsets[place]))
        elif last.get(place) != record:
            actions = value.decode().split(",")
            want[at.replace(minute=0), key.decode()].update(
                {"records": 1, "views": actions.count("view"), "carts": actions.count("cart"), "buys": actions.count("buy")})
        last[place] = record
    got = replay(spark, rows, RECORDS, "n", scratch, arrivals, topics.shop_report)
    assert {(r.hour_start, r.item): (r.records, r.views, r.carts, r.buys) for r in got} \
        == {k: (c["records"], c["views"], c["carts"], c["buys"]) for k, c in want.items()}
    aside = spark.read.parquet(f"{scratch}/job/unreadable").select("topic", "partition", "offset").collect()
    assert set(map(tuple, aside)) == unreadable and len(aside) == len(unreadable)


@pytest.mark.parametrize("arrivals", [1, 5])
def test_block_lists_follow_late_requests(spark, scratch, arrivals):
    rng = random.Random(5)
    days = [dt.date(2025, 6, 2) + dt.timedelta(days=d) for d in (0, 1, 2, 4)]
    rows = [(rng.choice(days), rng.choice(["s", "t"]), rng.choice([f"10.0.0.{i}" for i in range(150)] + ["9.9.9.9"] * 6)) for _ in range(1500)]
    rows += [(days[0], "late", "8.8.8.8")] * 40 + [(days[1], "s", "8.8.8.8")]
    rows = [(*r, n) for n, r in enumerate(rows)]
    per_day, per_ip = Counter(r[0] for r in rows), Counter((r[0], r[2]) for r in rows)
    listed = {(day + dt.timedelta(days=1), ip) for (day, ip), n in per_ip.items() if n * 100 > per_day[day]}
    want = defaultdict(lambda: [0, 0])
    for day, site, ip, _ in rows:
        want[day, site][(day, ip) in listed] += 1
    got = replay(spark, rows, "day date, site string, ip string, n bigint", "n", scratch, arrivals, traffic_stream.traffic_without_floods)
    assert {(r.day, r.site): [r.allowed, r.blocked] for r in got} == want
    lists = spark.read.parquet(f"{scratch}/job/blocked").where(F.col("ip").isNotNull()).select("day", "ip").collect()
    assert set(map(tuple, lists)) == listed


def test_block_lists_are_added_up_in_small_tasks(spark, scratch, monkeypatch):
    size, seen, read = "spark.sql.adaptive.advisoryPartitionSizeInBytes", [], run.read_batches
    before = spark.conf.get(size)
    monkeypatch.setattr(run, "read_batches", lambda session, *args: seen.append(session.conf.get(size)) or read(session, *args))
    batch = spark.createDataFrame([(START.date(), "s", "10.0.0.1")], "day date, site string, ip string")
    traffic_stream.block_list_writer(scratch)(batch, 0)
    assert seen == ["16m"] and spark.conf.get(size) == before

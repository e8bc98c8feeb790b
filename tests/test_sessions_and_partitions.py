import random

from pyspark.sql import functions as F

from flowyard.operators.partitions import (
    cluster_and_sort, coalesce_partitions, observe_counters, partition_profile, rebalance, sample_rows,
)
from flowyard.operators.sessions import gap_sessions
from flowyard.plans.members import tag_lines


def brute_sessions(events, gap):
    out = {}
    by_key = {}
    for k, t, v in events:
        by_key.setdefault(k, []).append((t, v))
    for k, evs in by_key.items():
        evs.sort()
        start = last = None
        vals = set()
        n = 0
        for t, v in evs:
            if start is None or t > last + gap:
                if start is not None:
                    out[(k, start)] = (last, n, len(vals))
                start, vals, n = t, set(), 0
            last = t
            n += 1
            vals.add(v)
        out[(k, start)] = (last, n, len(vals))
    return out


def test_gap_sessions_match_brute_force(spark):
    rnd = random.Random(7)
    gap = 100
    events = []
    for _ in range(3000):
        k = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 20)}"
        events.append((k, rnd.randint(0, 20000), f"s{rnd.randint(0, 5)}"))
    # Edge cases: exactly one gap apart shares a session, one more opens a new one.
    events += [("edge", 0, "a"), ("edge", 100, "a"), ("edge", 201, "b"), ("edge", 199, "b"), ("edge", 500, "c")]
    df = spark.createDataFrame(events, "k string, t long, v string")
    got = {(r.k, r.start_ms): (r.last_ms, r.events, r.distinct_values)
           for r in gap_sessions(df, "k", "t", gap, distinct_of="v").collect()}
    assert got == brute_sessions(events, gap)
    assert got[("edge", 0)] == (201, 4, 2)


def test_sessions_of_more_events_take_more_tasks(spark):
    df = spark.range(1000).select((F.col("id") % 90).alias("k"), (F.col("id") * 37).alias("t"), (F.col("id") % 7).alias("v"))
    few, many = (gap_sessions(df, "k", "t", 5000, distinct_of="v", events_per_task=n) for n in (1000, 50))
    assert (few.rdd.getNumPartitions(), many.rdd.getNumPartitions()) == (1, 20)
    assert sorted(few.collect()) == sorted(many.collect())


def test_sessions_without_values_take_more_tasks_too(spark):
    df = spark.range(1000).select((F.col("id") % 90).alias("k"), (F.col("id") * 37).alias("t"))
    sessions = gap_sessions(df, "k", "t", 5000, events_per_task=100)
    assert sessions.rdd.getNumPartitions() == 10 and sessions.agg(F.sum("events")).first()[0] == 1000


def test_events_are_dealt_out_before_they_are_reduced(spark):
    df = spark.range(1000).select((F.col("id") % 90).alias("k"), (F.col("id") * 37).alias("t"), (F.col("id") % 7).alias("v"))
    for distinct_of in (None, "v"):
        plan = gap_sessions(df, "k", "t", 5000, distinct_of, events_per_task=100)._jdf.queryExecution().executedPlan().toString()
        assert "Aggregate" in plan and "Aggregate" not in plan.split("Exchange")[-1]


def test_only_events_of_frequent_keys_are_shuffled_twice(spark):
    rare = spark.range(1000).select((F.col("id") % 500).alias("k"), (F.col("id") * 37).alias("t"), (F.col("id") % 7).alias("v"))
    frequent = spark.range(1000).select(F.lit(-1).cast("long").alias("k"), F.col("id").alias("t"), (F.col("id") % 7).alias("v"))
    # Rows that reach the tasks that put events in order: every event of a rare key, few of a frequent one.
    for events, most in ((rare, 1000), (rare.unionAll(frequent), 1020)):
        sessions = gap_sessions(events, "k", "t", 5000, distinct_of="v", events_per_task=100)
        node = sessions._jdf.queryExecution().executedPlan()
        sessions.collect()
        while node.nodeName() != "Exchange":
            node = node.children().apply(0)
        assert 1000 <= node.metrics().apply("shuffleRecordsWritten").value() <= most


def test_sessions_of_null_keys_and_values_and_repeated_events(spark):
    events = [(None, 0, None), (None, 50, "a"), (None, 50, "a"), ("a", 0, None), ("a", 101, "b"), ("a", None, "c")] + [("hot", i // 2, f"s{i % 3}") for i in range(400)]
    df = spark.createDataFrame(events, "k string, t long, v string")
    for events_per_task in (1000, 40):
        sessions = gap_sessions(df, "k", "t", 100, distinct_of="v", events_per_task=events_per_task)
        assert {(r.k, r.start_ms, r.last_ms, r.events, r.distinct_values) for r in sessions.collect()} == {
            (None, 0, 50, 3, 1), ("a", 0, 0, 1, 0), ("a", 101, 101, 1, 1), ("hot", 0, 199, 400, 3)}
    assert gap_sessions(df.limit(0), "k", "t", 100).count() == 0


def test_rebalance_and_coalesce(spark):
    df = spark.range(0, 10_000, numPartitions=3).withColumn("k", F.col("id") % 7)
    out = rebalance(df, 8)
    assert out.rdd.getNumPartitions() == 8
    sizes = [r.rows for r in partition_profile(out).collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 0.01 * (10_000 / 8) + 1
    assert sorted(r.origin for r in out.select("origin").distinct().collect()) == [0, 1, 2]
    assert coalesce_partitions(df.repartition(6), 2).rdd.getNumPartitions() <= 2
    assert "Exchange" not in coalesce_partitions(df, 2)._jdf.queryExecution().executedPlan().toString()


def test_rebalanced_rows_travel_packed(spark):
    df = spark.range(0, 40_000, numPartitions=2).select("id", F.concat(F.lit("www.shop.example/"), F.col("id") % 9).alias("site"),
                                                        F.when(F.col("id") % 3 > 0, F.timestamp_millis("id")).alias("at"))
    out = rebalance(df, 8, None)
    assert "block" in out._jdf.queryExecution().executedPlan().toString().split("Exchange")[1]
    assert out.schema == df.schema and sorted(out.collect(), key=lambda r: r.id) == df.orderBy("id").collect()
    assert {r.rows for r in partition_profile(out).collect()} == {5000}
    assert rebalance(df.limit(0), 8).count() == 0


def test_cluster_and_sort(spark):
    rows = [(f"s{i % 5}", (i * 7919) % 1000) for i in range(500)]
    df = spark.createDataFrame(rows, "site string, t long")
    out = cluster_and_sort(df, "site", ["site", "t"], 3)
    parts = out.rdd.glom().collect()
    seen = {}
    for i, part in enumerate(parts):
        assert part == sorted(part, key=lambda r: (r.site, r.t))
        for r in part:
            assert seen.setdefault(r.site, i) == i
    assert sum(len(p) for p in parts) == 500


def test_frequent_key_is_sorted_in_stretches(spark):
    rows = [(None if i % 11 == 0 else "hot" if i % 3 else f"s{i % 5}", None if i % 50 == 0 else (i * 7919) % 1000, f"r{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "site string, t long, row string")
    out = cluster_and_sort(df, "site", ["site", "t"], 3, rows_per_stretch=100)
    parts = [[tuple(r) for r in part] for part in out.rdd.glom().collect()]
    place = lambda r: (r[0] or "", -1 if r[1] is None else r[1])
    assert len(parts) == 3 and all([place(r) for r in part] == sorted(map(place, part)) for part in parts)
    assert sum(len({r[0] for r in part}) for part in parts) == len({r[0] for r in rows})
    assert sorted((r for part in parts for r in part), key=lambda r: r[2]) == sorted(rows, key=lambda r: r[2])
    # The partition of a key sorts blocks, not rows.
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "block" in plan.split("Exchange")[1] and out.schema == df.schema


def test_rows_of_rare_keys_are_sorted_where_they_land(spark):
    rows = [(None if i % 11 == 0 else "hot" if i % 3 else f"s{i % 40}", None if i % 50 == 0 else (i * 7919) % 1000, f"r{i // 2}") for i in range(3000)]
    df = spark.createDataFrame(rows, "site string, t long, row string")
    place = lambda r: (r[0] or "", -1 if r[1] is None else r[1])
    for rows_per_stretch, packs in ((100, 1), (5000, 0)):
        out = cluster_and_sort(df, "site", ["site", "t"], rows_per_stretch=rows_per_stretch)
        parts = [[tuple(r) for r in part] for part in out.rdd.glom().collect()]
        assert all([place(r) for r in part] == sorted(map(place, part)) for part in parts)
        assert sum(len({r[0] for r in part}) for part in parts) == len({r[0] for r in rows})
        assert sorted((r for part in parts for r in part), key=str) == sorted(rows, key=str)
        # Only frequent keys travel as blocks, after a first shuffle of their rows.
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning(site") == 1 + 2 * packs and out.schema == df.schema


def test_sampling_repeatable_and_bounded(spark):
    df = spark.range(0, 20_000, numPartitions=4)
    a = sorted(r.id for r in sample_rows(df, 0.1, 42, row=["id"]).collect())
    assert a == sorted(r.id for r in sample_rows(df, 0.1, 42, row=["id"]).collect())
    assert abs(len(a) - 2000) <= 4 * (0.09 * 20_000) ** 0.5 + 1 and len(set(a)) == len(a)
    b = [r.id for r in sample_rows(df, 0.1, 42, with_replacement=True, row=["id"]).collect()]
    assert abs(len(b) - 2000) <= 4 * (0.1 * 20_000) ** 0.5 + 1


def test_observed_counters(spark):
    df = spark.createDataFrame([("a",), ("",), (None,)], "u string")
    seen, obs = observe_counters(df, "t", rows=F.count(F.lit(1)), empty=F.count(F.when(F.col("u") == "", 1)))
    seen.write.format("noop").mode("overwrite").save()
    assert obs.get == {"rows": 3, "empty": 1}


def test_tag_modes_agree(spark):
    rows = [("f1", i, f"line {i}" if i % 3 else "") for i in range(1, 50)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string").repartition(3)
    results = [sorted(tuple(r) for r in tag_lines(df, "selected", m).collect()) for m in ("lazy", "rows", "buffered")]
    assert results[0] == results[1] == results[2]
    assert ("f1", 3, "selected") in results[0] and ("f1", 1, "line 1selected") in results[0]

"""Multi-batch stream behaviour on small files written by the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from flowyard.plans import enrolments
from flowyard.plans.enrolments import first_arrival
from flowyard.plans.score_events import dynamic_filter_writer, parse_score_events, stepped_allow_list
from flowyard.plans.enrolments import interval_join_pipeline
from flowyard.plans.traffic_stream import hourly_traffic
from flowyard.sources.tables import SCHEMAS
from flowyard.streaming import run
from flowyard.streaming.joins import interval_left_join
from flowyard.streaming.state import running_position
from flowyard.streaming.windows import slide_counts

START = dt.datetime(2025, 3, 3, 9, 30)
T0 = int(START.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)

# Seconds after the start, and words; the last line comes late.
TIMED_LINES = [f"{T0 + 1000 * second} {words}" for second, words in [
    (1, "lamp,stone"), (6, "stone,stone,harbor"), (12, "lamp"), (27, "harbor,lamp"), (8, "moss")]]


def land(spark, folder, rows, schema, files=1):
    df = spark.createDataFrame(rows, schema)
    size = -(-len(rows) // files)
    for i in range(files):
        part = rows[i * size:(i + 1) * size]
        if part:
            spark.createDataFrame(part, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/f{i:03d}")
    return df


def stream_of(spark, folder, schema, per_trigger=1):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", per_trigger) \
        .option("recursiveFileLookup", "true").parquet(folder)


def test_running_position_across_batches(spark, scratch):
    schema = "key string, topic string, partition int, offset bigint, timestamp timestamp"
    base = dt.datetime(2025, 6, 9)
    rows = [("k1" if i % 3 else "k2", "t", i % 2, i, base + dt.timedelta(seconds=i)) for i in range(30)]
    # The last file brings a record that is earlier than all others of its key.
    rows += [(None, "t", 0, 99, base), ("k1", "t", 0, 100, base - dt.timedelta(seconds=5))]
    land(spark, f"{scratch}/in", rows, schema, files=3)
    got = running_position(stream_of(spark, f"{scratch}/in", schema), "key", "timestamp",
                           ["topic", "partition", "offset"], f"{scratch}/r").collect()
    for k in ("k1", "k2"):
        seq = sorted((r.timestamp, r.running) for r in got if r.key == k)
        assert [r for _, r in seq] == list(range(1, len(seq) + 1))
    assert len(got) == 31


def test_first_arrival_exact_in_any_order(spark, scratch):
    schema = SCHEMAS["enrol_feed"]
    ts = dt.datetime(2025, 6, 9)
    rows = [(5, ts, 1, "Ann", 30), (2, ts, 1, "Ann", 31), (7, ts, 1, "ann", 32), (3, ts, 2, None, 40),
            (1, ts, 2, None, 41), (4, ts, 3, "Bo", None)]
    land(spark, f"{scratch}/in", rows, schema, files=3)
    firsts = first_arrival(stream_of(spark, f"{scratch}/in", schema), ["person_id", "person_name"], "arrival_seq")
    got = run.run_to_result(firsts, "d", f"{scratch}/d", output_mode="update", keys=["person_id", "person_name"])
    assert sorted(r.arrival_seq for r in got.collect()) == [1, 2, 4, 7]


def test_interval_join_bounds(spark, scratch):
    base = dt.datetime(2025, 6, 9)
    left = [(1, base, 1), (2, base + dt.timedelta(seconds=100), 2), (3, base + dt.timedelta(seconds=200), 3)]
    right = [(10, base + dt.timedelta(seconds=10), 1), (11, base + dt.timedelta(seconds=10, milliseconds=1), 1),
             (12, base + dt.timedelta(seconds=99), 2), (13, base + dt.timedelta(seconds=100), 2)]
    lschema, rschema = "l_seq bigint, lts timestamp, lid bigint", "r_seq bigint, rts timestamp, rid bigint"
    land(spark, f"{scratch}/l", left, lschema)
    land(spark, f"{scratch}/r", right, rschema)
    joined = interval_left_join(spark.read.parquet(f"{scratch}/l/f000"), spark.read.parquet(f"{scratch}/r/f000"),
                                "lid", "rid", "lts", "rts", "10 seconds")
    got = sorted((r.l_seq, r.r_seq) for r in joined.collect())
    assert got == [(1, 10), (2, 13), (3, None)]


def test_dynamic_allow_list_per_batch(spark, scratch):
    rows = [(i, f"n{i},{(i % 15) + 1},50") for i in range(70)]
    land(spark, f"{scratch}/in", rows, "seq bigint, line string", files=7)
    parsed = parse_score_events(stream_of(spark, f"{scratch}/in", "seq bigint, line string"))
    q = run.start(parsed, "dyn", f"{scratch}/ck", foreach_batch=dynamic_filter_writer(f"{scratch}/out", stepped_allow_list))
    run.drain(q)
    out = run.read_batches(spark, f"{scratch}/out", parsed.schema).collect()
    assert {r.batch_id for r in out} <= set(range(7))
    for r in out:
        assert r.subject_id in stepped_allow_list(r.batch_id)
    assert any(r.batch_id >= 5 and r.subject_id >= 10 for r in out)


def test_two_runs_of_a_job_share_a_session(spark, scratch):
    rows = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 5).load()
    both = [run.start(rows, "twice", f"{scratch}/{k}", trigger={"processingTime": "1 hour"},
                      foreach_batch=run.batch_writer(f"{scratch}/out{k}")) for k in range(2)]
    assert both[0].name != both[1].name
    for q in both:
        run.stop_gracefully(q)


def test_progress_log_keeps_every_batch(spark, scratch):
    land(spark, f"{scratch}/in", [(k,) for k in range(105)], "n int", files=105)
    with run.ProgressLog(spark) as log:
        q = run.start(stream_of(spark, f"{scratch}/in", "n int"), "many", f"{scratch}/ck", fmt="noop")
        run.drain(q)
        reports = log.table({"many": q}).collect()
    assert {r.batch_id for r in reports if r.event == "progress"} >= set(range(105))
    assert sorted(r.event for r in reports if r.event != "progress") == ["start", "stop"]
    assert {r.query for r in reports} == {"many"}


def test_hourly_traffic_over_batches_and_a_restart(spark, scratch):
    at = lambda minute: START + dt.timedelta(minutes=minute)
    visits = [(at(0), "s", "a"), (at(1), "s", "a"), (at(40), "s", "a"), (at(2), "s", "b"), (at(3), "s", None), (at(4), None, "b")]
    schema = "event_ts timestamp, site string, ip string"
    land(spark, f"{scratch}/in", visits, schema, files=3)
    for _ in range(2):
        table = hourly_traffic(stream_of(spark, f"{scratch}/in", schema), f"{scratch}/run").collect()
        assert sorted((r.window_start.hour, r.site or "", r.pv, r.uv) for r in table) == \
            [(9, "", 1, 1), (9, "s", 4, 2), (10, "s", 1, 1)]


def test_per_batch_counts_do_not_carry_over(spark, scratch):
    from flowyard.plans.text import per_batch_word_counts_writer
    schema = "doc_name string, line_no int, line string"
    rows = [("d1", 1, "a b a"), ("d1", 2, ""), ("d2", 1, "a  c ")]
    land(spark, f"{scratch}/in", rows, schema, files=2)
    q = run.start(stream_of(spark, f"{scratch}/in", schema), "pb", f"{scratch}/ck",
                  foreach_batch=per_batch_word_counts_writer(f"{scratch}/out"))
    run.drain(q)
    got = spark.read.parquet(f"{scratch}/out").collect()
    table = {(r.batch_id, r.doc_name, r.word): r["count"] for r in got}
    assert table[(0, "d1", "a")] == 2 and table[(0, "d1", "")] == 1
    assert table[(1, "d2", "a")] == 1 and table[(1, "d2", "")] == 1 and table[(1, "d2", "c")] == 1


def test_reuse_cuts_lineage(spark):
    from flowyard.operators.partitions import reuse
    df = spark.range(100).withColumn("x", F.col("id") * 2)
    saved = reuse(df)
    assert saved.count() == 100 and "Scan ExistingRDD" in saved._jdf.queryExecution().executedPlan().toString()


def test_member_upsert_incremental_and_rerun(spark, scratch):
    from flowyard.plans.members import read_members, upsert_writer
    schema = "file_name string, line_no int, line string"
    # Member lines made up for the test, one landing file per write.
    files = [
        [("m/b-1.txt", 1, "1 ann 20"), ("m/b-1.txt", 2, "2 bo 30"), ("m/b-1.txt", 3, "3 cy x")],
        [("m/b-2.csv", 1, "1,ann,21,extra"), ("m/b-2.csv", 2, "3,cy,40")],
        [("m/b-3.json", 1, '{"id": 2, "name": "bo", "age": "31"}'), ("m/b-3.json", 2, '{"id": 1, "na')],
    ]
    for i, rows_ in enumerate(files):
        spark.createDataFrame(rows_, schema).coalesce(1).write.parquet(f"{scratch}/in/f{i}")

    def run_once():
        q = run.start(stream_of(spark, f"{scratch}/in", schema), "upsert", f"{scratch}/ck",
                      foreach_batch=upsert_writer(f"{scratch}/members"))
        run.drain(q)
        return q

    q = run_once()
    last = q.lastProgress["batchId"]
    got = {r.id: (r.name, r.age, r.source_file) for r in read_members(spark, f"{scratch}/members", last + 1).collect()}
    assert got == {1: ("ann", 21, "m/b-2.csv"), 2: ("bo", 31, "m/b-3.json"), 3: ("cy", 40, "m/b-2.csv")}
    again = run_once()
    assert again.lastProgress is None or again.lastProgress["numInputRows"] == 0


def test_member_table_after_every_batch(spark, scratch):
    """Eleven batches, some of them written twice, give what one pass over their records gives."""
    from flowyard.plans.members import read_members, upsert_writer
    rng, merge, want = random.Random(9), upsert_writer(f"{scratch}/members"), {}
    assert read_members(spark, f"{scratch}/members", 0).collect() == []
    for k in range(11):
        lines = [(f"m/b-{k:02}.txt", i, f"{rng.randrange(12)} n{k} {rng.randrange(90)}") for i in range(0 if k == 4 else 5)]
        for _ in range(1 + k % 2):
            merge(spark.createDataFrame(lines, "file_name string, line_no int, line string"), k)
        want.update({int(line.split()[0]): (line.split()[1], int(line.split()[2]), file) for file, _, line in lines})
        if k in (0, 4, 6, 7, 10):
            assert {r.id: tuple(r)[1:] for r in read_members(spark, f"{scratch}/members", k + 1).collect()} == want
    written = spark.read.parquet(f"{scratch}/members").groupBy("file_name", "line_no").count()
    assert written.agg(F.max("count")).first()[0] <= 4


def test_feed_ranges_follow_the_rows(spark, scratch):
    from flowyard.streaming import feed_source
    for first in (0, 40):
        spark.range(first, first + 40, 1, 3).select(F.col("id").alias("seq")).write.mode("append").parquet(f"{scratch}/feed")
    feed = feed_source.read_feed(spark, f"{scratch}/feed", "seq bigint", "seq", partitions=2, max_partition_rows=10)
    got = run.run_to_result(feed.withColumn("task", F.spark_partition_id()), "ranges", f"{scratch}/q").collect()
    assert sorted(r.seq for r in got) == list(range(80)) and len({r.task for r in got}) == 8


def test_interval_join_keeps_late_matches(spark, scratch):
    """Four arrivals, a late grade and a late enrolment among them, give what one arrival gives."""
    at = lambda s: START + dt.timedelta(seconds=s)
    enrols = [(1, at(0), 1, "a", 20), (2, at(100), 2, "b", 30), (3, at(200), 3, "c", 40), (4, at(20), 4, "d", 50)]
    grades = [(1, at(60), 9, "z", 1), (2, at(105), 2, "b", 2), (3, at(25), 4, "d", 3), (4, at(5), 1, "a", 4)]
    results = []
    for arrivals in (1, 4):
        folder = f"{scratch}/{arrivals}"
        for k in range(arrivals):
            for table, rows in (("enrol_feed", enrols), ("grade_feed", grades)):
                part = rows if arrivals == 1 else rows[k:k + 1]
                spark.createDataFrame(part, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")
            result, _ = interval_join_pipeline(spark, folder, f"{folder}/run")
        results.append(sorted((r.enrol_seq, r.grade_seq) for r in result.select("enrol_seq", F.coalesce("grade_seq", F.lit(0)).alias("grade_seq")).collect()))
    assert results == [[(1, 4), (2, 2), (3, 0), (4, 3)]] * 2


def test_positions_move_for_late_records(spark, scratch):
    """Several batches, with late records, give every record's final position; only
    records after a late one get a new position."""
    rng = random.Random(8)
    records = [(rng.choice(["a", "a", "b", None]), START + dt.timedelta(seconds=n + rng.choice([0, 0, 0, -40])), n) for n in range(120)]
    feed = spark.createDataFrame(records, "key string, at timestamp, n bigint")
    for _ in run.land_in_order(feed.coalesce(1), "n", f"{scratch}/in", 5):
        got = running_position(spark.readStream.schema(feed.schema).parquet(f"{scratch}/in"), "key", "at", ["n"], f"{scratch}/job")
    want = {}
    for key in "ab":
        want |= {r[2]: i + 1 for i, r in enumerate(sorted((r for r in records if r[0] == key), key=lambda r: r[1:]))}
    assert {r.n: r.running for r in got.collect()} == want
    written = spark.read.parquet(f"{scratch}/job/positions").count()
    assert len(want) < written < 2.5 * len(want)


def test_sliding_counts_add_and_remove(spark):
    rng = random.Random(9)
    seconds = [(rng.choice(["a", None]), 1000 + rng.choice([0, 1, 2, 3, 4, 9, 30, 31]), rng.randint(1, 3)) for _ in range(12)]
    slots = {}
    for key, second, n in seconds:
        slots[key, second] = slots.get((key, second), 0) + n
    for size, slide, start in ((5, 2, 1), (5, 1, 0), (4, 4, 0), (3, 2, 0)):
        want = {}
        for at in range(900, 1100):
            for (key, second), n in slots.items():
                if (at - start) % slide == 0 and at <= second < at + size:
                    want[at, key] = want.get((at, key), 0) + n
        df = spark.createDataFrame([(k, s, n) for (k, s), n in slots.items()], "key string, second bigint, n bigint")
        got = slide_counts(df, "key", size, slide, start).select(F.unix_seconds("window_start").alias("at"), "key", "count").collect()
        assert {(r["at"], r["key"]): r["count"] for r in got} == want


def test_interval_join_reports_watermarks(spark, scratch, monkeypatch):
    monkeypatch.setattr(enrolments, "fresh_path", lambda spark, job: f"{scratch}/{job}")
    at = START + dt.timedelta(seconds=7)
    spark.createDataFrame([(1, START, 1, "a", 20), (2, at, 1, "a", 20)], SCHEMAS["enrol_feed"]).coalesce(1).write.parquet(f"{scratch}/enrol_feed.parquet")
    spark.createDataFrame([(1, at, 1, "a", 5)], SCHEMAS["grade_feed"]).coalesce(1).write.parquet(f"{scratch}/grade_feed.parquet")
    row, = enrolments.enrol_grade_interval_join(spark, scratch).collect()
    assert (row.enrol_seq, row.grade_seq) == (1, 1)
    reports = spark.read.parquet(f"{scratch}/enrol_grade_interval_join/watermarks").where("event = 'progress'").collect()
    assert {r.query for r in reports} == {"enrol_first_arrivals", "grade_first_arrivals", "enrol_grade_join"}
    assert all(r.watermark for r in reports)


def test_feed_ranges_skip_gaps(spark, scratch):
    """Arrival numbers far apart need no more tasks than their rows do."""
    from flowyard.streaming import feed_source
    wanted = [k * 10 ** 12 + i for k in range(4) for i in range(10)]
    for k in range(4):
        spark.range(k * 10 ** 12, k * 10 ** 12 + 10, 1, 1).select(F.col("id").alias("seq")).write.mode("append").parquet(f"{scratch}/feed")
    reader = feed_source._FeedReader(None, {"path": f"{scratch}/feed", "numPartitions": "2", "maxPartitionRows": "10"})
    tasks = reader.partitions(reader.initialOffset(), reader.latestOffset())
    assert len(tasks) == 4 and all(len(task.files) == 1 for task in tasks)
    feed = feed_source.read_feed(spark, f"{scratch}/feed", "seq bigint", "seq", partitions=2, max_partition_rows=10)
    assert sorted(r.seq for r in run.run_to_result(feed, "gaps", f"{scratch}/q").collect()) == wanted

"""Jobs without one fixed result, checked by their laws on the sf0.001 and
odd tables."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from flowyard.plans import enrolments, members, score_events, topics, traffic, traffic_stream
from flowyard.sources.tables import ACCESS_LOG_COLUMNS, read_table
from tests.sqlcheck import duck, rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _log(spark, data_dir):
    return read_table(spark, data_dir, "access_log")


def test_samples_are_sub_bags_and_sized(spark, data_dir):
    log = rows(_log(spark, data_dir))
    n = sum(log.values())
    s = rows(traffic.site_sample(spark, data_dir))
    assert not (s - log) and abs(sum(s.values()) - 0.1 * n) <= 4 * (0.09 * n) ** 0.5 + 1
    assert s == rows(traffic.site_sample(spark, data_dir))
    r = rows(traffic.log_sample_with_replacement(spark, data_dir))
    assert set(r) <= set(log) and abs(sum(r.values()) - 0.1 * n) <= 4 * (0.1 * n) ** 0.5 + 1


def test_rebalance_keeps_rows(spark, data_dir):
    out = traffic.rebalance_log(spark, data_dir)
    assert out.rdd.getNumPartitions() == 8
    assert rows(out.select(*ACCESS_LOG_COLUMNS)) == rows(_log(spark, data_dir))
    prof = traffic.partition_profile(spark, data_dir)
    assert prof.agg(F.sum("rows")).first()[0] == _log(spark, data_dir).count()


def test_approx_visitors_within_bounds(spark, data_dir):
    exact = {r.site: (r.pv, r.uv) for r in _log(spark, data_dir).groupBy("site")
             .agg(F.count(F.lit(1)).alias("pv"), F.countDistinct("ip").alias("uv")).collect()}
    got = {r.site: (r.pv, r.uv_approx) for r in traffic.approx_site_visitors(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for site, (pv, est) in got.items():
        assert pv == exact[site][0]
        assert abs(est - exact[site][1]) <= 0.05 * exact[site][1] + 20


def test_daily_visitors_stream_within_bounds(spark, data_dir):
    log = _log(spark, data_dir).withColumn("day", F.to_date(F.timestamp_millis("epoch_ms")))
    exact = {(r.day, r.site): (r.pv, r.uv) for r in log.groupBy("day", "site")
             .agg(F.count(F.lit(1)).alias("pv"), F.countDistinct("ip").alias("uv")).collect()}
    got = {(r.day, r.site): (r.pv, r.uv_approx)
           for r in traffic_stream.daily_visitors_approx_stream(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for k, (pv, est) in got.items():
        assert pv == exact[k][0] and abs(est - exact[k][1]) <= 0.05 * exact[k][1] + 20


def test_member_json_load(spark, data_dir):
    out = members.member_json_load(spark, data_dir)
    assert out.columns == ["age", "id", "name"]
    assert dict(out.dtypes)["age"] == "string"
    sql = """SELECT count(*) FROM member_files WHERE suffix(file_name, '.json') AND line <> ''
             AND json_valid(line) AND json_type(line) = 'OBJECT'"""
    (valid_objects,), = duck(sql, data_dir).keys()
    assert out.count() == valid_objects


def test_member_upsert_last_valid_wins(spark, data_dir):
    lines = read_table(spark, data_dir, "member_files")
    recs = members.parse_member_records(lines).collect()
    want = {}
    for r in sorted(recs, key=lambda r: (r.file_name, r.line_no)):
        want[r.id] = (r.name, r.age, r.file_name)
    got = {r.id: (r.name, r.age, r.source_file) for r in members.member_upsert(spark, data_dir).collect()}
    assert got == want


def test_catalog_insert_twice_doubles(spark, data_dir):
    from flowyard.session import unique_name
    rows_ = members.members_load_declared(spark, data_dir)
    db = unique_name("twice")
    members.append_members_to_catalog(spark, rows_, db, "members")
    again = members.append_members_to_catalog(spark, rows_, db, "members")
    assert again.count() == 2 * rows_.count()
    listing = members.catalog_listing(spark, data_dir)
    kinds = {r.kind for r in listing.select("kind").distinct().collect()}
    assert kinds == {"database", "table", "function"}


def test_strict_member_load_fails(spark, data_dir):
    lines = read_table(spark, data_dir, "member_files").where(F.col("file_name").endswith(".txt"))
    _valid, bad = members.parse_space_members(lines)
    if bad.count():
        strict, _ = members.parse_space_members(lines, strict=True)
        with pytest.raises(Exception):
            strict.collect()


def test_dynamic_filter_and_ledger(spark, data_dir):
    out = score_events.stream_dynamic_filter(spark, data_dir).collect()
    assert all(r.subject_id in score_events.stepped_allow_list(r.batch_id) for r in out)
    assert {r.batch_id >= 5 for r in out} == {False, True}
    led = topics.kafka_offset_ledger(spark, data_dir)
    assert led.agg(F.sum("records")).first()[0] == read_table(spark, data_dir, "kafka_records").count()


def test_bounded_dedup_option(spark, data_dir):
    bounded = enrolments.enrol_dedup(spark, data_dir, watermark="1 hour").collect()
    exact = enrolments.enrol_dedup(spark, data_dir).collect()
    keys = [(r.person_id, r.person_name) for r in bounded]
    assert len(keys) == len(set(keys)) and set(keys) == {(r.person_id, r.person_name) for r in exact}
    feed = rows(read_table(spark, data_dir, "enrol_feed"))
    assert all(tuple(r) in {tuple(k) for k in feed} for r in rows_of(bounded))


def rows_of(collected):
    from tests.sqlcheck import norm
    return [tuple(norm(x) for x in r) for r in collected]

"""Physical-plan checks: top-k nodes, pushed filters, pruned columns, and no
Python evaluation in jobs built from Spark expressions."""

import os

import pytest
from pyspark.sql import functions as F

from flowyard.operators.partitions import tasks_for_size
from flowyard.plans import people, readings, scores, text, traffic, visitors


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.001")


def test_global_top_k_is_take_ordered(spark, d):
    assert "TakeOrderedAndProject" in plan(traffic.top_sites_by_views(spark, d))


def test_per_group_top_n_limits_before_shuffle(spark, d):
    p = plan(traffic.top_sites_per_region(spark, d))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_filters_and_columns_reach_the_scan(spark, d):
    p = plan(traffic.allowed_site_rows(spark, d))
    assert "PushedFilters: [In(site, [" in p
    p = plan(traffic.viewers_without_purchase(spark, d))
    assert "PushedFilters: [IsNotNull(action), EqualTo(action,View)]" in p
    assert "ReadSchema: struct<user_id:string,action:string>" in p
    assert "ReadSchema: struct<site:string>" in plan(traffic.top_sites_by_views(spark, d))


def test_dates_are_parsed_after_readings_are_reduced(spark, d):
    above, _, below = plan(readings.monthly_hottest_days(spark, d)).rpartition("keys=[reading_date")
    assert "regexp_extract" in above and "RLIKE" not in below and "regexp_extract" not in below


def test_log_table_has_one_file_per_day_and_share(spark, d, tmp_path):
    log = traffic.access_log(spark, d)
    days = log.select("visit_date").distinct().count()
    for rows_per_file, shares in ((10**6, 1), (log.count() // days // 2, 4)):
        target = tmp_path / str(rows_per_file)
        traffic.ingest_access_log(log, str(target), rows_per_file)
        files = len(list(target.rglob("*.parquet")))
        assert days <= files <= days * shares


@pytest.mark.parametrize("job", [
    traffic.top_sites_by_visitors, traffic.daily_site_traffic, traffic.visitor_sessions,
    traffic.viewers_who_bought, text.word_count_sql, scores.class_top_students,
    readings.monthly_hottest_days, people.enrol_grade_cogroup, people.person_mean_score,
])
def test_no_python_evaluation(spark, d, job):
    p = plan(job(spark, d))
    assert "EvalPython" not in p and "PythonUDF" not in p and "MapInPandas" not in p
    assert "WholeStageCodegen" in p or "*(" in p


def test_ingest_tasks_stay_small(spark, tmp_path):
    """A long day between short ones is written by tasks of about the wanted number of rows."""
    log = spark.range(2300).select(
        F.lit("10.0.0.1").alias("ip"), F.lit(None).cast("string").alias("region"),
        F.when(F.col("id") < 2000, "2025-06-15").otherwise(F.concat(F.lit("2025-06-"), F.lpad((F.col("id") % 30 + 1).cast("string"), 2, "0"))).alias("visit_date"),
        F.col("id").alias("epoch_ms"), F.lit("").alias("user_id"), F.lit("a").alias("site"), F.lit("View").alias("action"))
    table, removed = traffic.ingest_access_log(log.unionAll(log), str(tmp_path / "t"), 200)
    files = table.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert removed == 2300 and table.count() == 2300 and files <= 150


def test_cube_adds_up_one_level_at_a_time(spark, d):
    assert "Expand" not in visitors.traffic_cube(spark, d)._jdf.queryExecution().executedPlan().toString()


def test_rollup_deals_visits_out_before_they_are_reduced(spark, d):
    rollup = traffic.site_day_rollup(traffic.access_log(spark, d), 3)
    assert "Aggregate" in plan(rollup) and "Aggregate" not in plan(rollup).split("Exchange")[-1]
    assert sorted(rollup.collect()) == sorted(traffic.daily_site_traffic(spark, d).collect())


def test_tasks_grow_with_the_size_of_the_files(spark, d):
    log = traffic.access_log(spark, d)
    size = os.path.getsize(f"{d}/access_log.parquet")
    assert tasks_for_size(log) == 1 and tasks_for_size(log, size // 10) in (10, 11)


def test_rollup_counts_requests_without_known_visitors(spark):
    log = spark.createDataFrame([("d1", "a", "1", "u"), ("d1", "a", "1", "u"), ("d1", "a", "2", ""), ("d1", "a", None, "v"),
                                 ("d1", None, None, None), ("d2", "a", "1", None)], "visit_date string, site string, ip string, user_id string")
    rows = {(r.visit_date, r.site): (r.pv, r.uv, r.users) for r in traffic.site_day_rollup(log, 3).collect()}
    assert rows == {("d1", "a"): (4, 2, 2), ("d1", None): (1, 0, 0), ("d2", "a"): (1, 1, 0)}
    assert traffic.site_day_rollup(log.limit(0), 1).count() == 0

from pyspark.sql import functions as F

from flowyard.operators.aggregates import group_sorted_list, key_stats, sum_count_mean, ungroup
from flowyard.operators.ranking import lowest_n_list, lowest_n_rows, top_k, top_n_per_group
from flowyard.operators.relational import (
    all_pairs, bag_subtract, cogroup, equi_join, intersect_distinct, union_all,
)


def test_bag_subtract_keeps_left_repeats(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "v int")
    b = spark.createDataFrame([(2,), (None,)], "v int")
    assert sorted(r.v for r in bag_subtract(a, b).collect()) == [1, 1]
    c = spark.createDataFrame([(3,)], "v int")
    assert sorted((r.v for r in bag_subtract(a, c).collect()), key=lambda v: (v is None, v)) == [1, 1, 2, 2, None]


def test_sets(spark):
    a = spark.createDataFrame([(i,) for i in range(1, 6)], "v int")
    b = spark.createDataFrame([(i,) for i in range(6, 11)], "v int")
    c = spark.createDataFrame([(i,) for i in range(3, 9)], "v int")
    assert sorted(r.v for r in union_all(a, b).collect()) == list(range(1, 11))
    assert sorted(r.v for r in intersect_distinct(c, a).collect()) == [3, 4, 5]
    assert sorted(r.v for r in bag_subtract(c, a).collect()) == [6, 7, 8]
    assert all_pairs(a, b.withColumnRenamed("v", "w")).count() == 25


def test_keyed_bag_joins(spark):
    left = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", 4)], "k string, v int")
    right = spark.createDataFrame([("a", 10), ("a", 20), ("b", 30), ("d", 40)], "k string, w int")
    counts = {how: equi_join(left, right, "k", how).count() for how in ("inner", "left", "right", "full")}
    assert counts == {"inner": 5, "left": 6, "right": 6, "full": 7}
    full = equi_join(left, right, "k", "full")
    assert sorted(r.k for r in full.select("k").distinct().collect()) == ["a", "b", "c", "d"]


def test_null_safe_join(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, v int")
    right = spark.createDataFrame([(None, 10), ("a", 20)], "k string, w int")
    assert equi_join(left, right, "k").count() == 1
    got = sorted(equi_join(left, right, "k", null_safe=True).collect(), key=lambda r: r.v)
    assert [(r.k, r.v, r.w) for r in got] == [(None, 1, 10), ("a", 2, 20)]


def test_cogroup_empty_lists(spark):
    left = spark.createDataFrame([(1, 30), (1, None), (2, 5)], "p bigint, age int")
    right = spark.createDataFrame([(1, 7), (3, 9), (3, 1)], "p bigint, score int")
    got = {r.p: (r.ages, r.scores) for r in cogroup(left, right, "p", "age", "score", "ages", "scores").collect()}
    assert got == {1: ([None, 30], [7]), 2: ([5], []), 3: ([], [1, 9])}


PEOPLE = [("ivo", 31), ("ivo", 94), ("ivo", 58), ("ivo", 12), ("mara", 77), ("mara", 45), ("tess", 66)]


def test_key_stats_and_means(spark):
    df = spark.createDataFrame(PEOPLE + [("d", -7), ("d", -2), ("e", None)], "name string, score int")
    got = {r.name: (r.total, r.max_value, r.min_value, r.n, r.int_mean) for r in key_stats(df, "name", "score").collect()}
    assert got["ivo"] == (195, 94, 12, 4, 48) and got["mara"] == (122, 77, 45, 2, 61) and got["tess"] == (66, 66, 66, 1, 66)
    assert got["d"][4] == -4  # -9 / 2 truncates toward zero
    joined = {r.name: (r.total, r.n, r.int_mean) for r in sum_count_mean(df, "name", "score").collect()}
    assert joined["ivo"] == (195, 4, 48) and "e" not in joined
    big = spark.createDataFrame([("x", 2_000_000_000), ("x", 2_000_000_000)], "name string, score int")
    assert key_stats(big, "name", "score").first().total == 4_000_000_000


def test_lowest_and_lists(spark):
    df = spark.createDataFrame(PEOPLE + [("d", 5), ("d", 5), ("d", 5)], "name string, score int")
    rows = {(r.name, r.pos): r.score for r in lowest_n_rows(df, "name", "score", 2).collect()}
    assert rows[("ivo", 1)] == 12 and rows[("ivo", 2)] == 31 and rows[("d", 2)] == 5
    lists = {r.name: r.v for r in lowest_n_list(df, "name", "score", 2, "v").collect()}
    assert lists == {"ivo": [12, 31], "mara": [45, 77], "tess": [66], "d": [5, 5]}
    full = group_sorted_list(df, "name", "score", "all")
    assert {r.name: r.all for r in full.collect()}["mara"] == [45, 77]
    assert ungroup(full, "name", "all", "score").count() == df.count()


def test_top_k_and_per_group_ties(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 1), ("d", 5)], "site string, pv long")
    got = [(r["rank"], r.site) for r in top_k(df, [F.desc("pv"), F.asc("site")], 3).collect()]
    assert got == [(1, "d"), (2, "a"), (3, "b")]
    g = spark.createDataFrame([(None, "x", 2), (None, "y", 2), ("r", "z", 1)], "region string, site string, pv long")
    ranked = top_n_per_group(g, ["region"], [F.desc("pv"), F.asc("site")], 1).collect()
    assert sorted((r.region or "", r.site) for r in ranked) == [("", "x"), ("r", "z")]

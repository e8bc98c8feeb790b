"""Levels of subjects against a dense least-squares solution."""

import random

import numpy as np
import pytest

from flowyard.plans.subject_levels import additive_levels, fair_subject_levels

SCORES = "name string, subject_id int, score int"


def exact_levels(data):
    """Levels by dense least squares, shifted so that connected subjects keep their mean score."""
    names, ids = sorted({r[0] for r in data}), sorted({r[1] for r in data})
    terms = np.zeros((len(data), len(names) + len(ids)))
    for i, (name, subject, _) in enumerate(data):
        terms[i, names.index(name)] = terms[i, len(names) + ids.index(subject)] = 1
    scores = np.array([r[2] for r in data], float)
    level = dict(zip(ids, np.linalg.lstsq(terms, scores, rcond=None)[0][len(names):]))
    group = {s: s for s in ids}
    for _ in ids:
        for name in names:
            own = {s for n, s, _ in data if n == name}
            low = min(group[s] for s in own)
            group.update({s: low for s in own})
    for g in set(group.values()):
        rows = [r for r in data if group[r[1]] == g]
        shift = np.mean([r[2] - level[r[1]] for r in rows])
        level.update({s: level[s] + shift for s in ids if group[s] == g})
    return level


def test_levels_match_dense_solution(spark):
    rng = random.Random(2)
    data = []
    for i in range(120):  # strong students prefer high subject numbers
        strength = rng.randrange(40)
        data += [(f"p{i}", s, 30 + strength - 2 * s + rng.randrange(9)) for s in rng.choices(range(1, 8), [1 + strength * k for k in range(7)], k=4)]
    data += data[:30]
    data += [(f"chain{s}", t, rng.randrange(100)) for s in range(20, 32) for t in (s, s + 1)]  # each pair shares one student
    data += [("alone", 50, 70), ("alone", 50, 71), ("", -1, 5), ("zero", 60, 0)]
    got = {r.subject_id: r for r in additive_levels(spark.createDataFrame(data, SCORES)).collect()}
    want = exact_levels(data)
    assert got.keys() == want.keys()
    for subject, r in got.items():
        own = [s for _, k, s in data if k == subject]
        assert (r.scores, r.mean_score) == (len(own), pytest.approx(np.mean(own)))
        assert r.level == pytest.approx(want[subject], rel=1e-4, abs=1e-6)


def test_lines_that_are_no_scores(spark, tmp_path):
    lines = ["a,1,50", "a, 2 ,70", "b,1,60,extra", "b,x2,10", "b,1", "", "c,99, 5", "c,99,"]
    spark.createDataFrame(list(enumerate(lines)), "seq bigint, line string").write.parquet(f"{tmp_path}/score_events.parquet")
    spark.createDataFrame([(1, "Art"), (3, "Music")], "subject_id bigint, subject_name string").write.parquet(f"{tmp_path}/subjects.parquet")
    got = {r.subject_id: tuple(r)[1:] for r in fair_subject_levels(spark, str(tmp_path)).collect()}
    # Only a took both subjects and scored 20 more in the second; all three scores average 60.
    assert got == {1: ("Art", 2, 55.0, pytest.approx(160 / 3)), 2: (None, 1, 70.0, pytest.approx(220 / 3)), 99: (None, 1, 5.0, 5.0)}


def test_no_scores(spark):
    assert additive_levels(spark.createDataFrame([], SCORES)).collect() == []

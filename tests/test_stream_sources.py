"""Directory stream sources and the rate source on files the tests write."""

import os

from flowyard.streaming import run
from flowyard.streaming.sources import (
    csv_dir_stream, json_dir_stream, parse_space_separated, rate_rows, text_dir_stream,
)


def write(path, name, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_text_dir_stream_two_files(spark, scratch):
    d = f"{scratch}/txt"
    write(d, "users.txt", "81 wren 7\n82 otis 63\n")
    write(d, "users2.txt", "82 otis 64\n90 fay 35\nx y z\n")
    rows = parse_space_separated(text_dir_stream(spark, d, max_files=1), "id int, name string, age int")
    got = run.run_to_result(rows, "txt", f"{scratch}/q").collect()
    assert sorted((r.id, r.name, r.age) for r in got if r.id is not None) == \
        [(81, "wren", 7), (82, "otis", 63), (82, "otis", 64), (90, "fay", 35)]
    assert sum(1 for r in got if r.id is None) == 1


def test_csv_dir_stream_declared_schema(spark, scratch):
    d = f"{scratch}/csv"
    write(d, "a.csv", "1,ann,20\n2,bo\n3,cy,4O\n4,dee,40,extra\n")
    rows = csv_dir_stream(spark, d, "id bigint, name string, age int")
    got = sorted(tuple(r) for r in run.run_to_result(rows, "csv", f"{scratch}/q").collect())
    assert got == [(1, "ann", 20), (2, "bo", None), (3, "cy", None), (4, "dee", 40)]


def test_csv_other_separator(spark, scratch):
    d = f"{scratch}/tsv"
    write(d, "a.tsv", "1\tann\t20\n")
    rows = csv_dir_stream(spark, d, "id bigint, name string, age int", sep="\t")
    assert [tuple(r) for r in run.run_to_result(rows, "tsv", f"{scratch}/q").collect()] == [(1, "ann", 20)]


def test_json_dir_stream_absent_fields(spark, scratch):
    d = f"{scratch}/json"
    write(d, "a.json", '{"name": "ann", "age": 20}\n{"name": "bo"}\n')
    rows = json_dir_stream(spark, d, "id int, name string, age int")
    got = sorted((r.name, r.age, r.id) for r in run.run_to_result(rows, "json", f"{scratch}/q").collect())
    assert got == [("ann", 20, None), ("bo", None, None)]


def test_rate_rows_match_range(spark, scratch):
    stream = rate_rows(spark, 10, 2)
    q = run.start(stream, "rate", f"{scratch}/ck", foreach_batch=run.batch_writer(f"{scratch}/out"),
                  trigger={"once": True})
    run.drain(q)
    values = sorted(r.value for r in run.read_batches(spark, f"{scratch}/out", stream.schema).collect())
    assert values == list(range(10))

"""Member history, temperature forecast and note keywords on built rows."""

import datetime as dt
import json
import math
import random
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from flowyard.plans import members, readings, text
from tests.sqlcheck import norm


def saved(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def plain_record(name, line):
    """(id, name, age) of a valid member line by the rules of each format."""
    def whole(text, bits):
        found = re.fullmatch(r"\s*([+-]?[0-9]+)\s*", text or "", re.ASCII)
        return int(found[1]) if found and -2**(bits - 1) <= int(found[1]) < 2**(bits - 1) else None
    if name.endswith(".json"):
        try:
            fields = json.loads(line)
        except ValueError:
            return None
        if not isinstance(fields, dict) or type(fields.get("id")) is not int or type(fields.get("age")) not in (int, str):
            return None
        record = (fields["id"], fields.get("name"), whole(str(fields["age"]), 32))
    else:
        parts = line.split(" " if name.endswith(".txt") else ",") + [None] * 3
        record = (whole(parts[0], 64), parts[1], whole(parts[2], 32))
    return record if record[0] is not None and record[2] is not None and record[1] and isinstance(record[1], str) else None


# Member lines made up for the tests, some broken on purpose.
@pytest.fixture(scope="module")
def member_rows():
    rng = random.Random(9)
    rows = []
    for i in range(900):
        kind = rng.choice([".txt", ".csv", ".json"])
        mid, name, age = rng.choice([1, 1, 1, 2, 3, 40]), rng.choice(["ann", "Bo", "c"]), rng.choice([30, 31])
        line = {".txt": f"{mid} {name} {age}", ".csv": f"{mid},{name},{age}",
                ".json": json.dumps({"id": mid, "name": name, "age": rng.choice([age, str(age)])})}[kind]
        if rng.random() < 0.25:
            line = rng.choice(["", line[:-3], line + " junk", line.replace("ann", ""), f"{mid} {name} 4O", f"{mid},{name}, {age} ,x",
                               f"{{'id':{mid},'name':'x','age':3}}", f'{{"id":{mid},"name":7,"age":3}}', f'{{"id":{mid},"name":null,"age":3}}',
                               f'{mid},"q,{age}', f"{2**63} {name} 3"])
        rows.append((f"members/{i // 300:03d}/batch-{i // 10:06d}{kind}", i % 10, line))
    return rows


@pytest.fixture(scope="module")
def member_dir(spark, member_rows, tmp_path_factory):
    return saved(spark, tmp_path_factory.mktemp("m"), "member_files", member_rows, "file_name string, line_no int, line string")


def test_member_history(spark, member_rows, member_dir):
    want, current = [], {}
    for file, line_no, line in sorted(member_rows):
        record = plain_record(file, line)
        if record is None:
            continue
        mid, *content = record
        version = current.get(mid)
        if version is None or version[2:4] != content:
            if version:
                version[6:] = [file, line_no]
            current[mid] = [mid, version[1] + 1 if version else 1, *content, file, line_no, None, None]
            want.append(current[mid])
    assert sorted(map(list, members.member_history(spark, member_dir).collect()), key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])


def test_busy_member_is_split_over_parts(spark):
    rows = [("f.txt", i, 1, "ann", i // 3 % 2) for i in range(100)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, id bigint, name string, age int")
    got = sorted(members.versions(df, part_lines=10).collect(), key=lambda r: r.version)
    assert [(r.version, r.from_line, r.until_line) for r in got] == [(k + 1, 3 * k, 3 * k + 3 if k < 33 else None) for k in range(34)]


def test_upsert_keeps_last_valid_record(spark, member_rows, member_dir):
    want = {}
    for file, line_no, line in sorted(member_rows):
        record = plain_record(file, line)
        if record:
            want[record[0]] = (*record, file)
    assert {r.id: tuple(r) for r in members.member_upsert(spark, member_dir).collect()} == want


def test_csv_members_are_split_on_commas_only(spark):
    lines = spark.createDataFrame([("1,,3",), ('4,"q,7',), ("5,a b ,6,7",), ("x,y,4O",), ("8",), ("",), (" 9,n, 1",)], "line string")
    got = members.parse_csv_members(lines).collect()
    assert list(map(tuple, got)) == [(1, "", 3), (4, '"q', 7), (5, "a b ", 6), (None, "y", None), (8, None, None), (None, "n", None)]


def test_calendar_days(spark):
    days = {"2011-02-30": None, " 2003-7-4\t": dt.date(2003, 7, 4), "2020-02-29": dt.date(2020, 2, 29), "2019-2-29": None, "2011": None,
            "2011-01": None, "2011-01-01T00": None, "": None, None: None, "2011-1-1-1": None, "-5-1-1": None}
    df = spark.createDataFrame([(d,) for d in days], "d string")
    assert [r[0] for r in df.select(readings.calendar_day("d")).collect()] == list(days.values())


def test_forecast_learns_the_season_only_from_the_past(spark, tmp_path):
    rng = random.Random(2)
    rows = []
    for day in [dt.date(2016, 1, 1) + dt.timedelta(days=d) for d in range(0, 6 * 365, 3)]:
        rows += [(day.isoformat(), round(9 - 11 * math.cos(2 * math.pi * day.timetuple().tm_yday / 365) + rng.gauss(0, 3)))] * rng.choice([1, 1, 2])
    rows += [("2021-02-30", 90), ("2017-01-01", None), (None, 5), (" 2021-3-5 ", 4)]
    got = readings.temperature_forecast(spark, saved(spark, tmp_path / "a", "temp_readings", rows, "reading_date string, temp int")).collect()
    past = [t for d, t in rows if d and t is not None and d < "2020"]
    mean = sum(past) / len(past)
    days = {dt.date(*map(int, d.split("-"))) for d, t in rows if d and t is not None and d != "2021-02-30"}
    assert sorted(r.day for r in got) == sorted(d for d in days if d.year >= 2020)
    assert sum(abs(r.predicted - r.mean_temp) for r in got) < 0.5 * sum(abs(mean - r.mean_temp) for r in got)
    changed = [(d, t if t is None or d is None or d.strip() < "2020" else 99) for d, t in rows]
    other = readings.temperature_forecast(spark, saved(spark, tmp_path / "b", "temp_readings", changed, "reading_date string, temp int")).collect()
    assert {r.day: norm(r.predicted) for r in other} == {r.day: norm(r.predicted) for r in got}


@pytest.mark.parametrize("past,known", [([], False), ([("2001-01-01", 7)], True)])
def test_forecast_from_little(spark, tmp_path, past, known):
    folder = saved(spark, tmp_path, "temp_readings", past + [("2020-05-05", 3), ("2020-05-05", 4)], "reading_date string, temp int")
    row, = readings.temperature_forecast(spark, folder).collect()
    assert (row.readings, row.mean_temp) == (2, 3.5) and (row.predicted is not None) == known


def test_keywords_match_plain_count(spark, tmp_path):
    rng = random.Random(6)
    words = ["Café", "café", "über", "Über", "stone", "STONE,", "x-ray", "7up", "...", "日本 語", "the", "the"]
    rows = [(f"d{rng.randrange(12)}", i, " \t".join(rng.choices(words, k=rng.randint(0, 6))) + f" w{rng.randrange(40)}") for i in range(90)]
    rows += [(f"d{i}", 1000 + i, "the end") for i in range(12)] + [("silent", 1, " -- ")]
    tf = defaultdict(Counter)
    for doc, _, line in rows:
        line = unicodedata.normalize("NFC", line).lower()
        runs = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in line)
        tf[doc].update(runs.split())
    df = Counter(t for counts in tf.values() for t in counts)
    want = set()
    for doc, counts in tf.items():
        scored = sorted((-round(n * math.log(len(tf) / df[t]), 6), t) for t, n in counts.items() if df[t] < len(tf))
        want |= {(doc, k + 1, t, counts[t], df[t], -s) for k, (s, t) in enumerate(scored[:10])}
    got = text.note_keywords(spark, saved(spark, tmp_path, "prose_lines", rows, "doc_name string, line_no int, line string")).collect()
    assert {tuple(map(norm, r)) for r in got} == {tuple(map(norm, r)) for r in want} and len(got) == len(want)

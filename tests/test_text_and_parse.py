from pyspark.sql import functions as F

from flowyard.functions.parse import date_parts, parse_int
from flowyard.functions.text import split_drop_trailing, split_keep_all
from flowyard.plans.text import word_counts


def test_split_rules(spark):
    df = spark.createDataFrame([("a b  ",), ("",), ("   ",), (" a  b",), ("a\tb c",), (None,)], "line string")
    got = [r[0] for r in df.select(split_drop_trailing("line")).collect()]
    assert got == [["a", "b"], [""], [], ["", "a", "", "b"], ["a\tb", "c"], None]
    kept = [r[0] for r in df.select(split_keep_all("line")).collect()]
    assert kept[0] == ["a", "b", "", ""] and kept[2] == ["", "", "", ""] and kept[1] == [""]


def test_split_other_delimiter(spark):
    df = spark.createDataFrame([("x,,y,,",), (",",), ("a.b",)], "line string")
    got = [r[0] for r in df.select(split_drop_trailing("line", ",")).collect()]
    assert got == [["x", "", "y"], [], ["a.b"]]


def test_word_count_matches_python(spark):
    lines = ["I like a day", "  I did not", "", "   ", "I  I", "Day day."]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.word: r["count"] for r in word_counts(df).collect()}
    want = {}
    for line in lines:
        toks = line.rstrip(" ").split(" ") if line.strip(" ") or line == "" else []
        for t in toks:
            want[t] = want.get(t, 0) + 1
    assert got == want


def test_parse_int(spark):
    vals = [" 12 ", "+5", "-7", "4.5", "4O", "", None, "99999999999", "007", "\t3"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    trimmed = [r[0] for r in df.select(parse_int("s")).collect()]
    assert trimmed == [12, 5, -7, None, None, None, None, None, 7, 3]
    exact = [r[0] for r in df.select(parse_int("s", trim=False)).collect()]
    assert exact == [None, 5, -7, None, None, None, None, None, 7, None]
    unsigned = [r[0] for r in df.select(parse_int("s", trim=False, signed=False)).collect()]
    assert unsigned[1] is None and unsigned[8] == 7
    wide = df.select(parse_int("s", "bigint").alias("v")).where("v > 1000").collect()
    assert [r.v for r in wide] == [99999999999]


def test_date_parts(spark):
    vals = ["2003-7-4", " 2011-02-30 ", "2011- 02 -03", "2011-02", "2011-02-03-04", "x-1-2", None]
    df = spark.createDataFrame([(v,) for v in vals], "d string")
    y, m, d = date_parts("d")
    got = [tuple(r) for r in df.select(y, m, d).collect()]
    assert got[:3] == [(2003, 7, 4), (2011, 2, 30), (2011, 2, 3)]
    assert all(g == (None, None, None) for g in got[3:])


def test_text_files_as_lines(spark, tmp_path):
    from flowyard.plans.text import read_text_lines, word_counts
    (tmp_path / "a.txt").write_text("to be  or\n\nnot to be", encoding="utf-8")
    (tmp_path / "b.txt").write_text("é to\r\n", encoding="utf-8")
    lines = read_text_lines(spark, str(tmp_path))
    assert sorted(r.line for r in lines.collect()) == ["", "not to be", "to be  or", "é to"]
    assert {r.word: r["count"] for r in word_counts(lines).collect()} == {"to": 3, "be": 2, "or": 1, "not": 1, "é": 1, "": 2}


def test_topic_options():
    from flowyard.sources.kafka import source_options
    transport = {"bootstrap.servers": "broker:9092", "kafka.security.protocol": "SSL"}  # made up for the test
    assert source_options(transport, topic="actions", starting={"actions": {0: 23, 1: -2}}, max_offsets_per_trigger=500) == {
        "kafka.bootstrap.servers": "broker:9092", "kafka.security.protocol": "SSL", "subscribe": "actions",
        "startingOffsets": '{"actions": {"0": 23, "1": -2}}', "maxOffsetsPerTrigger": "500"}
    assert source_options({}, pattern="a.*", starting="latest") == {"subscribePattern": "a.*", "startingOffsets": "latest"}
    assert source_options({}, topic="a", starting=None) == {"subscribe": "a"}

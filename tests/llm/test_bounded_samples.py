"""Samples and dictionaries that stay bounded, and copies of labelled texts."""

import random

from pyspark.sql import functions as F

from flowyard.llm import secret_scan, toxicity
from flowyard.llm.storage import draw_rows
from tests.llm.test_corpus_operators import prose


def test_drawn_rows_stay_bounded(spark):
    rows = spark.range(50_000, numPartitions=40)
    drawn = draw_rows(rows, ["id"], 1000)
    assert 700 < drawn.count() <= 1000
    assert {r.id for r in drawn.collect()} == {r.id for r in draw_rows(rows.repartition(7), ["id"], 1000).collect()}
    assert draw_rows(rows.limit(10), ["id"], 10).count() == 10


def test_dictionary_holds_the_commonest_words(spark):
    letters = "abcdefghij"
    words = [f"word{letters[i // 100]}{letters[i // 10 % 10]}{letters[i % 10]}" for i in range(1000)]
    texts = [(" ".join(w for i, w in enumerate(words) if i <= 10 * n),) for n in range(100)] + [(None,), ("",)]
    docs = spark.createDataFrame(texts, "text string").repartition(50)
    found = secret_scan.common_words(docs, 300)
    assert 200 < len(found) <= 300 and found == set(words[:len(found)])
    assert secret_scan.common_words(docs, 5000) == set(words[:991])
    assert secret_scan.common_words(docs.limit(0)) == set()


def test_copies_of_rare_toxic_texts_are_toxic(spark):
    """Three labelled copies with words found nowhere else mark a fourth; equal clean texts stay clean."""
    rng = random.Random(4)
    rare, plain = " ".join(f"qx{w}" for w in prose(rng, 40).split()), prose(rng, 40)
    rows = [(i, prose(rng, 60)) for i in range(300)]
    rows += [(i, rare) for i in range(300, 303)] + [(303, rare.upper() + " !"), (304, plain), (305, plain), (306, None), (307, "  ")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = docs.filter("doc_id NOT IN (303, 305)").select("doc_id", F.col("doc_id").between(300, 302).cast("int").alias("toxic"))
    found = {r.doc_id: r.f for r in toxicity.score_texts(docs, labels, "f").collect()}
    assert found[303].score >= 0.3 and {"300", "301", "302"} <= set(found[303].evidence)
    assert all(found[i].score < 0.3 for i in found if not 300 <= i <= 303) and "304" in found[305].evidence

"""What each stage of the corpus pipeline drops from a small built corpus, and what it keeps."""

import random

import corpus_pipeline

from flowyard.llm.storage import materialise
from flowyard.sources.tables import read_table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = ["ba", "co", "du", "fe", "gi", "lo", "mu", "ne", "pa", "ri", "so", "tu"]


def prose(rng, n):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 3))) for _ in range(n)]


def test_stages_drop_what_they_name(spark, tmp_path):
    rng = random.Random(11)
    texts = {i: " ".join(prose(rng, 70)) for i in range(300)}
    toxic = set(range(0, 300, 5))
    for i in toxic:  # an insult made up for the test
        texts[i] += " zworm krakhead"
    passage = " ".join(prose(rng, 30))
    texts |= {400: texts[1].replace(" ", "\n"), 401: texts[2] + "\t", 402: texts[2]}
    changed = texts[3].split()
    changed[35] = "other"
    texts |= {500: " ".join(changed), 501: " ".join([*texts[4].split(), "more"])}
    texts |= {600: " ".join(prose(rng, 40)) + " " + passage.upper(), 601: passage}
    texts |= {700: None, 701: " ".join(prose(rng, 3)), 702: "é" * 50_000}
    rows = [(k, text, "xx", None, len(text or "")) for k, text in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", passage), ("q2", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(200)], "doc_id bigint, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")

    docs, dropped = read_table(spark, str(tmp_path), "documents"), {}
    columns, left = docs.columns, set(texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialise(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == columns
        kept = [r.doc_id for r in docs.select("doc_id").collect()]
        assert len(kept) == len(set(kept))
        dropped[name], left = left - set(kept), set(kept)
    # Of equal texts the longest stays, then the smallest id.
    assert dropped["toxicity"] == toxic
    assert dropped["exact_dedup"] == {400, 2, 402}
    assert len(dropped["near_dedup"] & {3, 500}) == len(dropped["near_dedup"] & {4, 501}) == 1 and len(dropped["near_dedup"]) == 2
    assert dropped["decontamination"] == {600, 601}
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in encoded.select("doc_id").collect()) == sorted(left)

"""Corpus operators on small built rows, against brute force or an exact round trip."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowyard.llm import (decontamination, exact_dedup, language_model, near_dedup, personal_data, pieces, secret_scan,
                          token_counts, toxicity, url_filter)
from flowyard.operators.partitions import observe_counters

# Syllables for prose made up for these tests.
SYLLABLES = ["ba", "co", "du", "fe", "gi", "lo", "mu", "ne", "pa", "ri", "so", "tu"]


def prose(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """(doc_id, text, row, score): near copies, exact copies, odd rows, and columns named as results are."""
    rng = random.Random(4)
    base = prose(rng, 120)
    rows = [(i, prose(rng, rng.randint(1, 200))) for i in range(40)] + [(40, base), (41, base), (42, base.upper())]
    for i in range(43, 70):
        words = base.split()
        for _ in range(rng.randint(1, 3)):
            words[rng.randrange(len(words))] = "changed"
        rows.append((i, "  ".join(words)))
    rows += [(70, None), (71, ""), (72, " \t\n"), (None, base), (73, "two words"), (73, "two words"), (74, "x" * 5000)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame([(*r, "r", 1.0) for r in corpus], "doc_id bigint, text string, row string, score double")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_near_copies_match_all_pairs(docs, corpus):
    sets = []
    for _, text in corpus:
        w = words_of(text)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((d for (d, _), h in zip(corpus, group) if h == g and d is not None), default=None) for g in group}
    want = Counter((d, len(s), smallest[g]) for (d, _), s, g in zip(corpus, sets, group))
    got = near_dedup.near_duplicate_groups(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
    assert sum(r.first for r in got) == len({g for g, s in zip(group, sets) if s}) + sum(not s for s in sets)


def test_hot_groups_are_dealt_in_blocks(docs, monkeypatch):
    whole = {(r.doc_id, r.component_id) for r in near_dedup.near_duplicate_groups(docs).collect()}
    monkeypatch.setattr(near_dedup, "_KEY_BLOCK", 4)
    monkeypatch.setattr(near_dedup, "_SET_BLOCK", 700)
    assert {(r.doc_id, r.component_id) for r in near_dedup.near_duplicate_groups(docs).collect()} == whole


def test_exact_copies(docs, corpus, spark):
    bare = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for _, t in corpus]
    want = Counter()
    for (d, _), b in zip(corpus, bare):
        same = [(-len(t or ""), i is None, i) for (i, t), x in zip(corpus, bare) if x == b]
        want[d, min(same)[2], len(same), hashlib.sha256(b.encode()).hexdigest()] += 1
    got = exact_dedup.duplicate_groups(docs.repartition(40)).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(set(bare))
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len(set(bare))
    assert exact_dedup.duplicate_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("drop", [exact_dedup.drop_copies, near_dedup.drop_near_copies])
def test_rows_of_stored_and_of_other_tables_are_dropped_alike(docs, spark, scratch, drop):
    docs.union(docs).repartition(5).write.parquet(f"{scratch}/docs")  # each row twice, in several files
    table = spark.read.parquet(f"{scratch}/docs")
    kept = drop(table, stored=True)
    assert kept.columns == docs.columns
    texts = Counter(re.sub(r"\s", "", r.text or "").lower() for r in kept.collect())
    assert texts == Counter(re.sub(r"\s", "", r.text or "").lower() for r in drop(table).collect())
    assert kept.count() == drop(docs.union(docs), stored=True).count() < docs.count() + 4
    assert drop(table.limit(0)).count() == 0


def test_short_text_with_one_changed_word_is_dropped(spark):
    words = [f"w{i}" for i in range(60)]
    changed = [*words[:30], "changed", *words[31:]]  # 51 of 61 shingles in common: 0.836
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id int, text string")
    assert near_dedup.drop_near_copies(docs).count() == 1


def test_phrases_and_their_positions(spark):
    rng = random.Random(1)
    item = prose(rng, 14).split()
    items = spark.createDataFrame([(1, " ".join(item)), (2, "Short answer"), (2, "Short answer"), (3, None), (4, "?!")],
                                  "item_id int, text string")
    hidden = "So: " + ", ".join(item[2:13]).upper() + "; not SHORT-answer's end é"
    texts = spark.createDataFrame([(1, hidden), (2, " ".join(item[:9])), (3, None), (4, "")], "doc_id int, text string")
    for at_once in (1_000_000, 5):  # one automaton, and several passes
        rows = {r.doc_id: r.f for r in decontamination.with_overlap(texts, items, "f", words_at_once=at_once).collect()}
        assert (rows[1].n_words, rows[1].n_hit, rows[1]["items"]) == (1 + 11 + 1 + 2 + 1 + 1 + 1, 13, ["1", "2"])
        spans = [hidden[a:b] for a, b in zip(rows[1].span_starts, rows[1].span_ends)]
        assert spans == [", ".join(item[2:13]).upper(), "SHORT-answer"]
        assert [rows[i].n_hit for i in (2, 3, 4)] == [0, 0, 0]
    assert [r.doc_id for r in decontamination.remove_contaminated(texts, items).orderBy("doc_id").collect()] == [2, 3, 4]


def test_pieces_decode_to_the_text(spark):
    import sentencepiece
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["  Two  spaces ", "tab\tand\nline", "▁ literal▁mark", "日本語 😀", "<s> <0x41>", "", "b" * 300, "Ordinary words here", "a\0b \0"]
    docs = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id int, text string")
    plain = pieces.encode_texts(docs, dropout=0.0)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for r in plain.collect():
        if r.doc_id is not None and r.doc_id != 2:  # the library reads the mark as a space
            assert r.pieces == library.encode(texts[r.doc_id])
    one, again, other = (pieces.encode_texts(docs, dropout=0.3, seed=s) for s in (1, 1, 2))
    assert one.collect() == again.collect() != other.collect()
    for encoded in (plain, one, other):
        assert {r.doc_id: r.text for r in pieces.decode_pieces(encoded).collect()} == {**dict(enumerate(texts)), None: None}
        assert encoded.filter("not restored").count() == 0


def test_repeated_words_come_in_many_segmentations():
    vocabulary = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    codec = pieces.PieceCodec(vocabulary, 0.1, 3)
    texts = ["\n".join(["international"] * 2000), "international " * 50 + "b" * 100]
    ids, sizes = codec.encode(texts, ["1", "2"])
    assert [codec.decode(x.tolist()) for x in (ids[:sizes[0]], ids[sizes[0]:])] == texts
    newline = codec.encode(["\n"], ["1"])[0][-1]
    lines = " ".join(map(str, ids[:sizes[0]])).split(f" {newline} ")
    assert len(lines) == 2000 and len(set(lines)) > 10
    assert codec.encode(texts[1:], ["2"])[0].tolist() == ids[sizes[0]:].tolist()  # whatever else is encoded


def test_context_totals(spark):
    lengths = [0, 3, 3, 10, 2000, 5000, 5000]
    table = spark.createDataFrame([(k, n) for k, n in Counter(lengths).items()], "length bigint, n_docs bigint")
    for r in token_counts.context_totals(table).collect():
        assert r.tokens_within_limit == sum(min(x, r.length) for x in lengths)
        assert r.docs_reaching == sum(x >= r.length for x in lengths)
        assert r.share_within == pytest.approx(sum(x <= r.length for x in lengths) / len(lengths))


# Addresses, card and account numbers made up for the test; the checksums hold where they should.
PERSONAL = ["mail a.b@c.de, x@y and a@b.c_d@e.fr.", "ip 1.2.3.4 or 1.2.3.999 or 1.2.3.4.5.6.7.8", "card 4111 1111 1111 1111 or 4111111111111112",
            "call +49 (30) 1234-567 or +1 2", "IBAN GB82 WEST 1234 5698 7654 32 and GB83WEST12345698765432", "é😀 q@w.er", None, "", "7" * 30000]


def test_personal_data_positions(spark):
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id int, text string"))
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, s):
        d = [int(c) for c in s if c in "0123456789"]
        luhn = sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(reversed(d)))
        return {"email": True, "ip": all(int(p) < 256 for p in s.split(".")) if kind == "ip" else 0,
                "card": 13 <= len(d) <= 19 and luhn % 10 == 0, "phone": 9 <= len(d) <= 15}[kind]

    for r in found.collect():
        for kind, pattern in patterns.items():
            want = [m.span() for m in re.finditer(pattern, PERSONAL[r.doc_id] or "") if valid(kind, m.group())]
            assert [(s.start, s.end) for s in r[kind]] == want, (kind, PERSONAL[r.doc_id])
        assert len(r.iban) == (r.doc_id == 4)


def test_account_numbers_before_capitals_and_digits(spark):
    # Account numbers made up for the test.
    texts = ["DE89370400440532013000 Please", "DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", "DE89370400440532013000 12 items",
             "SE12 REF DE89 3704 0044 0532 0130 00 GB82 WEST 1234 5698 7654 32", "DE88370400440532013000 Please"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end].replace(" ", "") for s in r.iban]
             for r in personal_data.find_personal_data(docs).collect()}
    german = "DE89370400440532013000"
    assert found == {0: [german], 1: [german], 2: [german], 3: [german, "GB82WEST12345698765432"], 4: []}


def test_url_verdicts(spark):
    urls = ["https://Shop.Example.net/en/1", "http://example.net/de/1", "http://example.com/de/x?y", "http://bad.example.com/a/?utm=1#x",
            "http://bad.example.com/b", "http://a.org/fr/1", "http://netnet/", "no address", None, "x://h?a=/b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    listed = spark.createDataFrame([("https://www.bad.example.com/a",), (None,), ("nothing",)], "url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, listed).collect()}
    assert [got[i].rule for i in range(10)] == ["example.net/en/", "net/", "example.com/de/", None, None, "org/fr/", *[None] * 4]
    assert [i for i in range(10) if got[i].verdict == "block"] == [1, 2, 3]
    assert (got[9].host, got[9].path, got[8].host, got[0].host) == ("h", "", "", "shop.example.net")
    assert url_filter.judge_urls(pages, listed.limit(0)).filter("verdict = 'block'").count() == 2


def test_nearest_examples_are_exact():
    import numpy as np
    rng = np.random.default_rng(3)
    vectors = []
    for _ in range(500):
        terms = np.sort(rng.choice(60, rng.integers(1, 6), replace=False))
        weights = rng.random(len(terms))
        vectors.append((terms, weights / np.linalg.norm(weights)))
    index = toxicity.ExampleIndex(60, vectors, [0] * 500, list(range(500)))
    for terms, weights in vectors[:60]:
        dense = np.zeros(60)
        dense[terms] = weights
        want = sorted((dense[t] @ w for t, w in vectors), reverse=True)[:10]
        assert np.allclose(index.nearest(terms, weights, 10)[1], [w for w in want if w > 0])


def labelled(spark, rng, marked):
    texts = [(i, prose(rng, 60) + (" " + marked[i % len(marked)] if i % 4 == 0 else "")) for i in range(400)]
    return spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id int, text string"), {i for i, _ in texts if i % 4 == 0}


def test_toxicity_on_held_out_documents(spark):
    docs, toxic = labelled(spark, random.Random(5), ["zworm", "zwormy", "krakhead"])  # insults made up for the test
    labels = docs.filter("doc_id < 900").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    rows = toxicity.score_texts(docs, labels.filter("doc_id % 3 != 0"), "f").collect()
    held = [r for r in rows if r.doc_id % 3 == 0 and r.doc_id < 900]
    assert sum((r.f.score >= 0.3) == (r.doc_id in toxic) for r in held) / len(held) > 0.97
    assert all(r.f.score < 0.3 for r in rows if r.doc_id >= 900)
    assert toxicity.score_texts(docs, labels.limit(0), "f").filter("f.score > 0").count() == 0


def test_quality_limits_keep_clean_texts(spark):
    rng = random.Random(6)
    rows = [(i, "xx" if i % 2 else "yy", prose(rng, 80) if i % 5 else "#" + "%&$!".join(prose(rng, 30).upper())) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, "xx", None), (901, None, rows[1][2])], "doc_id int, lang string, text string")
    good = docs.filter("doc_id % 5 != 0 and doc_id % 3 != 0 and doc_id < 900")
    kept = {r.doc_id: r.kept for r in language_model.judge_quality(docs, good).collect()}
    assert len(kept) == 302 and not kept[900] and kept[901]
    assert not any(kept[i] for i in range(0, 300, 5))
    assert sum(kept[i] for i in range(300) if i % 5) > 220


def test_model_shards_add_up(spark):
    rng = random.Random(7)
    docs = spark.createDataFrame([(i, "xx", prose(rng, 30)) for i in range(30)], "doc_id int, lang string, text string")
    model = language_model.train(docs.filter("doc_id < 20"))
    one, many = ({r.doc_id: r.perplexity for r in language_model.perplexities(docs, model, shard_entries=n).collect()}
                 for n in (4_000_000, 300))
    assert one == pytest.approx(many)
    context = [r for r in model.filter("order = 2").collect() if r.gram >> 8 == ord("b")]
    assert 0 < sum(2.718281828 ** r.log_p for r in context if r.log_p is not None) <= 1


def test_secrets_against_false_positives(spark):
    rng = random.Random(8)
    hexes = lambda: "".join(rng.choices("0123456789abcdef", k=32))  # keys made up for the test
    rows = [(i, f"{prose(rng, 10)} key = {hexes()} end" if i % 2 else f"see {prose(rng, 8)} /data/{rng.randint(1, 9)}/backup-2024-01/file end")
            for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None)], "doc_id int, text string")
    found = secret_scan.candidates(docs)
    findings = found.filter("doc_id < 120").select("doc_id", "start", (F.col("doc_id") % 2).alias("secret"))
    late = secret_scan.scan_secrets(docs, findings).filter("doc_id >= 120").collect()
    assert len(late) >= 80 and all(r.secret == bool(r.doc_id % 2) for r in late)


def test_keys_of_letters_only_against_long_words(spark):
    rng = random.Random(9)
    letters = "abcdefghijklmnopqrstuvwxyz"
    key = lambda: "".join(rng.choices(letters + letters.upper(), k=20))  # keys made up for the test
    word = lambda: "".join(rng.choices(["count", "water", "house", "light"], k=4))
    rows = [(i, f"{prose(rng, 10)} count water house light {key() if i % 2 else word()} end") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    findings = docs.filter("doc_id < 120").select("doc_id", (F.instr("text", "light ") + 5).cast("bigint").alias("start"),
                                                  (F.col("doc_id") % 2).alias("secret"))
    late = [r for r in secret_scan.scan_secrets(docs, findings).collect() if r.doc_id >= 120]
    assert {r.doc_id for r in late if r.secret} == set(range(121, 200, 2))


def test_secrets_after_counters_were_observed(spark):
    seen, counters = observe_counters(spark.range(3), "seen", rows=F.count(F.lit(1)))
    assert seen.count() == counters.get["rows"] == 3
    rng = random.Random(10)
    keys = ["".join(rng.choices("0123456789abcdef", k=32)) for _ in range(20)]  # keys made up for the test
    docs = spark.createDataFrame([(i, f"{key} and /data/backup/{i}") for i, key in enumerate(keys)], "doc_id int, text string")
    findings = secret_scan.candidates(docs).select("doc_id", "start", (F.col("start") == 0).cast("int").alias("secret"))
    assert {(r.doc_id, r.start == 0) for r in secret_scan.scan_secrets(docs, findings).collect() if r.secret} == {(i, True) for i in range(20)}

"""Merkle manifest, periodic runs and SimHash groups on built rows, against plain Python."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from flowyard.llm import merkle, repeated_runs, simhash
from tests.llm.test_corpus_operators import prose, words_of


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


# -- manifest -----------------------------------------------------------------

def leaf_of(row, text):
    values = [*row[:4], text]
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes):
    """The top of a tree and each leaf's (before, after) per level."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, place):
            start = i - i % 3
            path.append(("".join(nodes[start:i]), "".join(nodes[i + 1:start + 3])))
        place = [i // 3 for i in place]
        nodes = [sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def plain_check(rows):
    """What check_copies returns for rows of (doc_id, source, lang, n_chars, text, received)."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf_of(row, row[4]), leaf_of(row, row[5])))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    built = {name: climb([leaf for *_, leaf, _ in sorted(groups[name])]) for name in names}
    root, upper = climb([built[name][0] for name in names])
    out = Counter()
    for name, above in zip(names, upper):
        top, paths = built[name]
        for (known, doc_id, leaf, received), path in zip(sorted(groups[name]), paths):
            folded = received
            for before, after in path + above:
                folded = sha(before, folded, after)
            proof = sha(*[s for step in path + above for s in step])
            out[doc_id if known else None, leaf, top, root, proof, folded, folded == root] += 1
    return out


DOC = "doc_id bigint, source string, lang string, n_chars int, text string, received string, digest string, tree int"


def test_manifest_matches_plain_tree(spark):
    rng = random.Random(3)
    rows = [(i, "large", "de", i, f"text {i}", rng.choice([f"text {i}", "changed"])) for i in range(900)]
    rows += [(i, f"s{i % 9}", None, None, "a\nb", "ab") for i in range(1000, 1030)]
    rows += [(5000 + i, None, "en", 1, None, None) for i in range(4)]
    rows += [(7, "", "en", 0, "", ""), (8, "ä", "-", 2, "ü" * 40_000, "ü" * 40_000), (9, "s1", "x", 1, "y", None)]
    rows += [(3, "large", "de", 3, "text 3", "text 3")] * 2 + [(3, "large", "en", 3, "text 3", "text 3"), (None, "large", "en", 3, "z", "z")]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "extra", 1) for r in rows], DOC).repartition(5)
    assert Counter(map(tuple, merkle.check_copies(docs, "received").collect())) == plain_check(rows)


@pytest.mark.parametrize("n", [0, 1, 3, 4, 243, 244])
def test_manifest_of_one_source(spark, n):
    rows = [(i, "one", "de", 1, str(i), str(i)) for i in range(n)]
    docs = spark.createDataFrame([(*r, "extra", 1) for r in rows], DOC)
    got = merkle.check_copies(docs, "received").collect()
    assert Counter(map(tuple, got)) == (plain_check(rows) if n else Counter())
    assert all(r.verified for r in got)


# -- periodic runs ------------------------------------------------------------

def plain_runs(words, min_words=24):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(min_words, 3 * period):
                found.setdefault((i, j + period - i), period)
            i = max(j, i + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_plain_search():
    rng = random.Random(1)
    for _ in range(400):
        few = rng.choice([1, 2, 3, 5, 50])
        words = [rng.randrange(few) for _ in range(rng.randint(0, 150))]
        for _ in range(rng.randint(0, 3)):
            unit = [rng.randrange(few) for _ in range(rng.randint(1, 40))]
            at = rng.randint(0, len(words))
            words[at:at] = (unit * 6)[:rng.randint(len(unit), 6 * len(unit))]
        least = rng.choice([24, 24, 3, 7, 12])
        assert [tuple(r) for r in repeated_runs.find_runs(np.array(words, np.int64), least).tolist()] == plain_runs(words, least)


def test_transform_is_exact():
    rows = np.random.default_rng(5).integers(0, 2013265921, (3, 16)).astype(np.uint64)
    root = pow(31, 2013265920 // 16, 2013265921)
    want = [[sum(int(x) * pow(root, i * k, 2013265921) for i, x in enumerate(row)) % 2013265921 for k in range(16)] for row in rows]
    assert repeated_runs.transform(rows).tolist() == want
    assert (repeated_runs.transform(repeated_runs.transform(rows), inverse=True) == rows).all()


def test_run_report_matches_plain_search(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "a " * 23, "a " * 24, "A a " * 12, "x\x1cy " * 30, "una palabra " * 30, ("line of words\n" * 9) * 2000]
    for _ in range(60):
        unit = prose(rng, rng.randint(1, 30))
        texts.append(" \t".join([prose(rng, rng.randint(1, 50))] + [unit] * rng.randint(1, 9) + [prose(rng, 5)] + ["so"] * rng.choice([0, 30])))
    docs = spark.createDataFrame([(i % 60, t, 1, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, runs int, period string")
    want = Counter()
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words) if len(words) < 5000 else [(0, len(words), 3)]
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        want[i % 60, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
             sha(*[f"{s},{n},{p}\n" for s, n, p in runs]), sha(" ".join(w for k, w in enumerate(words) if k not in gone))] += 1
    assert Counter(map(tuple, repeated_runs.run_report(docs).collect())) == want
    assert repeated_runs.run_report(docs.limit(0)).collect() == []


# -- SimHash ------------------------------------------------------------------

def plain_fingerprint(text):
    w = words_of(text)
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 4]), 42) for i in range(max(1, len(w) - 3))] if w else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(values):
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if (a ^ b).bit_count() <= 4 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    return group


def test_close_fingerprints_share_a_key():
    rng = random.Random(6)
    for _ in range(3000):
        a = rng.getrandbits(64)
        b = a ^ sum(1 << bit for bit in rng.sample(range(64), 4))
        keys, owner = simhash.index_keys(np.array([a, b], np.uint64))
        assert set(keys[owner == 0]) & set(keys[owner == 1])


@pytest.mark.parametrize("block", [20_000, 30])
def test_near_fingerprints_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "_KEY_BLOCK", block)
    rng = random.Random(7)
    values = {0, 2**64 - 1}
    for size in (1,) * 200 + (300, 40, 5, 5):  # chains of changed bits
        values.add(last := rng.getrandbits(64))
        for _ in range(size - 1):
            last ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            values.add(last)
    values = sorted(values)
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    want = {}
    for value, group in zip(signed, plain_components(values)):
        want.setdefault(group, set()).add(value)
    got = {}
    for r in simhash.near_fingerprints(spark.createDataFrame([(v,) for v in signed], "node bigint")).collect():
        got.setdefault(r.component, set()).add(r.node)
    assert sorted(map(sorted, got.values())) == sorted(sorted(g) for g in want.values() if len(g) > 1)


def test_similar_groups_match_plain_python(spark):
    rng = random.Random(8)
    base = prose(rng, 400)
    rows = [(i, prose(rng, rng.randint(1, 60))) for i in range(30)] + [(30, None), (31, ""), (32, "\t"), (33, "Two words"), (33, "two  WORDS")]
    rows += [(None, base), (35, prose(rng, 100_000))]
    for i in range(40, 60):
        words = base.split()
        words[rng.randrange(400)] = "changed"
        rows.append((i, " ".join(words)))
    prints = [plain_fingerprint(t) for _, t in rows]
    groups = plain_components(prints)
    first = {g: min(d for (d, _), h in zip(rows, groups) if h == g and d is not None) for g in groups}
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, text string, fingerprint string, node int")
    got = simhash.similar_groups(docs).collect()
    assert Counter(map(tuple, got)) == Counter((d, f"{p:016x}", first[g]) for (d, _), p, g in zip(rows, prints, groups))
    assert simhash.similar_groups(docs.limit(0)).collect() == []

"""Results of corpus jobs over built tables, against plain Python versions of what they promise."""

import hashlib
import random
import re
from collections import Counter

import pytest

from flowyard.llm import decontamination, exact_dedup, personal_data, token_counts, url_filter

SYLLABLES = ["ba", "co", "Du", "fé", "gi", "lo", "mu", "né", "PA", "ri"]


def prose(rng, n, gaps=(" ", " ", "  ", ", ", "\n")):
    return "".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 2))) + rng.choice(gaps) for _ in range(n))


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def plain_words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_benchmark_overlap(spark, tmp_path):
    rng = random.Random(1)
    items = [(f"q{i}", prose(rng, n)) for i, n in enumerate([30, 12, 10, 9, 3, 1, 25])]
    items += [("same", items[0][1]), ("none", None), ("blank", " . ")]
    texts = [None, "", "...", items[0][1]] + [prose(rng, 80) for _ in range(15)]
    for _ in range(40):  # passages cut from items, some of them too short to count
        words = plain_words(rng.choice(items[:7])[1])
        a = rng.randrange(len(words))
        texts.append(prose(rng, 5) + "; ".join(words[a:a + rng.randint(1, 20)]).upper() + " " + prose(rng, 5))
    texts.append(prose(rng, 150_000) + items[1][1])
    windows = {}
    for item, text in items:
        w = plain_words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)
    want = {}
    for k, text in enumerate(texts):
        w, hit, found = plain_words(text), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(w[i:i + size])]
        want[k] = (len(w), len(hit), len(found), digest(",".join(sorted(found))), bool(hit))
    write(spark, tmp_path, "documents", list(enumerate(texts)), "doc_id bigint, text string")
    write(spark, tmp_path, "benchmark", items, "item_id string, text string")
    got = {r.doc_id: tuple(r)[1:6] for r in decontamination.benchmark_overlap(spark, str(tmp_path)).collect()}
    assert got == want


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


KINDS = {  # a pattern and what its matches must fulfil besides
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_personal_data(spark, tmp_path):
    rng = random.Random(2)
    # Addresses and numbers made up for the test, next to each other and cut in odd places.
    parts = ["ann.lee@mail.example.org", "x@y", "@", "10.0.0.255", "10.0.0.256", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+49 (30) 1234-567", "+1", "0000000000000", "😀", "é", "1.2", "-", " ", "\n", "a.b@c-d.ef.", "+441234567890123456"]
    texts = [None, "", "4" * 30] + ["".join(rng.choice(parts) + rng.choice([" ", "", ", "]) for _ in range(rng.randint(1, 12))) for _ in range(250)]
    texts.append(prose(rng, 100_000) + "ann@example.org")
    want = {}
    for k, text in enumerate(texts):
        spans = [(kind, m.start(), m.end()) for kind, (pattern, valid) in KINDS.items()
                 for m in re.finditer(pattern, text or "") if valid(m.group())]
        counts = Counter(kind for kind, *_ in spans)
        want[k] = (*[counts[kind] for kind in KINDS], digest(",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)))
        want[k] += ({f"{kind}:{a}:{b}" for kind, a, b in spans},)
    write(spark, tmp_path, "documents", list(enumerate(texts)), "doc_id bigint, text string")
    for r in personal_data.personal_data(spark, str(tmp_path)).collect():
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) == want[r.doc_id][:5], texts[r.doc_id]
        assert want[r.doc_id][5] <= set(r.spans.split(","))


def test_exact_copies(spark, tmp_path):
    rng = random.Random(3)
    texts = [None, "", " \t", "\x0b\x0c"] + [prose(rng, rng.randint(1, 3)) for _ in range(300)] + ["a b", "ab", "a b", "a  b"]
    texts += [prose(rng, 200_000)] * 2
    ids = rng.sample(range(1000), len(texts))
    groups = {}
    for k, text in zip(ids, texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), k))
    want = {k: (min(own)[1], len(own), k == min(own)[1], digest(text)) for text, own in groups.items() for _, k in own}
    write(spark, tmp_path, "documents", list(zip(ids, texts)), "doc_id bigint, text string")
    got = exact_dedup.exact_copies(spark, str(tmp_path)).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want


def test_url_rules(spark):
    rng = random.Random(4)
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    hosts = ["net", "a.net", "example.net", "EXAMPLE.net", "notexample.com", "x.example.com", "example.com", "b.org", "borg", "org", "", "é.net"]
    urls = [None, "", "net/", "://", "http://a.net", "mailto:x@a.net"]
    urls += [rng.choice(["http", "HTTPS", ""]) + "://" + rng.choice(hosts) + rng.choice(["", "/", "/en/", "/en", "/de/x", "/fr/", "/FR/"])
             + rng.choice(["", "?q=/en/", "#a/b?c", "://x.net/"]) for _ in range(400)]
    want = []
    for k, url in enumerate(urls):
        rest = (url or "").split("://", 1)[1] if "://" in (url or "") else ""
        host = re.match(r"[^/?#]*", rest).group()
        path = re.match(r"[^?#]*", rest[len(host):]).group()
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        want.append((k, host, path, rule, verdict))
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    nothing = spark.createDataFrame([], "url string")
    assert sorted(tuple(r)[:5] for r in url_filter.judge_urls(pages, nothing).collect()) == want
    listed = spark.createDataFrame([(urls[9],), (urls[9],), (None,), ("http://elsewhere.example/",)], "url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, listed).collect()}
    assert len(got) == len(urls) and got[9].listed and not got[0].listed
    assert all(got[k].verdict == verdict for k, *_, rule, verdict in want if rule)


def test_histogram_of_encoded_lengths(spark, tmp_path):
    """With single bytes and one merged pair as its tokens, a vocabulary's lengths can be told by hand."""
    import base64
    tokens = [bytes([b]) for b in range(256)] + [b"ab"]
    (tmp_path / "ranks").write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % k for k, t in enumerate(tokens)))
    texts = [None, "", "ab", "ab", "ba", "abab", "é", "a b", "a" * 300_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, length int")
    got = {r.length: r.n_docs for r in token_counts.length_histogram(docs, ranks_file=str(tmp_path / "ranks")).collect()}
    assert got == {0: 2, 1: 2, 2: 3, 3: 1, 300_000: 1}


@pytest.mark.parametrize("job", [decontamination.benchmark_overlap, personal_data.personal_data, exact_dedup.exact_copies])
def test_no_documents(spark, tmp_path, job):
    write(spark, tmp_path, "documents", [], "doc_id bigint, text string")
    write(spark, tmp_path, "benchmark", [], "item_id string, text string")
    assert job(spark, str(tmp_path)).collect() == []

"""Benchmark decontamination: which words of a text repeat test questions or answers.

Test items are normalised to words and cut into windows of ten.  Each distinct
word becomes one character, so a window is a string of ten characters and one
Aho-Corasick automaton finds every window in a single scan of a text.  Hits
carry back to character positions of the text as it was written.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from flowyard.llm.storage import bound_batches, materialise
from flowyard.session import unique_name
from flowyard.sources.tables import read_table

# Words are runs of ASCII letters, digits and any non-ASCII characters; only A-Z is folded.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FOLDED = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))
_FOUND = ("n_words bigint, n_hit bigint, items array<string>, "
          "span_starts array<int>, span_ends array<int>")


def split_words(text: str | None) -> list[bytes]:
    """The text's normalised words in UTF-8; none for a null."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLDED).split()


class PhraseMatcher:
    """Finds every window of the given items in a text."""

    def __init__(self, items: Iterable[tuple[str, str]], window: int):
        self.symbols: dict[bytes, str] = {}
        owners = defaultdict(set)
        for item, text in items:
            coded = "".join(self.symbols.setdefault(w, chr(len(self.symbols) + 1)) for w in split_words(text))
            for start in range(max(1, len(coded) - window + 1) if coded else 0):
                owners[coded[start:start + window]].add(item)
        self.automaton = ahocorasick.Automaton()
        for phrase, found in owners.items():
            self.automaton.add_word(phrase, (len(phrase), sorted(found)))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> tuple[int, bytearray, set[str]]:
        """Number of words, a flag for each word inside a window, and the items found."""
        words = split_words(text)
        hit, items = bytearray(len(words)), set()
        if words and len(self.automaton):
            known = self.symbols.get
            for end, (length, owners) in self.automaton.iter("".join([known(w, "\0") for w in words])):
                hit[end - length + 1:end + 1] = b"\1" * length
                items.update(owners)
        return len(words), hit, items


def _report(text: str | None, n_words: int, hit: bytearray, items: set[str]) -> tuple:
    starts, ends, inside = [], [], False
    if any(hit):
        for flag, word in zip(hit, _WORD.finditer(text)):
            if flag and inside:
                ends[-1] = word.end()
            elif flag:
                starts.append(word.start())
                ends.append(word.end())
            inside = flag
    return n_words, sum(hit), sorted(items), starts, ends


def with_overlap(docs: DataFrame, items: DataFrame, found: str, *, text_col: str = "text",
                 item_col: str = "item_id", item_text: str = "text", window: int = 10,
                 words_at_once: int = 1_000_000) -> DataFrame:
    """Adds the struct column ``found``: n_words, n_hit, items (sorted), and the
    character spans of the hit passages in the original text.

    A null or empty text has no words and no hits; items without words match
    nothing; repeated item rows count once; an item without an id is listed as
    an empty string.  One automaton holds items of up to about
    ``words_at_once`` words.  A larger item table is matched in as many passes
    as that takes, each pass adding its hits to those before.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    tests = items.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
                         F.coalesce(F.col(item_text), F.lit("")).alias("text")).distinct()
    total = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, -(-total // (2 * words_at_once)))  # a word and its gap take two characters or more
    docs = docs.withColumn(found, F.lit(None).cast(f"struct<{_FOUND.replace(' ', ':').replace(',:', ', ')}>"))
    for n in range(passes):
        part = tests.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == n)
        matcher = spark.sparkContext.broadcast(PhraseMatcher(part.toLocalIterator(), window))

        @F.pandas_udf(_FOUND)
        def scan(texts: pd.Series, starts: pd.Series, ends: pd.Series, earlier: pd.Series) -> pd.DataFrame:
            rows = []
            for text, first, last, before in zip(texts, starts, ends, earlier):
                n_words, hit, items = matcher.value.find(text)
                if before is not None and len(before):
                    items.update(before)
                    spans = list(zip(first, last))
                    for k, word in enumerate(_WORD.finditer(text)):
                        hit[k] |= any(a <= word.start() < b for a, b in spans)
                rows.append(_report(text, n_words, hit, items))
            return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "span_starts", "span_ends"])

        if n:
            docs = materialise(docs, "decontamination")
        old = F.col(found)
        docs = docs.withColumn(found, scan(text_col, old["span_starts"], old["span_ends"], old["items"]))
    return docs


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no window of a test item occurs, columns unchanged."""
    found = unique_name("found")
    return with_overlap(docs, items, found).filter(F.col(found)["n_hit"] == 0).drop(found)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: its words, those inside benchmark passages, and a
    digest of the benchmark items found; passages as character spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = with_overlap(docs, read_table(spark, data_dir, "benchmark"), "found").select("doc_id", "found.*")
    return scanned.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "span_starts", "span_ends")

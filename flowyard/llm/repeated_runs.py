"""Periodic runs: stretches of a text that repeat the same words over and over.

A run with period q, at least three periods long, holds a block of B words (a
power of two, B <= q < 2B) that starts at a multiple of B and occurs again q
words later.  At each scale B, the sums of squared differences between a block
and the window after it are taken for all distances at once, as a convolution by
number-theoretic transforms, so they are exact.  A sum of zero is an
occurrence; from there the run is extended both ways.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from flowyard.llm.storage import small_batches

MIN_WORDS = 24
_PRIME, _ROOT = 15 * 2**27 + 1, 31  # prime with roots of unity up to order 2**27, and a generator
_AT_ONCE = 1 << 20  # numbers transformed together
_HASHES = ((2_147_483_647, 1_103_515_245), (2_147_483_629, 1_664_525_013))  # primes and bases
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _powers(base: int, n: int, prime: int) -> np.ndarray:
    """1, base, base**2, .. modulo ``prime``."""
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done:done + more] = out[:more] * np.uint64(pow(base, done, prime)) % np.uint64(prime)
        done += more
    return out


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row; a row's length is a power of two."""
    count, n = rows.shape
    prime = np.uint64(_PRIME)
    root = pow(_ROOT, (_PRIME - 1) // n, _PRIME)
    roots = _powers(pow(root, -1, _PRIME) if inverse else root, n, _PRIME)
    # Each turn joins the transforms of even and odd places, so places need no reordering.
    out, size = rows.reshape(count, n, 1), 1
    while size < n:
        half = n // size // 2
        even, odd = out[:, :half], out[:, half:] * roots[::half][:size] % prime
        out = np.concatenate((even + odd, even + prime - odd), axis=2) % prime
        size *= 2
    out = out.reshape(count, n)
    return out * np.uint64(pow(n, -1, _PRIME)) % prime if inverse else out


def occurrences(words: np.ndarray, blocks: np.ndarray, size: int, nearest: int) -> tuple[np.ndarray, np.ndarray]:
    """(block start, distance) wherever the ``size`` words from a block's start
    occur again ``nearest`` to ``nearest + size - 1`` words later.

    The sums are zero modulo a prime, which other words reach once in two billion.
    """
    prime = np.uint64(_PRIME)
    padded = np.concatenate((words, np.full(3 * size + nearest, words.max() + 1, np.uint64)))
    squares = np.concatenate((np.zeros(1, np.uint64), np.cumsum(padded * padded % prime)))
    starts, distances = [], []
    step = max(1, _AT_ONCE // size)
    for part in (blocks[i:i + step] for i in range(0, len(blocks), step)):
        own = np.zeros((len(part), 2 * size), np.uint64)
        own[:, :size] = padded[part[:, None] + np.arange(size)[::-1]]
        window = padded[part[:, None] + nearest + np.arange(2 * size)]
        products = transform(transform(own) * transform(window) % prime, inverse=True)[:, size - 1:2 * size - 1]
        there = part[:, None] + nearest + np.arange(size)
        sums = (squares[part + size] - squares[part])[:, None] + squares[there + size] - squares[there]
        row, distance = np.nonzero(sums % prime == 2 * products % prime)
        starts.append(part[row])
        distances.append(distance + nearest)
    return np.concatenate(starts), np.concatenate(distances)


def _same_stretch(words: np.ndarray) -> Callable[[np.ndarray, np.ndarray, int], np.ndarray]:
    """A function of (a, b, direction): how many words agree from places a and b on."""
    n = len(words)
    sums = []
    for prime, base in _HASHES:
        powers = _powers(base, n + 1, prime)
        sums.append((np.uint64(prime), powers, np.concatenate((np.zeros(1, np.uint64), np.cumsum((words + 1) % prime * powers[:n] % prime)))))

    def agree(a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        same = np.ones(len(a), bool)
        for prime, powers, total in sums:
            left, right = (total[a + length] - total[a]) % prime, (total[b + length] - total[b]) % prime
            same &= left * powers[b - a] % prime == right
        return same

    def stretch(a: np.ndarray, b: np.ndarray, direction: int) -> np.ndarray:
        length = np.zeros(len(a), np.int64)
        step = 1 << n.bit_length()
        while step:
            longer = length + step
            fits = np.flatnonzero(b + longer <= n if direction > 0 else a + 1 >= longer)
            x, y, size = a[fits], b[fits], longer[fits]
            if direction < 0:
                x, y = x + 1 - size, y + 1 - size
            found = fits[agree(x, y, size)]
            length[found] = longer[found]
            step //= 2
        return length

    return stretch


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows (start, length, period) of all periodic runs in a sequence of word numbers, by start and period.

    A run has at least three periods and ``min_words`` words; its period is
    the smallest, and no neighbouring word continues it.
    """
    words = words.astype(np.uint64)
    n = len(words)
    found = np.zeros((0, 3), np.int64)
    if n < max(min_words, 3):
        return found
    # Distance to the next place with the same word: a block with a word that
    # doesn't return within reach has no occurrence there.
    order = np.argsort(words, kind="stable")
    following = np.full(n, n, np.int64)
    same = words[order[1:]] == words[order[:-1]]
    following[order[:-1][same]] = np.diff(order)[same]
    stretch = None

    size, nearest = 1 << (max(min_words, 3) // 3).bit_length() - 1, 1
    while 3 * nearest <= n:
        blocks = np.arange(0, n - size + 1, size)
        blocks = blocks[np.maximum.reduceat(following[:blocks[-1] + size], blocks) < nearest + size]
        # A block in the middle of a run with a shorter period starts no longer one.
        reach = np.zeros(n, np.int64)
        np.maximum.at(reach, found[:, 0], found[:, 0] + found[:, 1])
        blocks = blocks[np.maximum.accumulate(reach)[blocks] < np.minimum(blocks + 3 * size, n)]
        if len(blocks):
            start, period = occurrences(words, blocks, size, nearest)
            stretch = stretch or _same_stretch(words)
            back = stretch(start - 1, start + period - 1, -1)
            runs = np.stack((start - back, back + period + stretch(start, start + period, 1), period), axis=1)
            runs = runs[runs[:, 1] >= np.maximum(min_words, 3 * period)]
            # The same stretch also repeats at every multiple of its period.
            runs = np.concatenate((found, runs))
            runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
            found = runs[np.concatenate(([True], (runs[1:, :2] != runs[:-1, :2]).any(1)))] if len(runs) else runs
        size, nearest = (size, size) if nearest == 1 and size > 1 else (2 * size, 2 * size)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def repeated(runs: np.ndarray, n: int) -> np.ndarray:
    """Flags for n words: those that a run contains after its first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def _runs_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        texts = [(text or b"").split() for text in batch["text"].cast(pa.binary()).to_pylist()]
        lengths = np.array([len(t) for t in texts], np.int64)
        # All texts in one sequence, each ended by a number of its own.
        ends = np.cumsum(lengths + 1) - 1
        codes = pa.array([word for t in texts for word in t], pa.binary()).dictionary_encode()
        words = np.empty(int(lengths.sum()) + len(texts), np.int64)
        inside = np.ones(len(words), bool)
        inside[ends] = False
        words[inside], words[ends] = codes.indices.to_numpy(), len(codes.dictionary) + np.arange(len(texts))

        runs = find_runs(words)
        owner = np.searchsorted(ends, runs[:, 0])
        drop = repeated(runs, len(words))
        starts = ends - lengths
        kept = []
        for t, start, end in zip(texts, starts, ends):
            gone = drop[start:end]
            kept.append(b" ".join([w for w, d in zip(t, gone) if not d] if gone.any() else t))
        rows = pa.StructArray.from_arrays(
            [pa.array(runs[:, 0] - starts[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], names=["start", "length", "period"])
        bounds = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.ListArray.from_arrays(bounds, rows), pa.array(kept, pa.binary()).view(pa.string())],
            names=["doc_id", "runs", "collapsed"])


def text_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs and collapsed for each row of (doc_id, text).

    ``runs`` lists (start, length, period) in words, by start and period.
    ``collapsed`` holds the text's words, joined by single spaces, without those
    that a run contains after its first period.  Words are what ASCII white
    space separates.  A null text has no words.  Other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_runs_of_texts, f"doc_id {id_type}, runs {RUNS}, collapsed string")


def strongest_run(runs: Column) -> Column:
    """The run with most periods, the first of those alike; null without a run."""
    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast(RUNS[len("array<"):-1]), better)


def run_report(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its strongest run, and digests of all runs and of the collapsed text."""
    found = text_runs(docs).withColumn("best", strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

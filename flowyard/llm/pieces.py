"""SentencePiece encoding with keyed merge dropout, and decoding.

A text is split at spaces, and the characters of a word are merged in the
order of the vocabulary's scores.  With dropout, a keyed hash skips a share of
the merges as they leave the agenda.  The same text then comes in many segmentations,
repeatable from the seed, and every one decodes to the exact text.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from flowyard.llm.storage import bound_batches
from flowyard.sources.tables import read_table

_SPACE = "▁"  # how the vocabulary writes a space
_LITERAL = "\udc81"  # stands for that character where a text has it; no valid text has this one
_WORDS = re.compile(f"\n|{_SPACE}+[^{_SPACE}\n]*|[^{_SPACE}\n]+")
_NONE = 1 << 30  # no symbol, or no merge
_LONG = 64  # characters from which a word is merged on its own
_WORD_STEP, _RANK_STEP, _PLACE_STEP, _MIX, _MIX_AGAIN = (np.uint64(x) for x in (
    0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


class PieceCodec:
    """Encodes and decodes with the pieces of a byte-fallback BPE vocabulary.

    ``dropout`` is the share of merges to skip.  Whether one is skipped depends
    on the seed, the text's key, the place of the word and the merge.
    """

    def __init__(self, vocabulary: Iterable[tuple[str, float, bool]], dropout: float = 0.0, seed: int = 0):
        pieces = list(vocabulary)
        ids = {piece: i for i, (piece, _, is_byte) in enumerate(pieces) if not is_byte}
        self.bytes = [bytes([int(piece[1:-1], 16)]) if is_byte else piece.replace(_SPACE, " ").encode()
                      for piece, _, is_byte in pieces]
        self.byte_ids = {self.bytes[i][0]: i for i, (_, _, is_byte) in enumerate(pieces) if is_byte}
        # A character outside the vocabulary is -1 less its code until it is spelt in bytes.
        self.symbols = -1 - np.arange(0x110000, dtype=np.int32)
        self.symbols[[ord(piece) for piece in ids if len(piece) == 1]] = [i for p, i in ids.items() if len(p) == 1]
        # All pairs of pieces that make up a third, with its place in the order of merges.
        order = sorted((-pieces[i][1], i) for piece, i in ids.items() if len(piece) > 1)
        self.merged = np.array([i for _, i in order], np.int32)
        pairs = sorted((ids[pieces[i][0][:cut]] * len(pieces) + ids[pieces[i][0][cut:]], rank)
                       for rank, (_, i) in enumerate(order) for cut in range(1, len(pieces[i][0]))
                       if pieces[i][0][:cut] in ids and pieces[i][0][cut:] in ids)
        self.pairs, self.pair_ranks = (np.array(x, kind) for x, kind in zip(zip(*pairs), (np.int64, np.int32)))
        self.n_pieces, self.seed, self.limit = len(pieces), seed, int(dropout * 2**32)

    def _skipped(self, keys: np.ndarray, ranks: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Which merges are left out, each given by its word's key, its rank and its place in the word."""
        x = keys + ranks.astype(np.uint64) * _RANK_STEP + places.astype(np.uint64) * _PLACE_STEP
        x = (x ^ (x >> np.uint64(30))) * _MIX
        x = (x ^ (x >> np.uint64(27))) * _MIX_AGAIN
        return x >> np.uint64(32) < self.limit

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of each pair in the order of merges; _NONE where there is no merge."""
        wanted = left.astype(np.int64) * self.n_pieces + right
        wanted[(left < 0) | (right < 0) | (right >= self.n_pieces)] = -1
        found = np.searchsorted(self.pairs, wanted)
        found[found == len(self.pairs)] = 0
        return np.where(self.pairs[found] == wanted, self.pair_ranks[found], _NONE)

    def _merge_words(self, symbols: np.ndarray, agenda: np.ndarray, state: np.ndarray,
                     keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct outcomes, and which of them each occurrence of a word has.

        Every row of symbols, filled up with _NONE, is a word in some state of
        merging, and its agenda a row of ranks, one for each pair of neighbours.
        ``state`` is the row of each occurrence.  Every turn takes each row's
        best candidate.  Occurrences that skip it and those that merge it go on
        as two rows, so that work is shared for as long as they agree.
        """
        width = symbols.shape[1]
        columns, who, outcome = np.arange(width), np.arange(len(state)), np.empty(len(state), np.int64)
        finished, n_finished = [], 0
        while len(who):
            place = agenda.argmin(1)
            ranks = agenda[np.arange(len(agenda)), place]
            done = ranks == _NONE
            if done.any():
                finished.append(symbols[done])
                number, ended = np.where(done, n_finished + np.cumsum(done), np.cumsum(~done)) - 1, done[state]
                n_finished += len(finished[-1])
                outcome[who[ended]] = number[state[ended]]
                who, keys, state = who[~ended], keys[~ended], number[state[~ended]]
                symbols, agenda, place, ranks = (x[~done] for x in (symbols, agenda, place, ranks))
            skip = self._skipped(keys, ranks[state], place[state])
            skips, merges = np.zeros((2, len(symbols)), bool)
            skips[state[skip]] = merges[state[~skip]] = True
            passed, at = np.flatnonzero(skips), np.flatnonzero(merges)
            state = np.where(skip, np.cumsum(skips)[state], len(passed) + np.cumsum(merges)[state]) - 1
            left_agenda = agenda[passed]
            left_agenda[np.arange(len(passed)), place[passed]] = _NONE
            place, ranks = place[at], ranks[at]
            shifted = columns + (columns > place[:, None])
            shifted[:, -1] = width - 1
            shifted += at[:, None] * width
            own, own_agenda = symbols.ravel()[shifted], agenda.ravel()[shifted]
            own[:, -1] = own_agenda[:, -1] = _NONE
            each = np.arange(len(at))
            own[each, place] = self.merged[ranks]
            own_agenda[each, place] = self._ranks(own[each, place], own[each, np.minimum(place + 1, width - 1)])
            inner = np.flatnonzero(place)
            left = place[inner] - 1
            own_agenda[inner, left] = self._ranks(own[inner, left], own[inner, left + 1])
            symbols, agenda = np.concatenate((symbols[passed], own)), np.concatenate((left_agenda, own_agenda))
        return np.concatenate(finished), outcome

    def _merge_long(self, symbols: np.ndarray, key: np.ndarray) -> np.ndarray:
        """The same for one long word, with a heap as its agenda."""
        parts, n = symbols.tolist(), len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ranks = self._ranks(symbols[:-1], symbols[1:])
        agenda = [(int(ranks[i]), i, parts[i], parts[i + 1]) for i in np.flatnonzero(ranks < _NONE)]
        heapify(agenda)
        while agenda:
            rank, i, left, right = heappop(agenda)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue  # one of its halves has merged otherwise
            if self.limit and self._skipped(key, np.array([rank]), np.array([i]))[0]:
                continue
            parts[i], parts[j] = int(self.merged[rank]), None
            j = after[i] = after[j]
            if j < n:
                before[j] = i
            for a, b in ((before[i], i), (i, j)):
                if a >= 0 and b < n:
                    rank = int(self._ranks(np.array([parts[a]]), np.array([parts[b]]))[0])
                    if rank < _NONE:
                        heappush(agenda, (rank, a, parts[a], parts[b]))
        return np.array([part for part in parts if part is not None], np.int64)

    def _encode_words(self, words: list[str], which: np.ndarray,
                      keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all distinct outcomes in a row, how many each has, and the outcome of every occurrence.

        ``which`` is the word of each occurrence, and ``keys`` decide on its skips.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.symbols[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)]
        starts = np.cumsum(lengths) - lengths
        ranks = np.append(self._ranks(symbols[:-1], symbols[1:]), _NONE).astype(np.int32)
        ranks[starts + lengths - 1] = _NONE
        done, counts, n_done = [], [], 0
        outcome, sizes, row = np.empty(len(which), np.int64), lengths[which], np.empty(len(words), np.int64)
        width = 1
        while width <= _LONG:
            own = np.flatnonzero((lengths <= width) & (lengths > width // 2))
            if len(own):
                places = np.minimum(starts[own, None] + np.arange(width), len(symbols) - 1)
                outside = np.arange(width) >= lengths[own, None]
                own_symbols, agenda = symbols[places], ranks[places]
                own_symbols[outside] = agenda[outside] = _NONE
                row[own] = np.arange(len(own))
                members = np.flatnonzero((sizes <= width) & (sizes > width // 2))
                merged, found = self._merge_words(own_symbols, agenda, row[which[members]], keys[members])
                outcome[members] = n_done + found
                n_done += len(merged)
                counts.append((merged != _NONE).sum(1))
                done.append(merged[merged != _NONE])
            width *= 2
        for i in np.flatnonzero(sizes > _LONG):
            start = starts[which[i]]
            done.append(self._merge_long(symbols[start:start + sizes[i]], keys[i:i + 1]))
            counts.append([len(done[-1])])
            outcome[i] = n_done
            n_done += 1
        ids, counts = np.concatenate(done).astype(np.int64), np.concatenate(counts).astype(np.int64)
        unknown = np.flatnonzero(ids < 0)
        if len(unknown):
            spelt = [[self.byte_ids[b] for b in (_SPACE if c == ord(_LITERAL) else chr(c)).encode()]
                     for c in (-1 - ids[unknown]).tolist()]
            sizes = np.ones(len(ids), np.int64)
            sizes[unknown] = [len(s) for s in spelt]
            owners = np.repeat(np.arange(n_done), counts)
            fallback = np.repeat(ids < 0, sizes)
            ids = np.repeat(ids, sizes)
            ids[fallback] = [b for s in spelt for b in s]
            counts = np.bincount(owners, sizes, n_done).astype(np.int64)
        return ids, counts, outcome

    def encode(self, texts: Sequence[str | None], keys: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and how many each text has.

        ``keys`` name the texts for the choice of merges to skip.
        """
        numbers = defaultdict(count().__next__)
        slots, places = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for text, key in zip(texts, keys):
            words = _WORDS.findall(_SPACE + text.replace(_SPACE, _LITERAL).replace(" ", _SPACE)) if text else []
            slots.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
            if self.limit:
                places.append(np.arange(len(words), dtype=np.uint64) * _WORD_STEP
                              + np.uint64(xxhash.xxh64_intdigest(key, self.seed)))
        sizes = [len(own) for own in slots[1:]]
        slots = np.concatenate(slots)
        if not len(slots):
            return slots, np.zeros(len(texts), np.int64)
        if self.limit:
            ids, counts, slots = self._encode_words(list(numbers), slots, np.concatenate(places))
        else:  # all occurrences of a word are alike
            ids, counts, outcome = self._encode_words(list(numbers), np.arange(len(numbers)), np.zeros(len(numbers), np.uint64))
            slots = outcome[slots]
        per_text = np.bincount(np.repeat(np.arange(len(sizes)), sizes), counts[slots], len(sizes)).astype(np.int64)
        return _take_runs(ids, (np.cumsum(counts) - counts)[slots], counts[slots]), per_text

    def decode(self, ids: Iterable[int]) -> str:
        """The text that the ids were made from."""
        return b"".join(map(self.bytes.__getitem__, ids))[1:].decode()


def _take_runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


def load_vocabulary(model_file: str) -> list[tuple[str, float, bool]]:
    """Pieces of a SentencePiece model: text, score and whether it stands for a byte."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i), model.is_byte(i)) for i in range(model.vocab_size())]


def encode_texts(docs: DataFrame, *, model_file: str | None = None, dropout: float = 0.1, seed: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_pieces, pieces (ids) and restored,
    whether the pieces decode to the text.

    A null text has null pieces, an empty one none; both count as restored.
    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names on Spark's driver.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    # A vocabulary of fixed size: some 32,000 short strings.
    codec = spark.sparkContext.broadcast(PieceCodec(load_vocabulary(path), dropout, seed))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            pieces, sizes = codec.value.encode(texts, [str(key) for key in batch["doc_id"].to_pylist()])
            ends = np.concatenate(([0], np.cumsum(sizes)))
            restored = [codec.value.decode(pieces[a:b].tolist()) == (text or "") for text, a, b in zip(texts, ends, ends[1:])]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pieces, pa.int32()),
                                             mask=batch["text"].is_null())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes), lists, pa.array(restored)],
                                             names=["doc_id", "n_pieces", "pieces", "restored"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"doc_id {id_type}, n_pieces bigint, pieces array<int>, restored boolean")


def decode_pieces(encoded: DataFrame, text_col: str = "text", *, model_file: str | None = None,
                  pieces_col: str = "pieces") -> DataFrame:
    """Adds the text that the piece ids decode to; null pieces give a null."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    codec = encoded.sparkSession.sparkContext.broadcast(PieceCodec(load_vocabulary(path)))

    @F.pandas_udf("string")
    def decode(pieces: pd.Series) -> pd.Series:
        return pieces.map(lambda ids: None if ids is None else codec.value.decode(ids))

    return encoded.withColumn(text_col, decode(pieces_col))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as piece ids, segmented with a tenth of the merges skipped."""
    return encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"))

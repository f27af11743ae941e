"""Benchmark decontamination: documents that hold a test item, whole or edited."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.text import IS_GAP, TextBytes, Words, bucket, mix, text_slices
from tessera.session import run_folder

# A copy's alignment score as a share of the item's own. A missing or changed word costs one and a half, an added one a half.
MIN_SCORE = 0.6
# Shorter items are phrases that any text may hold.
MIN_WORDS = 3
# Test items that a pass over the documents carries, by the bytes of their text.
BLOCK_BYTES = 16 << 20

_FILTER_BITS = 20
_CELLS = 1 << 22


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``doc_id``, ``item_id``, ``score``, ``first_word`` and ``last_word`` for every document that holds a test item.

    The rarest word pairs of an item are its seeds, as many as any copy that
    scores ``min_score`` must keep one of.  Where a document has a seed, the
    passage around it is aligned with the item (Smith-Waterman over lower-cased
    words) if enough of the item's words are there.  The best passage per document
    and item is returned if it scores ``min_score`` or more, 1 for a full copy.
    Word positions count from 0.  Items of under ``MIN_WORDS`` words, null
    and empty texts never match.  Repeated documents or items repeat their rows.

    Items travel to the documents in blocks of bounded size, one after another.
    Each takes two passes over the documents: one counts its word pairs, the
    other finds the copies.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "leaks")
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES))
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for b in range(blocks):
        found = _matches(docs, items.where(number == b).toArrow(), items.schema["item_id"], min_score)
        found.write.parquet(f"{folder}/block={b}")
    return spark.read.schema(found.schema).parquet(folder).drop("block")


@dataclass
class Seeds:
    """Sorted hashes of word pairs, each with its item and its position there."""

    hashes: np.ndarray
    item: np.ndarray
    at: np.ndarray

    def __post_init__(self):
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[bucket(self.hashes, _FILTER_BITS)] = True

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(first word, seed number) of every seed in the texts, whether its words follow each other or have one between them."""
        found = []
        for step in (1, 2):
            h, at = _pairs(words, step)
            maybe = self.maybe[bucket(h, _FILTER_BITS)]
            h, at = h[maybe], at[maybe]
            lo, hi = np.searchsorted(self.hashes, h, "left"), np.searchsorted(self.hashes, h, "right")
            n = hi - lo
            found.append((np.repeat(at, n), np.repeat(lo - np.cumsum(n) + n, n) + np.arange(n.sum())))
        return tuple(map(np.concatenate, zip(*found)))


def _pairs(words: Words, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with the one ``step`` words on in the same text, and the number of the first."""
    if len(words.start) <= step:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    at = np.flatnonzero(words.text_of[:-step] == words.text_of[step:])
    return mix(mix(words.hashes[at]) ^ words.hashes[at + step]), at


def _words(texts: pa.Array) -> Words:
    return TextBytes.of(texts, lower=True).words(IS_GAP)


def _breakable(length: int, min_score: float) -> int:
    """Word pairs of an item that a copy can lack and still score ``min_score``.

    A missing word costs at least 1.5 (1 at an end) and breaks two pairs (one at
    an end).  A pair is also found with one word added inside it, so it takes two
    added words, at a half each, to break one.
    """
    cost = (1 - min_score) * length + 1e-9
    return max(2 * missing + int(cost - 1.5 * missing) for missing in range(int(cost / 1.5) + 1))


def _rarest_seeds(docs: DataFrame, items: Words, min_score: float) -> Seeds:
    """The rarest word pairs of every item, by their number in all documents."""
    h, at = _pairs(items, 1)
    pairs, which = np.unique(h, return_inverse=True)
    known = Seeds(pairs, np.zeros(len(pairs)), np.zeros(len(pairs)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(pairs), np.int64)
        for rows in text_slices(batches):
            n += np.bincount(known.hits(_words(rows.column("text")))[1], minlength=len(n))
        seen = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n[seen])], ["pair", "n"])

    number = np.zeros(len(pairs), np.int64)
    if len(pairs):
        for pair, n in docs.select("text").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n")).collect():
            number[pair] = n
    # What a pair costs: each of its places in the documents meets every item that has it.
    cost = (number * np.bincount(which, minlength=len(pairs)))[which]
    item = items.text_of[at] if len(at) else at
    order = np.lexsort((at, cost, item))
    place = np.arange(len(order)) - np.searchsorted(item[order], item[order])
    wanted = np.array([_breakable(n, min_score) + 1 if n >= MIN_WORDS else 0 for n in items.counts.tolist()], np.int64)
    chosen = order[place < wanted[item[order]]]
    chosen = chosen[np.argsort(h[chosen], kind="stable")]
    return Seeds(h[chosen], item[chosen], (at - items.first[item])[chosen])


def _matches(docs: DataFrame, block: pa.Table, item_id: T.StructField, min_score: float) -> DataFrame:
    items = _words(block.column("text").combine_chunks())
    ids, item_words, first = block.column("item_id").combine_chunks(), items.hashes, items.first
    seeds = _rarest_seeds(docs, items, min_score)
    # Words that a copy can have more than the item, and fewer.
    more, fewer = 2 * (1 - min_score), 1 - min_score

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            words = _words(rows.column("text"))
            word, seed = seeds.hits(words)
            text, item = words.text_of[word] if len(word) else word, seeds.item[seed]
            # One passage per text, item and place where the item would begin, to within half its length.
            length = first[item + 1] - first[item]
            half = np.maximum(length // 2, 1)
            place = (word - seeds.at[seed] - words.first[text]) // half
            passages = np.unique(np.stack([text, item, place]), axis=1, return_index=True)[1]
            text, item, length, begin = text[passages], item[passages], length[passages], (place * half + words.first[text])[passages]
            lo = np.maximum(begin - np.ceil(more * length).astype(int), words.first[text])
            hi = np.minimum(begin + half[passages] + np.ceil((1 + fewer + more) * length).astype(int), words.first[text + 1])
            enough = shared_words(item_words, first[item], length, words.hashes, lo, hi) >= min_score * length - 1e-9
            text, item, length, lo, hi = (x[enough] for x in (text, item, length, lo, hi))

            score, last = align(item_words, first[item], length, words.hashes, lo, hi)
            score = score / length
            good = np.flatnonzero(score >= min_score - 1e-9)
            best = good[np.lexsort((last[good], -score[good], item[good], text[good]))]
            best = best[np.unique(np.stack([text[best], item[best]]), axis=1, return_index=True)[1]]
            # Aligned from the end back, the passage ends where it begins.
            n, m = len(item_words), len(words.hashes)
            back = align(item_words[::-1], n - first[item[best] + 1], length[best], words.hashes[::-1], m - 1 - last[best], m - lo[best])[1]
            start = words.first[text[best]]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id").take(pa.array(text[best])),
                    ids.take(pa.array(item[best])),
                    pa.array(score[best], pa.float64()),
                    pa.array(m - 1 - back - start, pa.int64()),
                    pa.array(last[best] - start, pa.int64()),
                ],
                ["doc_id", "item_id", "score", "first_word", "last_word"],
            )

    positions = [T.StructField("score", T.DoubleType()), T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType())]
    return docs.select("doc_id", "text").mapInArrow(run, T.StructType([docs.schema["doc_id"], item_id, *positions]))


def shared_words(query: np.ndarray, start: np.ndarray, length: np.ndarray, text: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """How many words of ``query[start:start + length]`` stand anywhere in ``text[lo:hi]``, pair by pair."""
    shared = np.zeros(len(start), np.int64)
    order = np.argsort(length, kind="stable")
    while order.size:
        cells = np.maximum.accumulate(length[order]) * np.maximum.accumulate((hi - lo)[order]) * np.arange(1, len(order) + 1)
        now, order = np.split(order, [max(1, int(np.searchsorted(cells, _CELLS, "right")))])
        word, column = np.arange(length[now].max()), np.arange((hi - lo)[now].max())
        words = query[np.minimum(start[now, None] + word, len(query) - 1)]
        block = text[np.minimum(lo[now, None] + column, len(text) - 1)]
        there = (words[:, :, None] == block[:, None, :]) & (column < (hi - lo)[now, None])[:, None, :]
        shared[now] = (there.any(axis=2) & (word < length[now, None])).sum(axis=1)
    return shared


def align(query: np.ndarray, start: np.ndarray, length: np.ndarray, text: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of ``query[start:start + length]`` with ``text[lo:hi]``, pair by pair.

    An equal word scores 1; a changed, missing or added word costs a half.
    Returns the scores and the last word of each aligned passage.
    """
    score, last = np.zeros(len(start)), lo.copy()
    order = np.argsort(length, kind="stable")
    width = hi - lo
    while order.size:
        # Pairs of like length go together, as many as fit in the cell limit.
        widest = np.maximum.accumulate(width[order])
        n = max(1, int(np.searchsorted(widest * np.arange(1, len(order) + 1), _CELLS, "right")))
        now, order = order[:n], order[n:]
        column = np.arange(width[now].max())
        inside = column < width[now, None]
        block = np.where(inside, text[np.minimum(lo[now, None] + column, len(text) - 1)], np.uint64(0))
        row = np.zeros((n, len(column) + 1))
        for i in range(length[now].max()):
            on = i < length[now]
            word = query[np.minimum(start[now] + i, len(query) - 1)]
            diagonal = row[:, :-1] + np.where((block == word[:, None]) & inside, 1.0, -0.5)
            cell = np.maximum(np.maximum(diagonal, row[:, 1:] - 0.5), 0)
            # A run of added words: the best cell to the left, less a half for each step.
            row[:, 1:] = np.where(on[:, None], np.maximum.accumulate(cell + column / 2, axis=1) - column / 2, 0)
            best = row[:, 1:].argmax(axis=1)
            top = row[np.arange(n), best + 1]
            up = top > score[now]
            score[now[up]], last[now[up]] = top[up], lo[now[up]] + best[up]
    return score, last

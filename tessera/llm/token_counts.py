"""Token counts of whole texts, from a table of frequent words and a cache in each worker."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.pretokens import HashTable, load_model, pretokens, strings
from tessera.llm.text import hash_ranges, text_slices

# A word is frequent if it makes up one part in so many of the corpus, so there are at most as many of them.
FREQUENT_WORDS = 1 << 18
# Frequent words that a task names for the table, and those it notes in each slice of text.
_TASK_WORDS = 1 << 14
_SLICE_WORDS = 1 << 12
_FREQUENT_BITS = 18
_CACHE_BITS = 21


def token_counts(docs: DataFrame, model: bytes, max_tokens: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every document.

    Counts equal those of the SentencePiece library for the whole text, without
    begin and end tokens.  The lengths of the corpus's most frequent words go to
    every task as one small hash table.  Other words are looked up in the
    worker's own cache, and encoded when they are new to it; no word is ever
    shuffled.  A null text counts as empty, with 0 bytes and tokens.
    """
    texts = docs.select("doc_id", "text")
    frequent = _length_table(_frequent_words(texts), model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = _worker_cache(model)
        for rows in text_slices(batches):
            words = pretokens(rows.column("text"))
            length, known = frequent.get(words.hashes)
            rare = np.flatnonzero(~known)
            length[rare], known = seen.get(words.hashes[rare])
            new = rare[~known]
            keys, at, back = np.unique(words.hashes[new], return_index=True, return_inverse=True)
            found = _lengths(strings(words, new[at]), model)
            seen.put(keys, found)
            length[new] = found[back]
            tokens, size = words.sum_by_text(length), pc.fill_null(pc.binary_length(rows.column("text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), size, pa.array(tokens), pa.array(tokens > max_tokens)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


@lru_cache(maxsize=2)
def _worker_cache(model: bytes) -> HashTable:
    return HashTable(_CACHE_BITS)


def _lengths(words: list[str], model: bytes) -> np.ndarray:
    # The library gives no token for an empty string; here that is a lone space, which is one.
    return np.array([max(len(ids), 1) for ids in load_model(model).encode(words, num_threads=1)], np.int64)


def _length_table(words: list[str], model: bytes) -> HashTable:
    table = HashTable(_FREQUENT_BITS)
    if words:
        raw = [w.encode() for w in words]
        ends = np.cumsum([len(w) for w in raw])
        text = pretokens(pa.array(["".join(words)])).text
        hashes = hash_ranges(text, np.append(0, ends[:-1]), ends)
        table.put(hashes[::-1], _lengths(words, model)[::-1])  # the most frequent last, so that they keep their slots
    return table


def _frequent_words(texts: DataFrame) -> list[str]:
    """The most frequent words over all texts; each task counts its own and names its top ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count: Counter[str] = Counter()
        for rows in text_slices(batches):
            words = pretokens(rows.column("text"))
            _, at, n = np.unique(words.hashes, return_index=True, return_counts=True)
            top = np.argpartition(-n, _SLICE_WORDS)[:_SLICE_WORDS] if len(n) > _SLICE_WORDS else np.arange(len(n))
            count.update(dict(zip(strings(words, at[top]), n[top].tolist())))
        if top := count.most_common(_TASK_WORDS):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*top)], ["word", "n"])

    counts = texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.where(F.col("n") > total // FREQUENT_WORDS).collect()
    return [r["word"] for r in sorted(frequent, key=lambda r: (-r["n"], r["word"]))]

"""Quality rules: counts with fixed limits, then a calibrated n-gram classifier."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.labelled import SAMPLE_SCHEMA, labelled_texts, sample_batch, sigmoid, stored_samples
from tessera.llm.text import TextBytes, Words, bucket, running_total, text_slices, windows

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
# A document stays when its calibrated probability of being good is at least this.
MIN_PROBABILITY = 0.5

# Labelled documents that the classifier is fitted on at most; a fifth of them calibrate it.
TRAINING_ROWS = 4_000
BUCKET_BITS = 16
BYTE_GRAMS = (3, 4)


def repeated_words(words: Words, window: int = REPEAT_WINDOW) -> np.ndarray:
    """Per text, the words that lie in a window of words found at least twice in that text."""
    keys, at = windows(words.hashes, words, window)
    keys ^= words.text_of[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    order = np.sort(keys)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    again = at[np.isin(keys, twice)] if twice.size else at[:0]
    cover = np.zeros(len(words.start) + 1, np.int64)
    cover[again] += 1
    cover[again + window] -= 1
    return words.sum_by_text((np.cumsum(cover[:-1]) > 0).astype(np.int64))


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def _n_grams(text: TextBytes, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed buckets of one kind of n-gram after another, with where each text's begin and end."""
    yield bucket(words.hashes, BUCKET_BITS), words.first[:-1], words.first[1:]
    pairs, at = windows(words.hashes, words, 2)
    yield bucket(pairs, BUCKET_BITS), *(np.searchsorted(at, x) for x in (words.first[:-1], words.first[1:]))
    for n in BYTE_GRAMS:
        yield bucket(text.grams(n), BUCKET_BITS), text.offsets[:-1], np.maximum(text.offsets[1:] - n + 1, text.offsets[:-1])


def _share(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return 1 / np.maximum(end - start, 1)


@dataclass
class QualityModel:
    """Weights per n-gram bucket; n-grams count as their share among those of their kind in the text."""

    weights: np.ndarray
    intercept: float

    def probability(self, text: TextBytes, words: Words) -> np.ndarray:
        margin = np.full(len(words.counts), self.intercept)
        for at, start, end in _n_grams(text, words):
            total = running_total(self.weights[at])
            margin += (total[end] - total[start]) * _share(start, end)
        return sigmoid(margin)


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> QualityModel | None:
    """Fit on ``labels.quality`` (1 good, 0 bad); None if the labels hold one class only.

    Logistic regression learns from four fifths of the training rows.  The last
    fifth turns its margins into probabilities (Platt scaling).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            text = TextBytes.of(rows.column("text"))
            kinds = list(_n_grams(text, text.words()))
            at, value = [], []
            for i in range(rows.num_rows):
                found = [np.unique(b[start[i] : end[i]], return_counts=True) for b, start, end in kinds]
                shares = np.concatenate([n * _share(start[i], end[i]) for (_, n), (_, start, end) in zip(found, kinds)])
                buckets, where = np.unique(np.concatenate([b for b, _ in found]), return_inverse=True)
                at.append(buckets.astype(np.int32))
                value.append(np.bincount(where, shares, len(buckets)))
            yield sample_batch(rows, at, value, 1 << BUCKET_BITS)

    rows = labelled_texts(docs, labels, "quality", max_rows)
    # Few rows are left of all the texts that the tasks read; a small shuffle gathers them.
    samples = stored_samples(rows.mapInArrow(run, SAMPLE_SCHEMA).repartition(8))
    fits, calibrates = samples.where("fold > 0"), samples.where("fold = 0")
    if fits.select("label").distinct().count() < 2:
        return None
    fitted = LogisticRegression(regParam=0.02, maxIter=30).fit(fits)
    scale, shift = 1.0, 0.0
    if calibrates.select("label").distinct().count() == 2:
        margins = fitted.transform(calibrates).select("label", F.col("rawPrediction").alias("margins"))  # (-margin, margin)
        platt = LogisticRegression(featuresCol="margins", regParam=1e-3, maxIter=15).fit(margins)
        scale, shift = float(platt.coefficients[1] - platt.coefficients[0]), platt.intercept
    return QualityModel(fitted.coefficients.toArray() * scale, fitted.intercept * scale + shift)


def quality_verdicts(docs: DataFrame, labels: DataFrame, min_probability: float = MIN_PROBABILITY, key: str = "doc_id") -> DataFrame:
    """One row per document with its counts and whether it is kept.

    ``base_failed`` marks texts of under ``MIN_WORDS`` words or with more than
    ``MAX_REPEATED_PERCENT`` percent of their words in repeated windows.  Others
    are kept if the classifier's probability of good quality is at least
    ``min_probability``; ``quality`` is that probability, and null when there
    are no labels of both kinds to learn from, in which case they are kept.
    A null text counts as empty.  Rows are named by the column ``key``; labels
    always belong to a ``doc_id``.
    """
    model = fit_quality_model(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            text = TextBytes.of(rows.column("text"))
            words = text.words()
            n_words, repeated = words.counts, repeated_words(words)
            start_of_char = (text.data[:-8] & 0xC0) != 0x80
            chars = running_total(start_of_char)
            failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
            quality = model.probability(text, words) if model else None
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(key),
                    pa.array(n_words, pa.int64()),
                    pa.array(words.sum_by_text(chars[words.end] - chars[words.start])),
                    pa.array(text.sum_by_text(IS_SYMBOL[text.data[:-8]].astype(np.int64))),
                    pa.array([repeated_lines(t) for t in rows.column("text").to_pylist()], pa.int64()),
                    pa.array(repeated),
                    pa.array(failed),
                    pa.array(~failed & (quality >= min_probability) if model else ~failed),
                    pa.array(quality, pa.float64()) if model else pa.nulls(rows.num_rows, pa.float64()),
                ],
                [key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"],
            )

    kind = docs.schema[key].dataType.simpleString()
    schema = (
        f"{key} {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, kept boolean, quality double"
    )
    return docs.select(key, "text").mapInArrow(run, schema)

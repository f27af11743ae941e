"""Toxicity scores: a linear classifier on character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.labelled import SAMPLE_SCHEMA, is_held_out, labelled_texts, sample_batch, sigmoid, stored_samples, without_copies
from tessera.llm.pretokens import HashTable
from tessera.llm.text import IS_GAP, TextBytes, bucket, text_slices

# N-grams of so many bytes of the lower-cased text, in which all but letters and digits read as spaces.
GRAM_BYTES = (3, 4, 5)
TOXIC_SCORE = 0.7
# Labelled documents that the classifier is fitted on at most, and n-grams that it weighs.
TRAINING_ROWS = 8_000
MAX_GRAMS = 8_192
MIN_DOCUMENTS = 4
REGULARIZATION = 0.001

_FILTER_BITS = 20


def _bytes(texts: pa.Array) -> TextBytes:
    text = TextBytes.of(texts, lower=True)
    text.data[:-8][IS_GAP[text.data[:-8]]] = ord(" ")
    return text


@dataclass
class GramTable:
    """N-grams as exact integers, with a filter that passes few others."""

    grams: np.ndarray

    def __post_init__(self):
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[bucket(self.grams, _FILTER_BITS)] = True
        self.numbers = HashTable(18)
        self.numbers.put(self.grams, np.arange(len(self.grams)))

    def found_in(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(text, n-gram) once for each n-gram that occurs in a text, sorted."""
        text, pairs = _bytes(texts), []
        for n in GRAM_BYTES:
            grams, row = text.grams_by_text(n)
            maybe = self.maybe[bucket(grams, _FILTER_BITS)]
            number, known = self.numbers.get(grams[maybe])
            pairs.append(np.unique((row[maybe][known] << 32) | number[known]))
        pairs = np.sort(np.concatenate(pairs))
        return pairs >> 32, pairs & 0xFFFFFFFF


@dataclass
class ToxicityModel:
    table: GramTable
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        row, gram = self.table.found_in(texts)
        return sigmoid(self.intercept + np.bincount(row, self.weights[gram], len(texts)))


def _log_count_ratios(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that tell toxic texts best from others, and the log of how much more often toxic texts have them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            text, toxic, found = _bytes(batch.column("text")), batch.column("label").to_numpy() > 0, []
            for n in GRAM_BYTES:
                grams, row = text.grams_by_text(n)
                edges = np.searchsorted(row, np.arange(batch.num_rows + 1))
                found += [(np.unique(grams[a:b]), toxic[i]) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            grams, back = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
            with_toxic = np.bincount(back, np.concatenate([np.full(len(g), t) for g, t in found]), len(grams)).astype(np.int64)
            with_any = np.bincount(back, minlength=len(grams))
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(with_toxic), pa.array(with_any - with_toxic)], ["gram", "toxic", "other"])

    texts = rows.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other")).first()
    counts = rows.select("text", "label").mapInArrow(run, "gram long, toxic long, other long").groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    rate = {c: (F.col(c) + 1) / (texts[c] + 2) for c in ("toxic", "other")}
    ratio = F.log(rate["toxic"] / rate["other"])
    both = F.col("toxic") + F.col("other")
    best = counts.where(both >= MIN_DOCUMENTS).select("gram", ratio.alias("ratio"), (F.abs(ratio) * F.sqrt(both)).alias("weight"))
    best = best.orderBy(F.desc("weight"), "gram").limit(MAX_GRAMS).toArrow()
    return best.column("gram").to_numpy().view(np.uint64), best.column("ratio").to_numpy()


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS, regularization: float = REGULARIZATION) -> ToxicityModel | None:
    """Fit on ``labels.toxic`` (1 toxic, 0 not) of documents that are not held out; None without both classes."""
    rows = without_copies(labelled_texts(docs, labels.where(~is_held_out(F.col("doc_id"))), "toxic", max_rows)).checkpoint()
    if rows.select("label").distinct().count() < 2:
        return None
    grams, ratios = _log_count_ratios(rows)
    table = GramTable(grams)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            row, gram = table.found_in(batch.column("text"))
            parts = np.split(gram.astype(np.int32), np.searchsorted(row, np.arange(1, batch.num_rows)))
            yield sample_batch(batch, parts, [ratios[p] for p in parts], len(grams))

    samples = stored_samples(rows.coalesce(8).mapInArrow(run, SAMPLE_SCHEMA))
    fitted = LogisticRegression(regParam=regularization, maxIter=40, standardization=False).fit(samples)
    return ToxicityModel(table, fitted.coefficients.toArray() * ratios, fitted.intercept)


def toxicity_scores(docs: DataFrame, labels: DataFrame, toxic_score: float = TOXIC_SCORE) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``toxic_score`` on) for every document.

    Null and empty texts have no n-grams and get the score of the intercept.
    Without labels of both classes every score is 0.
    """
    model = fit_toxicity_model(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            score = model.score(rows.column("text")) if model else np.zeros(rows.num_rows)
            made = [pa.array(score), pa.array((score >= toxic_score).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("held_out"), *made], ["doc_id", "held_out", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "text")
    return texts.mapInArrow(run, f"doc_id {kind}, held_out boolean, score double, predicted int")

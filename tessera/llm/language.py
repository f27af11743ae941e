"""Language identification by a string kernel with Nyström landmarks and ridge regression."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.labelled import is_held_out
from tessera.llm.text import TextBytes, bucket, text_slices

# The blended spectrum: n-grams of so many bytes of the lower-cased text, all but letters read as spaces.
GRAM_BYTES = (1, 2, 3, 4)
BUCKET_BITS = 14
# Labelled documents to fit on and, of those, landmarks; both are shared out evenly among the languages.
TRAINING_ROWS = 4_000
LANDMARKS = 256
RIDGE = 1e-4
UNDETERMINED = "und"

_IS_LETTER = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
_BLOCK_ROWS = 256


def presence(texts: pa.Array) -> Iterator[np.ndarray]:
    """For blocks of texts, one row each: which hashed n-grams occur in the whole text."""
    text = TextBytes.of(texts, lower=True)
    text.data[:-8][~_IS_LETTER[text.data[:-8]]] = ord(" ")
    cells = []
    for n in GRAM_BYTES:
        grams, row = text.grams_by_text(n)
        cells.append((row, bucket(grams, BUCKET_BITS)))
    for lo in range(0, len(texts), _BLOCK_ROWS):
        block = np.zeros((min(_BLOCK_ROWS, len(texts) - lo), 1 << BUCKET_BITS), bool)
        for row, at in cells:
            here = slice(*np.searchsorted(row, [lo, lo + len(block)]))
            block[row[here] - lo, at[here]] = True
        yield block


@dataclass
class LanguageModel:
    """One-versus-rest scores of a text x: the product of its n-grams with ``weights``, over their norm, plus ``bias``.

    The kernel of x and a landmark is the product of their presence vectors
    over both norms.  All that follows is linear in it, so landmarks, Nyström
    map and regression are multiplied out once into a matrix of n-grams by
    languages.
    """

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        blocks = [(b.astype(np.float32) @ self.weights) / _norm(b) for b in presence(texts)]
        return np.concatenate(blocks) + self.bias


def _norm(block: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(block.sum(axis=1, keepdims=True, dtype=np.float32), 1))


def fit_language_model(docs: DataFrame) -> LanguageModel | None:
    """Fit on ``text`` and ``lang`` of at most about ``TRAINING_ROWS`` rows; None if there are none.

    Every language gives an equal number of rows, or all it has.  Tasks send the
    presence bits of these rows, 2 kB each, and the regression is solved here.
    Rows are picked by a hash of their id, so those without one are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            bits = [r.tobytes() for b in presence(rows.column("text")) for r in np.packbits(b, axis=1)]
            yield pa.RecordBatch.from_arrays([rows.column("lang"), rows.column("pick"), pa.array(bits, pa.binary())], ["lang", "pick", "bits"])

    docs = docs.dropna(subset=["doc_id", "text", "lang"]).select("text", "lang", F.xxhash64("doc_id").alias("pick"))
    sizes = docs.groupBy("lang").count()
    languages = sizes.count()
    if not languages:
        return None
    share = sizes.select("lang", (F.lit(TRAINING_ROWS / languages) / F.col("count")).alias("share"))
    picked = docs.join(F.broadcast(share), "lang").where(F.pmod("pick", F.lit(1 << 30)) < F.col("share") * (1 << 30))
    rows = picked.select("text", "lang", "pick").mapInArrow(run, "lang string, pick long, bits binary").toArrow().sort_by([("pick", "ascending"), ("bits", "ascending")])
    if not rows.num_rows:
        return None

    names, label = np.unique(rows.column("lang").to_numpy(), return_inverse=True)
    packed = np.frombuffer(b"".join(rows.column("bits").to_pylist()), np.uint8).reshape(len(label), -1)
    turn = np.concatenate([np.arange(np.sum(label == c)) for c in range(len(names))])
    by_language = np.argsort(label, kind="stable")
    chosen = np.sort(by_language[turn < max(1, LANDMARKS // len(names))])

    def unpacked(which: np.ndarray) -> np.ndarray:
        block = np.unpackbits(packed[which], axis=1)
        return block.astype(np.float32) / _norm(block)

    landmarks = unpacked(chosen)
    kernel = np.concatenate([unpacked(x) @ landmarks.T for x in np.array_split(np.arange(len(label)), len(label) // _BLOCK_ROWS + 1)])
    power, axes = np.linalg.eigh(kernel[chosen].astype(np.float64))
    strong = power > 1e-6 * power[-1]
    nystroem = axes[:, strong] / np.sqrt(power[strong])
    features = np.hstack([kernel @ nystroem, np.ones((len(label), 1))])
    target = np.where(label[:, None] == np.arange(len(names)), 1.0, -1.0)
    ridge = RIDGE * len(label) * np.eye(features.shape[1])
    solved = np.linalg.solve(features.T @ features + ridge, features.T @ target)
    return LanguageModel(names.tolist(), (landmarks.T @ (nystroem @ solved[:-1])).astype(np.float32), solved[-1])


def predict_languages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` for every document.

    The model learns from documents that are not held out.  ``score`` is the
    best one-versus-rest output moved from [-1, 1] to [0, 1].  A text that is
    null or has no letter is ``und`` with score 0, and so is every text when no
    document has a language to learn from.  Ties go to the first language by name.
    """
    held_out = is_held_out(F.col("doc_id"))
    model = fit_language_model(docs.where(~held_out))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            texts = rows.column("text")
            readable = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            names, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            if model:
                found = model.scores(texts)
                names = np.where(readable, np.array(model.languages, object)[found.argmax(axis=1)], names)
                score = np.where(readable, np.clip((found.max(axis=1) + 1) / 2, 0, 1), 0.0)
            made = [pa.array(names, pa.string()), pa.array(score, pa.float64())]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("held_out"), *made], ["doc_id", "held_out", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return texts.mapInArrow(run, f"doc_id {kind}, held_out boolean, lang_pred string, score double")

"""Training rows and linear models shared by the text classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.text import TextBytes, text_slices, windows
from tessera.session import run_folder

COPY_WORDS = 5


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept back from training: CRC-32 of its id as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``doc_id``, ``text``, ``label`` and ``fold`` (0 to 4) of at most ``max_rows`` labelled documents, picked by a hash of their id.

    The picked labels are a bounded table, so they go to the texts and the
    texts stay where they are.  Rows without an id or a label are left out.
    """
    rows = labels.select("doc_id", F.col(label).cast("double").alias("label")).dropna()
    picked = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    picked = picked.withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(5)).cast("int"))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def without_copies(rows: DataFrame) -> DataFrame:
    """Keep the row with the smallest id of each group of near copies.

    A label given to one text is given to all its copies, so a single wrong
    label would otherwise weigh as much as thousands.  Texts whose least hash
    over all runs of five words is equal count as copies.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = TextBytes.of(batch.column("text")).words()
            least = np.zeros(batch.num_rows, np.uint64)
            for n in (1, COPY_WORDS):  # a text of fewer words goes by its words
                hashes, at = windows(words.hashes, words, n)
                text, start = np.unique(words.text_of[at] if len(at) else at, return_index=True)
                if len(at):
                    least[text] = np.minimum.reduceat(hashes, start)
            yield batch.append_column("sketch", pa.array(least.view(np.int64)))

    sketched = rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("sketch", T.LongType())]))
    return sketched.groupBy("sketch").agg(F.min_by(F.struct(*rows.columns), "doc_id").alias("row")).select("row.*")


def stored_samples(rows: DataFrame) -> DataFrame:
    """Write training rows of ``label``, ``fold`` and a sparse vector's parts, and read them back as ML vectors.

    A vector column is stored as the struct ``type`` (0 for sparse), ``size``,
    ``indices``, ``values``, so Spark reads it without a pass through Python.
    """
    folder = run_folder(rows.sparkSession, "training-rows")
    rows.write.parquet(folder)
    vector = T.StructField("features", VectorUDT())
    return rows.sparkSession.read.schema(T.StructType([rows.schema["label"], rows.schema["fold"], vector])).parquet(folder)


def sample_batch(rows: pa.RecordBatch, at: list[np.ndarray], value: list[np.ndarray], size: int) -> pa.RecordBatch:
    """A batch for :func:`stored_samples`: features ``at[i]`` with ``value[i]`` for row i."""
    parts = [
        pa.array(np.zeros(len(at), np.int8)),
        pa.array(np.full(len(at), size, np.int32)),
        pa.array(at, pa.list_(pa.int32())),
        pa.array(value, pa.list_(pa.float64())),
    ]
    features = pa.StructArray.from_arrays(parts, ["type", "size", "indices", "values"])
    return pa.RecordBatch.from_arrays([rows.column("label"), rows.column("fold"), features], ["label", "fold", "features"])


SAMPLE_SCHEMA = "label double, fold int, features struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))

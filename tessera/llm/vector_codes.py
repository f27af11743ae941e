"""Vector code compression: product quantisation with exact nearest entries from intersected bit masks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.vectors import matrix, store_whole_vectors
from tessera.session import run_folder

PARTS = 16
# Entries of a codebook: one for each bit of a mask, at most 64.
ENTRIES = 64
ROUNDS = 2


def compress_vectors(
    rows: DataFrame, vector: str = "embedding", dimensions: int = 64, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> DataFrame:
    """``vec_id``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` of every usable vector.

    Components are taken as ``floor(256 * x)``.  A vector is cut into ``parts``
    equal parts, and each is replaced by the number of the nearest entry of its
    own codebook, the lower one on ties; ``code`` has two hexadecimal digits for
    each.  ``error`` is the squared distance between the vector and what its code
    stands for, and ``label_error`` the sum of it over the rows with that ``label``.
    Codebooks start as the parts of the vectors with the smallest ids; each round
    moves every entry to the floor of the mean of its parts, unused ones stay.

    Vectors that are null, of another length or with a component that is null
    or not finite get no row.  With fewer vectors than ``entries`` the codebooks
    are shorter; a table without any gives no rows.  Rows without a label count
    as one label.  Repeated rows are encoded alike and count each time; rows
    without an id start no entry while others can.

    The codebooks are all that passes through Spark's driver: ``entries`` x
    ``dimensions`` numbers a round, however many vectors there are.
    """
    if dimensions % parts or not 0 < entries <= 64:
        raise ValueError("parts must divide the dimensions, and a codebook has 1 to 64 entries")
    spark = rows.sparkSession
    vectors = store_whole_vectors(rows, ["vec_id", "label"], vector, dimensions)
    start = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "components").limit(entries).select("components").collect()
    first = np.array([r["components"] for r in start], np.int64).reshape(-1, parts, dimensions // parts)
    codebooks = first.transpose(1, 0, 2)
    for _ in range(rounds if len(start) else 0):
        codebooks = _moved(vectors, codebooks)

    encoder = Encoder(codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = np.array([b"%02x" % i for i in range(64)])
        for batch in batches:
            codes, errors = encoder.encode(matrix(batch.column("components"), dimensions))
            code = np.ascontiguousarray(digits[codes]).view(f"S{2 * parts}").ravel().astype(str)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(code, pa.string()), pa.array(errors.sum(axis=1))], ["vec_id", "label", "code", "error"]
            )

    folder = run_folder(spark, "vector-codes")
    id_type, label_type = (vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label"))
    vectors.mapInArrow(encode, f"vec_id {id_type}, label {label_type}, code string, error bigint").write.parquet(folder)
    coded = spark.read.parquet(folder)
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    name = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(name).alias("codebooks_sha256"))


def _moved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every task sums its own parts by entry, and Spark adds up the sums."""
    encoder = Encoder(codebooks)
    parts, entries, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, used = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            x = matrix(batch.column("components"), parts * width)
            cell = (encoder.encode(x)[0] + np.arange(parts) * entries).ravel()
            used += np.bincount(cell, minlength=len(used))
            for i in range(width):  # sums of a batch are far below 2^53, so they are exact
                total[:, i] += np.bincount(cell, x.reshape(-1, width)[:, i], len(used)).astype(np.int64)
        cell = np.flatnonzero(used)
        columns = [pa.array(c) for c in (cell, used[cell], *total[cell].T)]
        yield pa.RecordBatch.from_arrays(columns, ["cell", "used", *(f"t{i}" for i in range(width))])

    columns = ["used", *(f"t{i}" for i in range(width))]
    partial = vectors.mapInArrow(sums, ", ".join(f"{c} bigint" for c in ["cell", *columns]))
    moved = codebooks.reshape(-1, width).copy()
    for cell, used, *total in partial.groupBy("cell").agg(*(F.sum(c) for c in columns)).collect():
        moved[cell] = np.array(total, np.int64) // used
    return moved.reshape(codebooks.shape)


class Encoder:
    """Finds nearest codebook entries by slicing each dimension and intersecting the slices.

    For every part and dimension the entries' coordinates are sorted, and mask i
    has the bits of the i smallest.  The entries between two coordinates are then
    one mask less another.  The distance to some near entry gives a radius; an
    entry as near as that lies within it in every dimension, so the intersection
    of the slices holds all candidates.
    """

    def __init__(self, codebooks: np.ndarray):
        self.codebooks = codebooks
        self.order = np.argsort(codebooks, axis=1, kind="stable")
        self.sorted = np.take_along_axis(codebooks, self.order, axis=1)
        bits = np.uint64(1) << self.order.astype(np.uint64)
        self.masks = np.zeros((len(bits), bits.shape[1] + 1, bits.shape[2]), np.uint64)
        np.bitwise_or.accumulate(bits, axis=1, out=self.masks[:, 1:])

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry number and squared distance for each row and part."""
        parts, entries, width = self.codebooks.shape
        codes, errors = np.zeros((len(x), parts), np.int64), np.zeros((len(x), parts), np.int64)
        for part in range(parts if entries else 0):
            codes[:, part], errors[:, part] = self._nearest(part, x[:, part * width : (part + 1) * width])
        return codes, errors

    def _nearest(self, part: int, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        book, coordinates, masks = self.codebooks[part], self.sorted[part], self.masks[part]
        entries, width = book.shape
        radius = np.full(len(x), np.iinfo(np.int64).max)
        for i in range(width):  # the entry next to the vector in one dimension, whichever is nearest
            beside = self.order[part, np.minimum(np.searchsorted(coordinates[:, i], x[:, i]), entries - 1), i]
            radius = np.minimum(radius, np.square(x - book[beside]).sum(axis=1))
        radius = np.ceil(np.sqrt(radius.astype(np.float64))).astype(np.int64) + 1
        left = np.full(len(x), np.iinfo(np.uint64).max, np.uint64)
        for i in range(width):
            lo = np.searchsorted(coordinates[:, i], x[:, i] - radius, "left")
            hi = np.searchsorted(coordinates[:, i], x[:, i] + radius, "right")
            left &= masks[hi, i] ^ masks[lo, i]

        code, best = np.zeros(len(x), np.int64), np.full(len(x), np.iinfo(np.int64).max)
        on = np.arange(len(x))
        while on.size:  # candidates in the order of their numbers, so the lower one stays on ties
            lowest = left[on] & (~left[on] + np.uint64(1))
            entry = np.bitwise_count(lowest - np.uint64(1)).astype(np.int64)
            distance = np.square(x[on] - book[entry]).sum(axis=1)
            better = distance < best[on]
            code[on[better]], best[on[better]] = entry[better], distance[better]
            left[on] ^= lowest
            on = on[left[on] != 0]
        return code, best

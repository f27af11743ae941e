"""Vectors as whole numbers, so that distances and means are exact and alike on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import run_folder

# A component x is stored as floor(SCALE * x).
SCALE = 256
# Components beyond this have squared distances that 64 bits may not hold.
MAX_COMPONENT = 1 << 26


def store_whole_vectors(rows: DataFrame, keys: list[str], vector: str, dimensions: int) -> DataFrame:
    """``keys`` and ``components`` of every usable vector, written once below the shared folder and read back.

    Vectors that are null, hold a null, infinite or undefined component, or do
    not have ``dimensions`` components are left out.
    """
    x = F.col(vector)
    usable = (F.size(x) == dimensions) & F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE).cast("long"))
    folder = run_folder(rows.sparkSession, "whole-vectors")
    rows.where(usable).select(*keys, whole.alias("components")).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """The vectors of a batch as rows of one array."""
    x = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    if x.size and max(-int(x.min()), int(x.max())) > MAX_COMPONENT:
        raise ValueError(f"a vector has a component beyond {MAX_COMPONENT / SCALE:.0f}")
    return x

"""Deterministic, partitioning-independent hashing for splits and sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(seed: int, parts: list[Column], buckets: int = 100) -> Column:
    """Bucket of a row identity, stable across runs, engines and partitionings.

    The text ``'<seed>:' + part_1 + ':' + part_2 ...`` is hashed with MD5; its
    first 8 hex digits are read as an unsigned 32-bit integer, modulo ``buckets``.
    """
    pieces: list[Column] = [F.lit(f"{seed}")]
    for p in parts:
        pieces += [F.lit(":"), p.cast("string")]
    head = F.substring(F.md5(F.concat(*pieces)), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def uniform_index(n: Column, *parts: Column) -> Column:
    """A value in ``[0, n)`` from a 64-bit hash of ``parts``; uniform up to n / 2^63."""
    return F.pmod(F.xxhash64(*parts), n.cast("bigint"))

"""Contiguous shards of nearly equal size, cut by a global running sum of bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def balanced_shards(rows: DataFrame, size: str, order: list[str], shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard) to ``rows``.

    Rows are taken in the order of the columns ``order``, nulls first; those must
    tell rows apart, or equal ones fall in any order.  The running sum of
    ``size`` is cut at equal targets, so shards are contiguous and a shard misses
    its target by less than one row.  A shard is empty only if a single row
    spans it or there are too few rows.  A null or negative size counts as 0, and
    rows without any bytes between them all go to shard 0.  Columns that are
    already named ``shard`` or ``slot`` are replaced.

    The order is dealt over range partitions.  Each task sums its own part, and
    one total per partition, however many rows there are, gives the offsets.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = n = 0
        for batch in batches:
            total = np.cumsum(batch.column("bytes").to_numpy(), dtype=np.int64) + done
            before = total - batch.column("bytes").to_numpy()
            index = np.arange(n, n + batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(before), pa.array(index)], [*batch.schema.names, "before", "index"])
            if batch.num_rows:
                done, n = total[-1], n + batch.num_rows

    # The caller's columns travel in a struct, where their names meet no others.
    keys = [f"key{i}" for i in range(len(order))]
    packed = rows.select(
        F.struct(*(c for c in rows.columns if c not in ("shard", "slot"))).alias("row"),
        F.greatest(F.coalesce(F.col(size), F.lit(0)), F.lit(0)).cast("long").alias("bytes"),
        *(F.col(c).alias(k) for c, k in zip(order, keys)),
    )
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = packed.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).select("row", "bytes", F.spark_partition_id().alias("part"))
    sums = T.StructType([*ranged.schema.fields, T.StructField("before", T.LongType()), T.StructField("index", T.LongType())])
    # Stored once: a second run could draw other range bounds.
    summed = ranged.mapInArrow(run, sums).checkpoint()

    totals = summed.groupBy("part").agg(F.sum("bytes").alias("part_bytes"), F.count("*").alias("part_rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("part_bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("part_bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    middle = f"coalesce((before + bytes_before + bytes div 2) * decimal({shards}) div nullif(all_bytes, 0), 0)"
    placed = summed.join(F.broadcast(offsets), "part").select(
        "row", F.expr(f"int(least({middle}, {shards - 1}))").alias("shard"), (F.col("index") + F.col("rows_before")).alias("index")
    )
    starts = placed.groupBy("shard").agg(F.min("index").alias("start"))
    return placed.join(F.broadcast(starts), "shard").select("row.*", "shard", (F.col("index") - F.col("start")).alias("slot"))

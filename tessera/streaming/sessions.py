"""Sessions of each user's events, kept current while events arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

EVENT_KEY = ["event_id", "user_id", "ts"]
GAP_MINUTES = 30


def start_event_sessions(
    events: DataFrame, out: str, checkpoint: str, gap_minutes: int = GAP_MINUTES, available_now: bool = True, merge_every: int = 20
) -> StreamingQuery:
    """Add every arriving event once to the sessions below ``out``, which :func:`event_sessions` reads.

    A batch writes the sessions of its own events to a folder of its own
    number, and one that is run again after a stop overwrites it.  A late event
    needs no special care, as reading merges the sessions of all batches.  Every
    ``merge_every``-th batch writes the merged sessions so far, so that a read
    never merges more batches than that.

    Events without a user or time are left out.  However late an event is sent
    again, it adds nothing, so the stream's state holds the key of every event
    seen; long streams should keep that state in RocksDB.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        found = merged_sessions(batch.select("user_id", F.col("ts").alias("session_start"), F.col("ts").alias("session_end"), F.lit(1).alias("events")), gap_minutes)
        merges = batch_id % merge_every == merge_every - 1
        if merges:
            found = merged_sessions(_since_merge(batch.sparkSession, out, found.schema, batch_id).unionByName(found), gap_minutes)
        found.withColumn("merged", F.lit(merges)).write.mode("overwrite").parquet(f"{out}/sessions/batch={batch_id}")

    writer = events.dropna(subset=["user_id", "ts"]).dropDuplicates(EVENT_KEY).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def event_sessions(spark: SparkSession, out: str, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """``user_id``, ``session_start``, ``session_end`` and the number of ``events``, as of the last finished batch."""
    schema = spark.read.parquet(f"{out}/sessions").drop("merged", "batch").schema
    return merged_sessions(_since_merge(spark, out, schema), gap_minutes)


def merged_sessions(parts: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Join sessions, or single events given as such, of one user that lie less than ``gap_minutes`` apart."""
    # Windows that touch are merged, so they reach up to the last microsecond before the gap is full.
    length = F.expr(f"concat(timestampdiff(MICROSECOND, session_start, session_end) + {gap_minutes * 60_000_000 - 1}L, ' microseconds')")
    joined = parts.groupBy("user_id", F.session_window("session_start", length)).agg(
        F.min("session_start").alias("start"), F.max("session_end").alias("end"), F.sum("events").alias("events")
    )
    return joined.select("user_id", F.col("start").alias("session_start"), F.col("end").alias("session_end"), "events")


def _since_merge(spark: SparkSession, out: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The last merged sessions and those of later batches, up to the batch ``before``."""
    more = [T.StructField("merged", T.BooleanType()), T.StructField("batch", T.LongType())]
    batches = spark.read.schema(T.StructType([*schema.fields, *more])).parquet(f"{out}/sessions")
    if before is not None:
        batches = batches.where(F.col("batch") < before)
    last = batches.where("merged").agg(F.max("batch")).first()[0]
    return batches.where(F.col("batch") >= (last or 0)).drop("merged", "batch")

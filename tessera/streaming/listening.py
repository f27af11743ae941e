"""Plays per user and artist, kept current while listening-log lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.listening import LINE_KEY, canonicalize_plays, typed_play_lines


def start_listening_totals(
    lines: DataFrame, aliases: DataFrame, out: str, checkpoint: str, available_now: bool = True, merge_every: int = 20
) -> StreamingQuery:
    """Add every arriving line once to the totals below ``out``, which :func:`listening_totals` reads.

    A line is known by its file name and number.  However late it is sent
    again, it adds nothing, so the stream's state holds the key of every line
    seen; sessions with long logs should keep that state in RocksDB.  Each batch
    writes what it adds, and the lines that it rejects with their text, to
    folders of its own number.  A batch that is run again after a stop
    overwrites them.  Every ``merge_every``-th batch writes the totals so far
    instead of what it adds, so a read never sums up more batches than that.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        typed = typed_play_lines(batch).persist()
        try:
            plays = canonicalize_plays(typed.where("status = 'accepted'"), aliases)
            added = _sums(plays, F.col("play_count").cast("long"), F.lit(1))
            merges = batch_id % merge_every == merge_every - 1
            if merges:
                added = _sums(_since_merge(batch.sparkSession, out, batch_id).unionByName(added), F.col("plays"), F.col("lines"))
            added.withColumn("merged", F.lit(merges)).write.mode("overwrite").parquet(f"{out}/added/batch={batch_id}")
            typed.where("status = 'rejected'").select(*LINE_KEY, "line").write.mode("overwrite").parquet(f"{out}/rejected/batch={batch_id}")
        finally:
            typed.unpersist()

    writer = lines.dropDuplicates(LINE_KEY).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def listening_totals(spark: SparkSession, out: str) -> DataFrame:
    """``user_id``, ``artist_id``, ``plays`` and ``lines`` as of the last finished batch."""
    return _sums(_since_merge(spark, out), F.col("plays"), F.col("lines"))


def _since_merge(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The last merged totals and what later batches add, up to the batch ``before``."""
    schema = "user_id int, artist_id int, plays bigint, lines bigint, merged boolean, batch bigint"
    batches = spark.read.schema(schema).parquet(f"{out}/added")
    if before is not None:
        batches = batches.where(F.col("batch") < before)
    last = batches.where("merged").agg(F.max("batch")).first()[0]
    return batches.where(F.col("batch") >= (last or 0)).select("user_id", "artist_id", "plays", "lines")


def _sums(rows: DataFrame, plays, lines) -> DataFrame:
    return rows.groupBy("user_id", "artist_id").agg(F.sum(plays).alias("plays"), F.sum(lines).alias("lines"))

"""Text-stream jobs that also run on a table of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.listening import parse_alias_lines
from tessera.session import run_folder
from tessera.sources.tables import read_table
from tessera.streaming.listening import listening_totals, start_listening_totals
from tessera.streaming import sessions
from tessera.streaming.wordcount import batch_word_counts, tokens


def stream_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every line of ``stream_lines`` split into positioned tokens at single spaces."""
    lines = read_table(spark, sf_dir, "stream_lines")
    return tokens(lines, "line", ["drop_file", "line_no"])


def word_counts_by_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The per-file word counts of the whole table, which the per-batch stream counts must equal."""
    return batch_word_counts(read_table(spark, sf_dir, "stream_lines"), "line", "drop_file")


def _arriving(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """A table as a stream of its files, in a session whose state may hold a key for every row."""
    session = spark.newSession()
    # State of that size belongs on the executors' disks rather than in their memory.
    session.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    schema = read_table(spark, sf_dir, table).schema
    # A pattern, so that the table may be a single file as well as a folder of them.
    return session.readStream.schema(schema).option("maxFilesPerTrigger", 64).parquet(f"{sf_dir.rstrip('/')}/{table}.parque[t]")


def event_sessions(spark: SparkSession, sf_dir: str, gap_minutes: int = sessions.GAP_MINUTES) -> DataFrame:
    """Each user's sessions after ``events`` has arrived as a stream of its files."""
    out = run_folder(spark, "event-sessions")
    sessions.start_event_sessions(_arriving(spark, sf_dir, "events"), out, f"{out}/progress", gap_minutes).awaitTermination()
    found = sessions.event_sessions(spark, out, gap_minutes)
    return found.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("session_start", "session_end")})


def stream_listening_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Total plays per user and artist after ``play_lines`` has arrived as a stream of its files."""
    lines = _arriving(spark, sf_dir, "play_lines")
    out = run_folder(spark, "listening-totals")
    parse_alias_lines(read_table(spark, sf_dir, "alias_lines")).write.parquet(f"{out}/aliases")
    aliases = lines.sparkSession.read.parquet(f"{out}/aliases")
    start_listening_totals(lines, aliases, out, f"{out}/progress").awaitTermination()
    return listening_totals(spark, out)

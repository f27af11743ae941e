"""Listening-log jobs: ingestion, catalogue lookups, splits and the popularity baseline.

Each function reads the raw line tables from ``sf_dir`` and composes the
operators; none of them collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import evaluation as EV
from tessera.operators import listening as LS
from tessera.operators import sampling as SP
from tessera.session import keyed_folder, run_folder, store_tables
from tessera.sources.tables import read_table

SPLIT_SEED = 42
SPLIT_CUT = 90


def _lines(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return read_table(spark, sf_dir, name)


def _aliases(spark: SparkSession, sf_dir: str) -> DataFrame:
    return LS.parse_alias_lines(_lines(spark, sf_dir, "alias_lines"))


def _canonical(spark: SparkSession, sf_dir: str) -> DataFrame:
    plays = LS.parse_play_lines(_lines(spark, sf_dir, "play_lines"))
    return LS.canonicalize_plays(plays, _aliases(spark, sf_dir))


def _store_by_status(typed: DataFrame, folder: str) -> DataFrame:
    """Write parsed lines once, a sub-folder for each status, and read them back; only lines not accepted keep their text."""
    kept = typed.withColumn("line", F.when(F.col("status") != "accepted", F.col("line")))
    kept.write.mode("overwrite").partitionBy("status").parquet(folder)
    return typed.sparkSession.read.schema(kept.schema).parquet(folder)


def parse_play_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid listening lines as (file_name, line_no, user_id, artist_id, play_count); the others are set aside with their text."""
    typed = LS.typed_play_lines(LS.distinct_lines(_lines(spark, sf_dir, "play_lines")))
    stored = _store_by_status(typed, run_folder(spark, "parsed-play-lines"))
    return stored.where("status = 'accepted'").select(*LS.LINE_KEY, "user_id", "artist_id", "play_count")


def parse_artist_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catalogue lines with a tab and a valid id, as (file_name, line_no, artist_id, name); the others are set aside with their text."""
    stored = _store_by_status(LS.typed_artist_lines(_lines(spark, sf_dir, "artist_lines")), run_folder(spark, "parsed-artist-lines"))
    return stored.where("status = 'accepted'").select(*LS.LINE_KEY, "artist_id", "name")


def parse_alias_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One canonical id per alias, the last listed mapping winning; lines that are no mapping are set aside with their text."""
    stored = _store_by_status(LS.typed_alias_lines(_lines(spark, sf_dir, "alias_lines")), run_folder(spark, "parsed-alias-lines"))
    return LS.last_mappings(stored.where("status = 'accepted'"))


def artists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The valid catalogue lines."""
    return LS.parse_artist_lines(_lines(spark, sf_dir, "artist_lines"))


def canonicalize_plays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid plays with alias artist ids replaced by their canonical id (one hop)."""
    return _canonical(spark, sf_dir)


def id_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Id extremes of well-formed 64-bit listening lines and whether they fit 32 bits."""
    return LS.id_ranges(_lines(spark, sf_dir, "play_lines"))


def inspect_listening(play_lines: DataFrame, artist_lines: DataFrame, alias_lines: DataFrame) -> dict[str, DataFrame]:
    """Pre-model inspection: numeric profile of the parsed plays and the alias name audit."""
    plays = LS.parse_play_lines(play_lines)
    profile = LS.numeric_profile(plays, ["user_id", "artist_id", "play_count"])
    audit = LS.alias_audit(LS.parse_alias_lines(alias_lines), LS.parse_artist_lines(artist_lines))
    return {"profile": profile, "alias_names": audit}


def listening_data_inspection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile of users, artists and counts in the parsed listening log (before alias resolution)."""
    job = inspect_listening(
        _lines(spark, sf_dir, "play_lines"), _lines(spark, sf_dir, "artist_lines"), _lines(spark, sf_dir, "alias_lines")
    )
    store_tables(spark, "listening-inspection", alias_names=job["alias_names"])
    return job["profile"]


def alias_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every alias with its own and its canonical artist's catalogue names."""
    return LS.alias_audit(_aliases(spark, sf_dir), artists(spark, sf_dir))


def unresolved_alias_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aliases pointing at another alias, and the play rows they leave unresolved."""
    return LS.unresolved_alias_chains(_aliases(spark, sf_dir), LS.parse_play_lines(_lines(spark, sf_dir, "play_lines")))


def user_history(spark: SparkSession, sf_dir: str, user: DataFrame | None = None) -> DataFrame:
    """Distinct canonical artists of one user with names; defaults to the user with most rows."""
    plays = _canonical(spark, sf_dir)
    who = user if user is not None else LS.busiest_user(plays)
    return LS.user_history(plays, artists(spark, sf_dir), who)


def artist_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Total plays and distinct listeners per canonical artist."""
    return LS.artist_popularity(_canonical(spark, sf_dir))


def top_artists(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The k canonical artists with most plays, ranked."""
    return LS.top_artists(LS.artist_popularity(_canonical(spark, sf_dir)), k)


def user_artist_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each user's ascending set of distinct canonical artists and its size."""
    return LS.user_artist_sets(_canonical(spark, sf_dir))


def split_plays_frame(plays: DataFrame, seed: int = SPLIT_SEED, cut: int = SPLIT_CUT) -> DataFrame:
    """Label canonical plays 'train' or 'test' from the MD5 bucket of (file_name, line_no)."""
    return SP.hash_split(plays, ["file_name", "line_no"], [(cut, "train"), (100, "test")], seed=seed)


def split_plays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Canonical plays split 90/10 reproducibly by line identity."""
    return split_plays_frame(_canonical(spark, sf_dir))


def stored_plays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The canonical plays written once, for jobs that read them several times."""
    stored = run_folder(spark, "canonical-plays")
    _canonical(spark, sf_dir).write.parquet(stored)
    return spark.read.parquet(stored)


def _split(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    # Stored once: training, scoring and sampling all read it, and none parses the log again.
    stored = run_folder(spark, "split-plays")
    split_plays_frame(_canonical(spark, sf_dir)).write.parquet(stored)
    split = spark.read.parquet(stored)
    return split.drop("split"), split.where(F.col("split") == "train"), split.where(F.col("split") == "test")


def popularity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Held-out plays scored by their artist's total training plays."""
    _, train, test = _split(spark, sf_dir)
    scored = EV.popularity_scores(test, train)
    return scored.select("file_name", "line_no", "user_id", "artist_id", "score")


def sample_negatives(spark: SparkSession, sf_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Per evaluated user, as many random catalogue artists outside their held-out artists as they hold out."""
    plays, _, test = _split(spark, sf_dir)
    return SP.sample_negatives(test, plays.select("artist_id"), seed=seed)


def popularity_user_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-user AUC of the popularity baseline against every other catalogue artist."""
    plays, train, test = _split(spark, sf_dir)
    positives = EV.popularity_scores(test, train).select("user_id", "artist_id", "score")
    catalogue = EV.popularity_scores(plays.select("artist_id").distinct(), train)
    return EV.catalogue_user_auc(positives, catalogue)


def skewed_user_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-user AUC of stored recommender scores; rows without a score are left out."""
    scored = read_table(spark, sf_dir, "scored_plays").where("score IS NOT NULL AND NOT isnan(score)")
    scored = scored.select("user_id", (F.col("score") + 0.0).alias("score"), "held_out")
    return EV.user_auc(scored.where("held_out"), scored.where("NOT held_out"))


def auc_confidence(spark: SparkSession, sf_dir: str, draws: int = 2000, seed: int = 42) -> DataFrame:
    """The mean AUC of stored recommender scores over all users, with its 95% interval."""
    per_user = run_folder(spark, "user-auc")
    skewed_user_auc(spark, sf_dir).write.parquet(per_user)
    return EV.mean_auc_interval(spark.read.parquet(per_user), draws, seed)


def artist_alias_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catalogue artists that no alias line names and whose name is one character off that of a more played artist."""
    aliases = _aliases(spark, sf_dir)
    names = artists(spark, sf_dir).join(aliases.select(F.col("alias_id").alias("artist_id")), "artist_id", "left_anti")
    return LS.alias_candidates(names, LS.artist_popularity(_canonical(spark, sf_dir)))


def alias_chain_resolution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where the chain of mappings of every alias ends, and its length."""
    return LS.resolve_alias_chains(LS.parse_alias_lines(_lines(spark, sf_dir, "alias_lines")))


def popularity_mean_auc(spark: SparkSession, sf_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Mean per-user AUC of the popularity baseline with sampled negatives."""
    plays, train, test = _split(spark, sf_dir)
    negatives = SP.sample_negatives(test, plays.select("artist_id"), seed=seed)
    pos = EV.popularity_scores(test.select("user_id", "artist_id"), train)
    neg = EV.popularity_scores(negatives.select("user_id", "artist_id"), train)
    return EV.mean_auc(EV.user_auc(pos, neg))


def ingest_listening(
    play_lines: DataFrame, artist_lines: DataFrame, alias_lines: DataFrame, out: str
) -> DataFrame:
    """Write typed, alias-resolved lines below ``out``; return acceptance counts.

    ``play_lines`` (with canonical artist ids), ``artist_lines`` and
    ``alias_lines`` are Parquet tables with a sub-folder for each ``status``:
    accepted, rejected or skipped.  Lines not accepted keep their text.
    ``aliases`` has the one mapping of each alias that holds.  Every source is
    parsed once, and every table is overwritten as a whole, so a re-run or a
    restart after a failure leaves exactly one copy.
    """
    spark = play_lines.sparkSession
    stored = {
        "alias_lines": _store_by_status(LS.typed_alias_lines(LS.distinct_lines(alias_lines)), f"{out}/alias_lines"),
        "artist_lines": _store_by_status(LS.typed_artist_lines(LS.distinct_lines(artist_lines)), f"{out}/artist_lines"),
    }
    LS.last_mappings(stored["alias_lines"].where("status = 'accepted'")).write.mode("overwrite").parquet(f"{out}/aliases")
    plays = LS.canonicalize_plays(LS.typed_play_lines(LS.distinct_lines(play_lines)), spark.read.parquet(f"{out}/aliases"))
    stored["play_lines"] = _store_by_status(plays, f"{out}/play_lines")

    def tally(source: str) -> DataFrame:
        n = {s: F.count_if(F.col("status") == s).alias(s) for s in ("accepted", "skipped", "rejected")}
        return stored[source].agg(F.count("*").alias("lines"), *n.values()).select(F.lit(source).alias("source"), "lines", *n)

    return tally("play_lines").unionByName(tally("artist_lines")).unionByName(tally("alias_lines"))


def ingest_listening_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the three raw line tables and report what was accepted.

    The output folder is fixed by the input folder, so a re-run or a restart
    after a failure overwrites the same tables instead of adding a copy.
    """
    out = keyed_folder(spark, "listening-ingest", sf_dir)
    return ingest_listening(
        _lines(spark, sf_dir, "play_lines"), _lines(spark, sf_dir, "artist_lines"), _lines(spark, sf_dir, "alias_lines"), out
    )


def artist_catalogue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct canonical artists of the plays numbered 0..N-1 in id order (the sampling catalogue)."""
    return SP.index_catalogue(_canonical(spark, sf_dir).select("artist_id"))

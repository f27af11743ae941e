"""Recommender jobs: fitting factor models on alias-resolved plays, scoring, recommending and evaluating.

Evaluation follows the held-out protocol: a 90/10 split of the plays by line
identity, sampled negatives shared by every scorer, and the mean of per-user
AUC.  Both the popularity baseline and the factor model plug into the same
evaluator.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import md5_bucket
from tessera.operators import evaluation as EV
from tessera.operators import listening as LS
from tessera.operators import recommend as RC
from tessera.operators import sampling as SP
from tessera.plans import listening as PL
from tessera.session import run_folder, store_tables
from tessera.sources.tables import read_table

SEED = 42
# (rank, iterations, regularisation, alpha) settings.
BUILD_SETTINGS = (10, 5, 0.01, 1.0)
EVAL_SETTINGS = (10, 10, 1.0, 40.0)
BATCH_SETTINGS = (50, 10, 1.0, 40.0)


def _estimator(settings, seed: int = SEED):
    rank, iters, reg, alpha = settings
    return RC.als(rank=rank, max_iter=iters, reg=reg, alpha=alpha, seed=seed)


def check_id_ranges(wide: DataFrame) -> DataFrame:
    """Report id extremes before fitting; warn when well-formed lines carry ids beyond 32 bits.

    Such lines never reach the model: only rows that fit 32 bits are plays,
    so the fitted ids always fit.
    """
    ranges = LS.wide_id_ranges(wide)
    row = ranges.first()
    if row is not None and not row["fits_int32"]:
        warnings.warn(f"listening lines with ids beyond 32 bits are excluded from the model: {row.asDict()}")
    return ranges


def model_build_job(
    play_lines: DataFrame, alias_lines: DataFrame, artist_lines: DataFrame, user: DataFrame | None = None, n: int = 5
) -> dict:
    """Fit on all canonical plays (rank 10, 5 iterations, reg 0.01, alpha 1) and inspect one user.

    Returns the model, the user's factor vector, their played artists with
    names and their top ``n`` artists with names.  The log is parsed once: the
    id report, the fit and the lookups all read what that stored.
    """
    spark, folder = play_lines.sparkSession, run_folder(play_lines.sparkSession, "recommender-plays")
    LS.wide_play_lines(play_lines).write.parquet(f"{folder}/parsed")
    wide = spark.read.parquet(f"{folder}/parsed")
    ranges = check_id_ranges(wide)
    LS.canonicalize_plays(LS.narrow_plays(wide), LS.parse_alias_lines(alias_lines)).write.parquet(f"{folder}/canonical")
    plays = spark.read.parquet(f"{folder}/canonical")
    artists = LS.parse_artist_lines(artist_lines)
    who = user if user is not None else LS.busiest_user(plays).checkpoint()
    model = RC.fit(plays, _estimator(BUILD_SETTINGS))
    factors = model.userFactors.join(who.select(F.col("user_id").alias("id")), "id", "left_semi")
    history = LS.user_history(plays, artists, who)
    top = RC.top_items(model, who, n).join(artists.select("artist_id", "name"), "artist_id", "left")
    top = top.select("rank", "artist_id", "score", "name")
    return {"id_ranges": ranges, "model": model, "user_factors": factors, "history": history, "top": top}


def recommender_model_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Top five artists, with names, of the busiest user from a model fitted on all plays."""
    job = model_build_job(
        read_table(spark, sf_dir, "play_lines"), read_table(spark, sf_dir, "alias_lines"), read_table(spark, sf_dir, "artist_lines")
    )
    store_tables(spark, "recommender-build", id_ranges=job["id_ranges"], user_factors=job["user_factors"], history=job["history"])
    return job["top"]


def batch_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every user's top five artists from the larger model (rank 50) fitted on all plays.

    The named list of the user with most plays is stored beside the run.
    """
    plays = PL.stored_plays(spark, sf_dir)
    model = RC.fit(plays, _estimator(BATCH_SETTINGS))
    store_tables(spark, "batch-recommendations", named_top=recommendations_for_users(PL.artists(spark, sf_dir), LS.busiest_user(plays), model))
    return RC.top_item_lists(model, 5)


def related_artists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five artists most like each artist, by the cosine of their factors in the larger model."""
    model = RC.fit(PL._canonical(spark, sf_dir), _estimator(BATCH_SETTINGS))
    return RC.related_items(model, 5)


def fold_in_users(spark: SparkSession, sf_dir: str, n: int = 5) -> DataFrame:
    """Top artists of users who joined after the model was fitted, from the saved model as it is.

    One user in ten, by a hash of the id, counts as new: the fit sees none of
    their plays, and their training plays give their factors.
    """
    new = md5_bucket(SEED, [F.col("user_id")]) >= 90
    plays, train, _ = PL._split(spark, sf_dir)
    _, _, reg, alpha = BUILD_SETTINGS
    folder = run_folder(spark, "fold-in-model")
    RC.save(RC.fit(plays.where(~new), _estimator(BUILD_SETTINGS)), folder)
    artists = RC.load(spark, folder).itemFactors
    RC.fold_in_users(artists, train.where(new), reg, alpha).write.parquet(f"{folder}-new-users")
    top = RC.top_products(spark.read.parquet(f"{folder}-new-users"), artists, n)
    return top.select(F.col("id").alias("user_id"), "rank", F.col("other_id").alias("artist_id"), F.col("product").cast("float").alias("score"))


def als_model_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the fitted model, load it in a new session and compare the busiest user's top five."""
    plays = PL.stored_plays(spark, sf_dir)
    who = LS.busiest_user(plays).checkpoint()
    model = RC.fit(plays, _estimator(BUILD_SETTINGS))
    folder = run_folder(spark, "als-model")
    RC.save(model, folder)
    loaded = RC.load(spark.newSession(), folder)
    before = RC.top_items(model, who, 5).select("rank", "artist_id", F.col("score").alias("score_before"))
    after = RC.top_items(loaded, who, 5).select("rank", "artist_id", F.col("score").alias("score_after"))
    # A list that changed on the way shows as a missing score.
    return before.join(after, ["rank", "artist_id"], "left").select("rank", "artist_id", "score_before", "score_after")


def _evaluation_inputs(spark: SparkSession, sf_dir: str, seed: int = SEED):
    plays, train, test = PL._split(spark, sf_dir)
    negatives = SP.sample_negatives(test, plays.select("artist_id"), seed=seed)
    return plays, train, test, negatives


def als_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    """User and artist factor tables of the evaluation model fitted on the training plays."""
    _, train, _ = PL._split(spark, sf_dir)
    return RC.factor_table(RC.fit(train, _estimator(EVAL_SETTINGS)))


def als_score_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Held-out plays scored by the evaluation model; pairs it cannot score are dropped."""
    _, train, test = PL._split(spark, sf_dir)
    model = RC.fit(train, _estimator(EVAL_SETTINGS))
    return RC.score_pairs(model, test.select("file_name", "line_no", "user_id", "artist_id"))


def model_auc(model, test: DataFrame, negatives: DataFrame) -> DataFrame:
    """Mean per-user AUC of a factor model on held-out positives against the given negatives."""
    pos = RC.score_pairs(model, test.select("user_id", "artist_id"))
    neg = RC.score_pairs(model, negatives.select("user_id", "artist_id"))
    return EV.mean_auc(EV.user_auc(pos, neg))


def popularity_auc(train: DataFrame, test: DataFrame, negatives: DataFrame) -> DataFrame:
    pos = EV.popularity_scores(test.select("user_id", "artist_id"), train)
    neg = EV.popularity_scores(negatives.select("user_id", "artist_id"), train)
    return EV.mean_auc(EV.user_auc(pos, neg))


def als_mean_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean per-user AUC of the evaluation model with sampled negatives."""
    _, train, test, negatives = _evaluation_inputs(spark, sf_dir)
    return model_auc(RC.fit(train, _estimator(EVAL_SETTINGS)), test, negatives)


def recommender_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Factor model against the popularity baseline on one split and one set of negatives."""
    _, train, test, negatives = _evaluation_inputs(spark, sf_dir)
    train, negatives = train.persist(), negatives.persist()
    try:
        model = RC.fit(train, _estimator(EVAL_SETTINGS))
        rows = [
            ("popularity", popularity_auc(train, test, negatives).first()),
            ("als", model_auc(model, test, negatives).first()),
        ]
    finally:
        train.unpersist()
        negatives.unpersist()
    return spark.createDataFrame(
        [(name, r["mean_auc"], r["users"]) for name, r in rows], "scorer string, mean_auc double, users bigint"
    )


# The evaluation setting as a one-point grid: (rank, regularisation, alpha).
DEFAULT_GRID = [(10, 1.0, 40.0)]


def als_grid_search(spark: SparkSession, sf_dir: str, grid: list[tuple[int, float, float]] = DEFAULT_GRID, iterations: int = 10) -> DataFrame:
    """Fit each (rank, reg, alpha) point on the training plays and rank the points by mean held-out AUC."""
    _, train, test, negatives = _evaluation_inputs(spark, sf_dir)
    train, negatives = train.persist(), negatives.persist()
    try:
        rows = []
        for rank, reg, alpha in grid:
            model = RC.fit(train, _estimator((rank, iterations, reg, alpha)))
            r = model_auc(model, test, negatives).first()
            rows.append((rank, float(reg), float(alpha), r["mean_auc"], r["users"]))
    finally:
        train.unpersist()
        negatives.unpersist()
    frame = spark.createDataFrame(rows, "rank int, reg double, alpha double, mean_auc double, users bigint")
    return frame.orderBy(F.desc_nulls_last("mean_auc"), "rank", "reg", "alpha")


def recommendations_for_users(artists: DataFrame, users: DataFrame, model, n: int = 5) -> DataFrame:
    """Top ``n`` artists for each listed user as ordered id and name lists.

    An artist with several catalogue names shows the smallest; one without
    a name shows NULL.
    """
    names = artists.groupBy("artist_id").agg(F.min("name").alias("name"))
    top = RC.top_items(model, users, n).join(names, "artist_id", "left")
    lists = top.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("rank", "artist_id", "name"))).alias("_r"))
    return lists.select(
        "user_id",
        F.transform("_r", lambda r: r["artist_id"]).alias("artists"),
        F.transform("_r", lambda r: r["name"]).alias("names"),
    )


def busiest_users_recommendations(spark: SparkSession, sf_dir: str, users: int = 100) -> DataFrame:
    """Named top-five lists for the ``users`` users with most rows, from the model fitted on all plays."""
    plays = PL.stored_plays(spark, sf_dir)
    who = (
        plays.groupBy("user_id").agg(F.count("*").alias("_rows"))
        .orderBy(F.desc("_rows"), "user_id").limit(users).select("user_id")
    )
    model = RC.fit(plays, _estimator(BUILD_SETTINGS))
    return recommendations_for_users(PL.artists(spark, sf_dir), who, model)

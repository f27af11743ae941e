"""Whole jobs on the smallest tables: what they return and what they store beside it."""

import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import cover as CV
from tessera.operators import listening as LS
from tessera.plans import cover, listening, recommend
from tessera.session import keyed_folder, shared_root


def stored(spark, job, table):
    """The newest table of that name that a run of the job left."""
    found = glob.glob(f"{shared_root(spark).removeprefix('file:')}/tessera/{job}-*/{table}")
    return spark.read.parquet(max(found, key=os.path.getmtime))


def test_ingest_stores_every_line_once_however_often_it_runs(spark, tiny):
    counts = [{r.source: r for r in listening.ingest_listening_files(spark, tiny).collect()} for _ in range(2)]
    assert counts[0] == counts[1]
    out = keyed_folder(spark, "listening-ingest", tiny)
    for source, n in counts[0].items():
        table = spark.read.parquet(f"{out}/{source}")
        assert table.count() == n.lines == n.accepted + n.skipped + n.rejected
        assert table.where("status = 'rejected' AND line IS NOT NULL").count() == n.rejected > 0
    plays = spark.read.parquet(f"{out}/play_lines").where("status = 'accepted'").select("file_name", "line_no", "artist_id")
    assert plays.exceptAll(listening.canonicalize_plays(spark, tiny).select(*plays.columns)).isEmpty()


def test_rejected_play_lines_are_set_aside(spark, tiny):
    accepted = listening.parse_play_lines(spark, tiny).count()
    lines = stored(spark, "parsed-play-lines", "status=rejected")
    assert lines.where("line IS NULL").isEmpty()
    assert accepted + lines.count() == spark.read.parquet(f"{tiny}/play_lines.parquet").distinct().count()


def test_inspection_stores_alias_names(spark, tiny):
    assert listening.listening_data_inspection(spark, tiny).count() == 3
    assert stored(spark, "listening-inspection", "alias_names").count() >= listening.parse_alias_lines(spark, tiny).count()


def test_model_build_stores_the_users_factors_and_history(spark, tiny):
    top = recommend.recommender_model_build(spark, tiny).collect()
    assert {r["rank"] for r in top} == {1, 2, 3, 4, 5}
    assert len(stored(spark, "recommender-build", "user_factors").first().features) == 10
    assert stored(spark, "recommender-build", "history").count() > 0


def test_plays_taken_from_the_wide_log_are_those_of_the_parser(spark, tiny):
    lines = spark.read.parquet(f"{tiny}/play_lines.parquet")
    plays, parsed = LS.narrow_plays(LS.wide_play_lines(lines)), LS.parse_play_lines(lines)
    assert plays.schema == parsed.schema and plays.exceptAll(parsed).isEmpty() and parsed.exceptAll(plays).isEmpty()


def test_batch_lists_and_the_named_one(spark, tiny):
    lists = {r.user_id: r.artists for r in recommend.batch_recommendations(spark, tiny).collect()}
    plays = listening.canonicalize_plays(spark, tiny)
    assert set(lists) == {r.user_id for r in plays.select("user_id").distinct().collect()}
    assert all(len(a) == len(set(a)) == 5 for a in lists.values())
    named = stored(spark, "batch-recommendations", "named_top").first()
    assert len(named.names) == 5 and named.artists == lists[named.user_id]


def test_factors_and_scores_of_the_evaluation_model(spark, tiny):
    factors = {(r.side, r.id): np.array(r.features) for r in recommend.als_train(spark, tiny).collect()}
    train = listening.split_plays(spark, tiny).where("split = 'train'")
    for side, column in (("user", "user_id"), ("artist", "artist_id")):
        assert {i for s, i in factors if s == side} == {r[0] for r in train.select(column).distinct().collect()}
    scored = recommend.als_score_pairs(spark, tiny).collect()
    assert scored and all(abs(r.score - factors["user", r.user_id] @ factors["artist", r.artist_id]) < 1e-3 for r in scored)


def test_grid_points_are_ranked_by_auc(spark, tiny):
    rows = recommend.als_grid_search(spark, tiny, grid=[(5, 1.0, 40.0), (10, 1.0, 1.0)], iterations=3).collect()
    assert len(rows) == 2 and 1 >= rows[0].mean_auc >= rows[1].mean_auc >= 0.5


def test_default_tree_reports_its_own_rows(spark, tiny):
    row = cover.cover_default_tree(spark, tiny).first()
    assert row.accuracy > 0.5 and row.top_feature == "elevation"


@pytest.mark.parametrize("job, points", [(cover.cover_tree_tuning, 16), (cover.cover_categorical_tree_tuning, 16), (cover.cover_forest_tuning, 4)])
def test_tuning_marks_one_best_point(spark, tiny, job, points):
    rows = job(spark, tiny).collect()
    best = [r for r in rows if r.best]
    assert len(rows) == points and len(best) == 1
    assert best[0].validation_accuracy == max(r.validation_accuracy for r in rows)
    if job is cover.cover_forest_tuning:
        assert stored(spark, "cover-forest-tuning", "test_predictions").columns == ["plot_id", "prediction"]


def test_categorical_grid_marks_the_best_point_on_held_back_plots(spark, sf001):
    rows = cover.cover_categorical_grid_search(spark, sf001).collect()
    best = [r for r in rows if r.best]
    assert len(rows) == 12 and len(best) == 1
    assert best[0].cv_accuracy == max(r.cv_accuracy for r in rows) and best[0].test_accuracy >= 0.5


def test_deep_forest_accuracy(spark, sf001):
    row = cover.cover_forest_fixed(spark, sf001).first()
    assert row.num_trees == 20 and row.test_rows >= 200 and row.test_accuracy >= 0.55


def test_fits_are_bounded_only_beyond_the_limit(spark):
    plots = spark.range(20_000).withColumnRenamed("id", "plot_id")
    assert CV.bounded_plots(plots, 20_000).count() == 20_000 == CV.bounded_plots(plots, 10**9).count()
    assert 4_500 < CV.bounded_plots(plots, 5_000).count() < 5_500
    assert CV.bounded_plots(plots.limit(0), 10).count() == 0


def test_scores_cover_all_training_plots_when_fits_do_not(spark):
    # Made-up plots: those that the bounded fit picks have label 0 or 1 by their feature, the others always 2.
    plots = spark.range(4_000).withColumnRenamed("id", "plot_id").withColumn("split", F.lit("train"))
    picked = CV.bounded_plots(plots, 1_000).withColumn("picked", F.lit(True))
    labelled = plots.join(picked, ["plot_id", "split"], "left").select(
        "plot_id",
        F.explode(F.array(F.lit("train"), F.lit("cv"), F.lit("test"))).alias("split"),
        (F.col("plot_id") % 2).cast("double").alias("x"),
        F.when(F.col("picked"), (F.col("plot_id") % 2).cast("double")).otherwise(2.0).alias("label"),
    )
    [(_, cv, train, best, _)] = cover.holdout_grid_search(CV.assemble(labelled, ["x"]), CV.tree(), [{"maxDepth": 20}], max_fit_rows=1_000)
    assert best and train == cv == picked.count() / 4_000


@pytest.mark.parametrize("job", [cover.cover_tree_evaluation, cover.cover_forest_fixed, cover.cover_tree_tuning, cover.cover_forest_tuning])
def test_deep_trees_fit_on_a_stated_number_of_plots(spark, tiny, monkeypatch, job):
    bounds, bounded = [], CV.bounded_plots
    monkeypatch.setattr(CV, "bounded_plots", lambda plots, most: bounds.append(most) or bounded(plots, most))
    assert job(spark, tiny, max_fit_rows=150).count() > 0
    assert bounds == [150]


def test_tree_evaluation_stores_priors_and_chance(spark, tiny):
    assert cover.cover_tree_evaluation(spark, tiny).count() == 7
    shares = stored(spark, "cover-tree-evaluation", "priors").groupBy("split").agg(F.sum("share").alias("all"))
    assert all(abs(r["all"] - 1) < 1e-9 for r in shares.collect())
    assert 0 < stored(spark, "cover-tree-evaluation", "chance").first().accuracy < 1


def test_declared_categories_reach_the_fitted_tree(spark):
    # Made-up plots: the type depends on whether the soil number is even, which no threshold can tell.
    rows = spark.range(400).select((F.col("id") % 40).cast("double").alias("soil"), (F.col("id") % 2).cast("double").alias("label"))
    model = CV.tree("gini", 1, 40, seed=1).fit(CV.with_categories(rows, ["soil"], {"soil": 40}))
    assert "not in" in model.toDebugString
    assert CV.accuracy(model.transform(CV.with_categories(rows, ["soil"], {"soil": 40}))) == 1.0

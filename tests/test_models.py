"""Properties of the fitted models: exact scores, exact top-N, round trips and quality bars."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import cover as CV
from tessera.plans import cover, listening, recommend


@pytest.fixture(scope="module")
def plays(spark, sf001):
    return listening.canonicalize_plays(spark, sf001).cache()


def test_tree_fits_get_no_more_tasks_than_cores_for_few_plots(spark):
    plots = spark.range(5000).withColumnRenamed("id", "plot_id").repartition(200)
    bounded = CV.bounded_plots(plots, 10_000)
    assert bounded.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism and bounded.count() == 5000


def test_new_users_get_artists_that_they_play(spark, sf001):
    top = recommend.fold_in_users(spark, sf001)
    held_out = listening.split_plays(spark, sf001).where("split = 'test'").select("user_id", "artist_id").distinct()
    lists = top.groupBy("user_id").agg(F.count_distinct("artist_id").alias("n"), F.max("rank").alias("last")).collect()
    assert lists and all(r.n == r["last"] == 5 for r in lists)
    listed = top.join(held_out.select("user_id").distinct(), "user_id")
    assert listed.join(held_out, ["user_id", "artist_id"]).count() >= 0.3 * listed.count()


def test_roundtrip_keeps_scores(spark, sf001):
    rows = recommend.als_model_roundtrip(spark, sf001).collect()
    assert [r.rank for r in sorted(rows, key=lambda r: r.rank)] == [1, 2, 3, 4, 5]
    assert all(math.isclose(r.score_before, r.score_after, rel_tol=1e-6) for r in rows)


def test_factor_model_beats_popularity(spark, sf001):
    rows = {r.scorer: r for r in recommend.recommender_evaluation(spark, sf001).collect()}
    assert rows["als"].users >= 100
    assert rows["als"].mean_auc >= 0.85
    assert rows["als"].mean_auc >= rows["popularity"].mean_auc + 0.03


def test_sampled_auc_close_to_full_catalogue_auc(spark, sf001):
    sampled = listening.popularity_mean_auc(spark, sf001).first()
    full = listening.popularity_user_auc(spark, sf001)
    mean_full = full.agg(F.avg("auc")).first()[0]
    assert sampled.users <= full.count()
    assert abs(sampled.mean_auc - mean_full) <= 0.10 * mean_full


def test_forest_probabilities_and_prediction(spark, sf001):
    rows = cover.predict_unlabelled_plots(spark, sf001).collect()
    assert rows
    for r in rows:
        assert len(r.probability) == 8 and r.probability[0] == 0.0
        assert abs(sum(r.probability) - 1.0) < 1e-9 and min(r.probability) >= 0
        assert r.probability[r.prediction] == max(r.probability)


def test_importances_sum_to_one_and_elevation_first(spark, sf001):
    rows = cover.feature_importance(spark, sf001).collect()
    assert len(rows) == 12 and rows[0].feature == "elevation"
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-9


def test_leaf_report_accounts_for_every_row(spark, sf001):
    rows = cover.tree_leaf_report(spark, sf001).collect()
    data = CV.split_plots(CV.labelled(CV.distinct_plots(spark.read.parquet(os.path.join(sf001, "cover_samples.parquet"))), CV.RAW_FEATURES), CV.THREE_WAY)
    assert sum(r.rows for r in rows) == data.where("split = 'cv'").count()
    assert len(rows) <= 32 and all(0 <= r.accuracy <= 1 for r in rows)


def test_deep_tree_beats_chance(spark, sf001):
    rows = cover.cover_tree_evaluation(spark, sf001).collect()
    chance = cover.chance_baseline(spark.read.parquet(os.path.join(sf001, "cover_samples.parquet"))).first().accuracy
    assert len(rows) == 7
    assert rows[0].accuracy >= 0.5 and rows[0].accuracy >= 2 * chance


def test_holdout_search_picks_one_best(spark, sf001):
    rows = cover.cover_holdout_grid_search(spark, sf001).collect()
    assert len(rows) == 8 and sum(r.best for r in rows) == 1
    best = [r for r in rows if r.best][0]
    assert best.cv_accuracy == max(r.cv_accuracy for r in rows)
    assert best.test_accuracy >= 0.5


def test_busiest_users_lists(spark, sf001):
    rows = recommend.busiest_users_recommendations(spark, sf001).collect()
    assert 0 < len(rows) <= 100
    for r in rows:
        assert len(r.artists) == 5 == len(set(r.artists)) and len(r.names) == 5

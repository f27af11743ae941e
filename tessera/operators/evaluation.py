"""Model-independent evaluation: per-user AUC, popularity scoring and classification metrics.

Every evaluator takes an already scored table, so any scorer (popularity, a
factor model, a fixed rule) can be plugged in and compared on the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.frames import prefix_below


def item_totals(train: DataFrame, item_col: str = "artist_id", weight_col: str = "play_count") -> DataFrame:
    """Total training weight per item: the popularity baseline's score."""
    return train.groupBy(item_col).agg(F.sum(F.col(weight_col).cast("bigint")).alias("_total"))


def popularity_scores(pairs: DataFrame, train: DataFrame, item_col: str = "artist_id", weight_col: str = "play_count") -> DataFrame:
    """Add ``score``: the item's total training weight as a double, 0 when unseen."""
    totals = item_totals(train, item_col, weight_col)
    return pairs.join(totals, item_col, "left").withColumn(
        "score", F.coalesce(F.col("_total"), F.lit(0)).cast("double")
    ).drop("_total")


def user_auc(positives: DataFrame, negatives: DataFrame, user_col: str = "user_id", score_col: str = "score") -> DataFrame:
    """Per-user AUC: the share of (positive, negative) pairs with the positive strictly higher.

    Ties count as wrong and repeated rows count each time.  Instead of forming
    the pairs, rows are first counted per (user, score) — a user contributes
    at most one row per distinct score — and a running sum of negatives below
    each score gives the winning pairs.  The running sum is range-partitioned
    on (user, score) and goes on from user to user; one aggregate that combines
    map-side takes off what earlier users add.  So a user with a third of all
    rows is split across tasks.  Users lacking either side drop out.

    Returns ``(user_col, n_pos, n_neg, auc)``.
    """
    pos = positives.select(user_col, score_col, F.lit(1).alias("_p"), F.lit(0).alias("_q"))
    neg = negatives.select(user_col, score_col, F.lit(0).alias("_p"), F.lit(1).alias("_q"))
    counted = pos.unionByName(neg).groupBy(user_col, score_col).agg(
        F.sum("_p").cast("bigint").alias("_p"), F.sum("_q").cast("bigint").alias("_q")
    )
    per_user = prefix_below(counted, [user_col, score_col], "_q", "_run").groupBy(user_col).agg(
        F.sum("_p").alias("n_pos"), F.sum("_q").alias("n_neg"), _wins("_run").alias("_wins")
    )
    return per_user.where((F.col("n_pos") > 0) & (F.col("n_neg") > 0)).select(
        user_col,
        F.col("n_pos").cast("bigint").alias("n_pos"),
        F.col("n_neg").cast("bigint").alias("n_neg"),
        (F.col("_wins").cast("double") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double"))).alias("auc"),
    )


def _wins(running: str) -> Column:
    """Sum of positives times the negatives below them, from a count that starts at the user's least value of ``running``."""
    return F.sum(_wide("_p") * _wide(running)) - _wide(F.min(running)) * _wide(F.sum("_p"))


def _wide(count: str | Column) -> Column:
    """A count whose product with another does not overflow."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(19,0)")


def mean_auc(per_user: DataFrame) -> DataFrame:
    """Unweighted mean of per-user AUC and the number of users averaged."""
    return per_user.agg(F.avg("auc").alias("mean_auc"), F.count("*").cast("bigint").alias("users"))


def mean_auc_interval(per_user: DataFrame, draws: int = 2000, seed: int = 42, level: float = 0.95) -> DataFrame:
    """``users``, ``mean_auc`` and the ``low`` and ``high`` end of its bootstrap interval.

    Each of ``draws`` resamples gives every user a Poisson weight of mean 1, the
    number of times that a user is drawn among very many.  The weights come from
    a hash of the user, the draw and ``seed``, and sums are whole numbers, so row
    order and partitions change nothing.  One pass makes all resamples; a task
    hands on one row for each.
    """
    exact = F.sum(F.col("auc").cast("decimal(28,18)")).cast("double") / F.count("*")
    whole = per_user.agg(F.count("*").alias("users"), F.when(F.count("*") > 0, exact).alias("mean_auc")).first()
    mean = whole["mean_auc"] or 0.0

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, total = np.zeros(draws, np.int64), np.zeros(draws, np.int64)
        for batch in batches:
            keys, off = batch.column("key").to_numpy().view(np.uint64), batch.column("off").to_numpy()
            for i in range(0, len(keys), 512):
                drawn = _poisson(keys[i : i + 512], draws)
                weight += drawn.sum(axis=0)
                total += off[i : i + 512] @ drawn
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(draws)), pa.array(weight), pa.array(total)], ["draw", "weight", "total"])

    off = F.round((F.col("auc") - mean) * _FIXED_POINT).cast("bigint").alias("off")
    sums = per_user.select(F.xxhash64(F.lit(seed), "user_id").alias("key"), off).mapInArrow(resample, "draw bigint, weight bigint, total bigint")
    # With very few users a draw may take none; it has no mean.
    means = sums.groupBy("draw").agg((F.try_divide(F.sum("total"), F.sum("weight")) / _FIXED_POINT + mean).alias("mean"))
    ends = means.agg(F.percentile("mean", F.lit(0.5 - level / 2)).alias("low"), F.percentile("mean", F.lit(0.5 + level / 2)).alias("high"))
    return ends.select(F.lit(whole["users"]).cast("bigint").alias("users"), F.lit(whole["mean_auc"]).cast("double").alias("mean_auc"), "low", "high")


# Differences of an AUC from the mean are summed in these steps.
_FIXED_POINT = 1 << 30
# Chances of at most 0, 1, 2, ... events where one is expected.
_POISSON = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 18)]))


def _poisson(keys: np.ndarray, draws: int) -> np.ndarray:
    """A Poisson number of mean 1 for each key and draw, the same on every machine."""
    x = keys[:, None] + np.arange(1, draws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):  # the finishing steps of SplitMix64
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_POISSON, ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53, "right")


def catalogue_user_auc(
    positives: DataFrame,
    item_scores: DataFrame,
    user_col: str = "user_id",
    item_col: str = "artist_id",
    score_col: str = "score",
) -> DataFrame:
    """Per-user AUC against every catalogue item the user did not hold out, without forming pairs.

    ``positives`` are scored (user, item) rows; ``item_scores`` scores every
    catalogue item once (the score must not depend on the user).  For a
    positive with score s the winning negatives are the catalogue items below
    s minus the user's own held-out items below s: a global running count
    over the catalogue plus a per-user running count over the user's
    distinct items; both running counts are range-partitioned, never one task
    per user.
    """
    cat_hist = item_scores.groupBy(score_col).agg(F.count("*").cast("bigint").alias("_cnt"))
    cat_below = prefix_below(cat_hist, score_col, "_cnt", out="_cat_below").select(score_col, "_cat_below")
    n_items = item_scores.count()

    own = positives.groupBy(user_col, score_col, item_col).agg(F.count("*").alias("_p"))
    own = own.groupBy(user_col, score_col).agg(F.count("*").alias("_d"), F.sum("_p").alias("_p"))
    running = prefix_below(own, [user_col, score_col], "_d", "_run").join(cat_below, score_col)
    per_user = running.groupBy(user_col).agg(
        F.sum("_p").alias("n_pos"),
        F.sum("_d").alias("_n"),
        (F.sum(_wide("_p") * _wide("_cat_below")) - _wins("_run")).alias("_wins"),
    )
    out = per_user.withColumn("n_neg", F.lit(n_items) - F.col("_n"))
    return out.where((F.col("n_pos") > 0) & (F.col("n_neg") > 0)).select(
        user_col,
        F.col("n_pos").cast("bigint").alias("n_pos"),
        F.col("n_neg").cast("bigint").alias("n_neg"),
        (F.col("_wins").cast("double") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double"))).alias("auc"),
    )


# ---------------------------------------------------------------- classification


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Long-form confusion matrix: rows per (label, prediction) pair that occurs."""
    return scored.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count("*").alias("n")
    )


def confusion_pivot(counts: DataFrame, classes: list) -> DataFrame:
    """Actual classes as rows, the listed predicted classes as zero-filled columns."""
    return counts.groupBy("label").pivot("prediction", classes).agg(F.sum("n")).fillna(0).orderBy("label")


def per_class_metrics(counts: DataFrame, classes: list | None = None) -> DataFrame:
    """Support, predicted count, precision and recall per class from long-form counts.

    With ``classes`` every listed class gets a row (zeros when absent); a zero
    denominator gives 0.
    """
    spark = counts.sparkSession
    support = counts.groupBy(F.col("label").alias("_c")).agg(F.sum("n").alias("support"))
    predicted = counts.groupBy(F.col("prediction").alias("_c")).agg(F.sum("n").alias("predicted"))
    correct = counts.where(F.col("label") == F.col("prediction")).groupBy(F.col("label").alias("_c")).agg(
        F.sum("n").alias("correct")
    )
    if classes is not None:
        keys = spark.createDataFrame([(c,) for c in classes], "_c " + counts.schema["label"].dataType.simpleString())
    else:
        keys = support.select("_c").unionByName(predicted.select("_c")).distinct()
    m = keys.join(support, "_c", "left").join(predicted, "_c", "left").join(correct, "_c", "left").fillna(
        0, ["support", "predicted", "correct"]
    )
    return m.select(
        F.col("_c").alias("label"),
        F.col("support").cast("bigint").alias("support"),
        F.col("predicted").cast("bigint").alias("predicted"),
        F.coalesce(F.try_divide(F.col("correct"), F.col("predicted")), F.lit(0.0)).cast("double").alias("precision"),
        F.coalesce(F.try_divide(F.col("correct"), F.col("support")), F.lit(0.0)).cast("double").alias("recall"),
        F.col("correct").cast("bigint").alias("correct"),
    )


def classification_metrics(counts: DataFrame) -> DataFrame:
    """Rows, accuracy and support-weighted F1 from long-form confusion counts."""
    pc = per_class_metrics(counts)
    f1 = F.coalesce(
        F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)
    )
    return pc.agg(
        F.sum("support").cast("bigint").alias("rows"),
        (F.sum("correct") / F.sum("support")).cast("double").alias("accuracy"),
        (F.sum(F.col("support") * f1) / F.sum("support")).cast("double").alias("weighted_f1"),
    )


def class_priors(df: DataFrame, label: str, by: list[str] | None = None) -> DataFrame:
    """Each label's row count and share within its group (``by``)."""
    by = list(by or [])
    counts = df.groupBy(*by, label).agg(F.count("*").alias("n"))
    # One row per group and label: the window holds a handful of rows per group.
    total = F.sum("n").over(Window.partitionBy(*by)) if by else F.sum("n").over(Window.partitionBy())
    return counts.select(*by, label, "n", (F.col("n") / total).cast("double").alias("share"))


def chance_accuracy(train: DataFrame, test: DataFrame, label: str) -> DataFrame:
    """Expected accuracy of guessing by training shares: sum of train share x test share, paired by label."""
    sides = train.select(label, F.lit(True).alias("_train")).unionByName(test.select(label, F.lit(False).alias("_train")))
    per_label = sides.groupBy(label).agg(F.count_if("_train").alias("_a"), F.count_if(~F.col("_train")).alias("_b"))
    totals = per_label.agg(
        F.sum("_a").cast("bigint").alias("train_rows"),
        F.sum("_b").cast("bigint").alias("test_rows"),
        F.sum(_wide("_a") * _wide("_b")).alias("_ab"),
    )
    acc = F.try_divide(F.col("_ab").cast("double"), F.col("train_rows").cast("double") * F.col("test_rows"))
    return totals.select(
        F.coalesce(acc, F.lit(0.0)).alias("accuracy"),
        F.coalesce("train_rows", F.lit(0)).cast("bigint").alias("train_rows"),
        F.coalesce("test_rows", F.lit(0)).cast("bigint").alias("test_rows"),
    )

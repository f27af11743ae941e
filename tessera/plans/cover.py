"""Forest-cover jobs: feature preparation, tree and forest training, tuning and evaluation.

Every job starts from the ``cover_samples`` table, keeps one row per plot and
splits plots reproducibly by the MD5 bucket of ``plot_id``.  Grid results,
importances and per-point metrics are grid-sized and assembled on the driver;
all data work runs in Spark.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import cover as CV
from tessera.operators import evaluation as EV
from tessera.session import run_folder, store_tables
from tessera.sources.tables import read_table

# Arities declared for the decoded indicator groups.
DECLARED_ARITIES = {"wilderness": 4, "soil": 40}
SEED = 42
# Plots that a deep tree is fitted on at most.  It can have a leaf for each, and Spark's driver holds it whole.
MAX_FIT_ROWS = 1_000_000


def _samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    return CV.distinct_plots(read_table(spark, sf_dir, "cover_samples"))


def split_cover_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each plot assigned to train, cv or test (80/10/10) from its id."""
    return CV.split_plots(_samples(spark, sf_dir), CV.THREE_WAY).select("plot_id", "split")


def decode_one_hot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plots with the wilderness and soil indicator groups decoded to positions."""
    return CV.decode_one_hot(_samples(spark, sf_dir))


def assemble_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 54 raw feature columns of each complete plot as one array, in column order."""
    rows = CV.complete(_samples(spark, sf_dir), CV.RAW_FEATURES)
    vec = CV.assemble(rows, CV.RAW_FEATURES)
    return vec.select("plot_id", "cover_type", vector_to_array("features").alias("features"))


def _decoded_labelled(spark: SparkSession, sf_dir: str) -> DataFrame:
    return CV.complete(CV.decode_one_hot(_samples(spark, sf_dir)), CV.DECODED_FEATURES + [CV.LABEL])


def index_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which decoded features have at most 40 distinct values and so count as categorical."""
    return CV.category_arities(_decoded_labelled(spark, sf_dir), CV.DECODED_FEATURES, 40)


def class_priors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each cover type's share of labelled plots within each 80/10/10 split."""
    rows = CV.split_plots(_samples(spark, sf_dir).where(F.col(CV.LABEL).isNotNull()), CV.THREE_WAY)
    return EV.class_priors(rows, CV.LABEL, by=["split"]).select("split", CV.LABEL, "n", "share").orderBy("split", CV.LABEL)


def chance_baseline(samples: DataFrame) -> DataFrame:
    """Accuracy of guessing by training shares against the held-out 10% (90/10 split)."""
    rows = CV.split_plots(CV.distinct_plots(samples).where(F.col(CV.LABEL).isNotNull()), CV.TWO_WAY)
    return EV.chance_accuracy(rows.where("split = 'train'"), rows.where("split = 'test'"), CV.LABEL)


def _raw_split(spark: SparkSession, sf_dir: str, cuts, offset: int) -> DataFrame:
    rows = CV.labelled(_samples(spark, sf_dir), CV.RAW_FEATURES, offset=offset)
    return CV.assemble(CV.split_plots(rows, cuts), CV.RAW_FEATURES)


def _decoded_split(spark: SparkSession, sf_dir: str, cuts, offset: int = 0, declared: bool = True) -> DataFrame:
    rows = CV.labelled(CV.decode_one_hot(_samples(spark, sf_dir)), CV.DECODED_FEATURES, offset=offset)
    rows = CV.split_plots(rows, cuts)
    if declared:
        return CV.with_categories(rows, CV.DECODED_FEATURES, DECLARED_ARITIES)
    return rows


def tree_evaluation_job(data: DataFrame, max_depth: int = 20, max_bins: int = 300, max_fit_rows: int = MAX_FIT_ROWS) -> dict[str, DataFrame]:
    """Fit a gini tree on 'train', score 'cv': confusion counts, per-class metrics, priors and chance."""
    train, cv = data.where("split = 'train'"), data.where("split = 'cv'")
    model = CV.tree("gini", max_depth, max_bins, seed=SEED).fit(CV.bounded_plots(train, max_fit_rows))
    counts = EV.confusion_counts(CV.label_prediction(model.transform(cv)))
    classes = [float(c) for c in range(7)]
    per_class = EV.per_class_metrics(counts, classes)
    acc = counts.agg((F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n"))) / F.sum("n")).alias("accuracy"))
    report = per_class.join(F.broadcast(acc), how="left").select(
        "label", "precision", "recall", F.coalesce("accuracy", F.lit(0.0)).cast("double").alias("accuracy")
    )
    priors = EV.class_priors(data.where(F.col("split").isin("train", "cv")), "label", by=["split"])
    chance = EV.chance_accuracy(train, cv, "label")
    return {"model": model, "confusion": counts, "report": report, "priors": priors, "chance": chance}


def cover_tree_evaluation(spark: SparkSession, sf_dir: str, max_fit_rows: int = MAX_FIT_ROWS) -> DataFrame:
    """Deep gini tree (depth 20, 300 bins) on 80%, precision/recall per class and accuracy on the 10% cv split."""
    job = tree_evaluation_job(_raw_split(spark, sf_dir, CV.THREE_WAY, offset=1), max_fit_rows=max_fit_rows)
    store_tables(spark, "cover-tree-evaluation", priors=job["priors"], chance=job["chance"])
    return job["report"]


def tree_leaf_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows, correct predictions and accuracy of the cv rows reaching each leaf of a depth-5 tree."""
    data = _raw_split(spark, sf_dir, CV.THREE_WAY, offset=1)
    model = CV.tree("gini", 5, 300, seed=SEED).fit(data.where("split = 'train'"))
    model.setLeafCol("leaf")
    routed = model.transform(data.where("split = 'cv'"))
    return routed.groupBy(F.col("leaf").cast("int").alias("leaf")).agg(
        F.first("prediction").alias("prediction"),
        F.count("*").alias("rows"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
    ).withColumn("accuracy", (F.col("correct") / F.col("rows")).cast("double"))


def _importance_frame(spark: SparkSession, pairs: list[tuple[str, float]]) -> DataFrame:
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType())])
    return spark.createDataFrame(pairs, schema)


def feature_importance(spark: SparkSession, sf_dir: str, max_fit_rows: int = MAX_FIT_ROWS) -> DataFrame:
    """Decoded features ranked by importance in a 10-tree entropy forest trained on the 90% side."""
    data = _decoded_split(spark, sf_dir, CV.TWO_WAY)
    model = CV.forest(10, "entropy", 20, 300, seed=SEED).fit(CV.bounded_plots(data.where("split = 'train'"), max_fit_rows))
    return _importance_frame(spark, CV.importances(model, CV.DECODED_FEATURES)).orderBy(F.desc("importance"))


def predict_unlabelled_plots(spark: SparkSession, sf_dir: str, max_fit_rows: int = MAX_FIT_ROWS) -> DataFrame:
    """Cover type and class probabilities of plots without a label, from a forest trained on all labelled plots."""
    decoded = CV.decode_one_hot(_samples(spark, sf_dir))
    known = CV.with_categories(CV.labelled(decoded, CV.DECODED_FEATURES), CV.DECODED_FEATURES, DECLARED_ARITIES)
    model = CV.forest(10, "entropy", 20, 300, seed=SEED).fit(CV.bounded_plots(known, max_fit_rows))
    unknown = CV.complete(decoded.where(F.col(CV.LABEL).isNull()), CV.DECODED_FEATURES)
    scored = model.transform(CV.with_categories(unknown, CV.DECODED_FEATURES, DECLARED_ARITIES))
    return scored.select(
        "plot_id", F.col("prediction").cast("int").alias("prediction"), vector_to_array("probability").alias("probability")
    )


def cover_default_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A default-settings tree (gini, depth 5, 32 bins) scored on its own training rows, with its top feature."""
    data = _raw_split(spark, sf_dir, CV.TWO_WAY, offset=0).where("split = 'train'")
    model = CV.tree().fit(data)
    # The fitted rules stay with the model; they are written beside the run.
    model.write().overwrite().save(run_folder(spark, "cover-default-tree"))
    counts = EV.confusion_counts(CV.label_prediction(model.transform(data)))
    top = CV.importances(model, CV.RAW_FEATURES)[0][0]
    return EV.classification_metrics(counts).select("rows", "accuracy", "weighted_f1", F.lit(top).alias("top_feature"))


def _grid(**axes) -> list[dict]:
    """Cartesian product of the axes, the first axis varying slowest (grid order)."""
    points = [{}]
    for name, values in axes.items():
        points = [dict(p, **{name: v}) for p in points for v in values]
    return points


TREE_TUNING_GRID = _grid(impurity=["gini", "entropy"], maxDepth=[1, 20], maxBins=[40, 300], minInfoGain=[0.0, 0.05])


def _tuning_rows(tvs_model, points: list[dict], test: DataFrame, train: DataFrame, train_acc: bool) -> list:
    best = max(range(len(points)), key=lambda i: (tvs_model.validationMetrics[i], -i))
    model = tvs_model.bestModel
    test_acc = CV.accuracy(model.transform(test))
    tr_acc = CV.accuracy(model.transform(train)) if train_acc else None
    return [(p, float(tvs_model.validationMetrics[i]), i == best, test_acc, tr_acc) for i, p in enumerate(points)]


def _tree_tuning(spark: SparkSession, data: DataFrame, stages: list, max_fit_rows: int) -> DataFrame:
    train, test = data.where("split = 'train'"), data.where("split = 'test'")
    fitted = CV.bounded_plots(train, max_fit_rows).cache()
    try:
        est = CV.tree(seed=SEED)
        maps = [{getattr(est, k): v for k, v in p.items()} for p in TREE_TUNING_GRID]
        tvs = CV.tune_with_split(fitted, stages, est, maps, seed=SEED)
    finally:
        fitted.unpersist()
    rows = _tuning_rows(tvs, TREE_TUNING_GRID, test, train, True)
    schema = "impurity string, max_depth int, max_bins int, min_info_gain double, validation_accuracy double, best boolean, test_accuracy double, train_accuracy double"
    return spark.createDataFrame(
        [(p["impurity"], p["maxDepth"], p["maxBins"], p["minInfoGain"], v, b, t, tr) for p, v, b, t, tr in rows], schema
    )


def cover_tree_tuning(spark: SparkSession, sf_dir: str, max_fit_rows: int = MAX_FIT_ROWS) -> DataFrame:
    """16-point tree grid on raw features with an internal 90/10 validation split; best refitted and tested."""
    rows = CV.split_plots(CV.labelled(_samples(spark, sf_dir), CV.RAW_FEATURES), CV.TWO_WAY)
    assembler = VectorAssembler(inputCols=CV.RAW_FEATURES, outputCol="features")
    return _tree_tuning(spark, rows, [assembler], max_fit_rows)


def cover_categorical_tree_tuning(spark: SparkSession, sf_dir: str, max_fit_rows: int = MAX_FIT_ROWS) -> DataFrame:
    """The same grid on decoded features, small-range features detected as categorical."""
    rows = _decoded_split(spark, sf_dir, CV.TWO_WAY, declared=False)
    assembler = VectorAssembler(inputCols=CV.DECODED_FEATURES, outputCol="raw_features")
    return _tree_tuning(spark, rows, [assembler, CV.vector_indexer(40)], max_fit_rows)


FOREST_TUNING_GRID = _grid(minInfoGain=[0.0, 0.05], numTrees=[1, 10])


def forest_tuning_job(data: DataFrame, max_fit_rows: int = MAX_FIT_ROWS) -> dict:
    """Tune the forest grid with an internal validation split; importances and unlabelled test predictions of the best."""
    spark = data.sparkSession
    train, test = CV.bounded_plots(data.where("split = 'train'"), max_fit_rows).cache(), data.where("split = 'test'")
    try:
        est = CV.forest(impurity="entropy", max_depth=20, max_bins=300, seed=SEED)
        maps = [{getattr(est, k): v for k, v in p.items()} for p in FOREST_TUNING_GRID]
        assembler = VectorAssembler(inputCols=CV.DECODED_FEATURES, outputCol="raw_features")
        tvs = CV.tune_with_split(train, [assembler, CV.vector_indexer(40)], est, maps, seed=SEED)
        rows = _tuning_rows(tvs, FOREST_TUNING_GRID, test, train, False)
    finally:
        train.unpersist()
    best = tvs.bestModel
    points = spark.createDataFrame(
        [(p["minInfoGain"], p["numTrees"], v, b, t) for p, v, b, t, _ in rows],
        "min_info_gain double, num_trees int, validation_accuracy double, best boolean, test_accuracy double",
    )
    imp = _importance_frame(spark, CV.importances(CV.leaf_model(best), CV.DECODED_FEATURES))
    blind = best.transform(test.drop("label", CV.LABEL)).select("plot_id", F.col("prediction").cast("int").alias("prediction"))
    return {"grid": points, "importances": imp, "test_predictions": blind, "model": best}


def cover_forest_tuning(spark: SparkSession, sf_dir: str, max_fit_rows: int = MAX_FIT_ROWS) -> DataFrame:
    """Forest grid (min info gain x tree count) on decoded categorical features; best tested."""
    job = forest_tuning_job(_decoded_split(spark, sf_dir, CV.TWO_WAY, declared=False), max_fit_rows)
    store_tables(spark, "cover-forest-tuning", importances=job["importances"], test_predictions=job["test_predictions"])
    return job["grid"]


def holdout_grid_search(
    data: DataFrame, estimator, points: list[dict], parallelism: int = 4, max_fit_rows: int = MAX_FIT_ROWS
) -> list[tuple]:
    """Fit each point on 'train', score on 'cv' and 'train'; refit the first best on train+cv and score 'test'.

    Points are fitted concurrently (``parallelism`` Spark jobs at a time) over
    the cached train and cv rows, as ``TrainValidationSplit`` does.  A fit uses
    at most about ``max_fit_rows`` plots; every score covers its whole split.
    """
    train = data.where("split = 'train'").cache()
    fitted = CV.bounded_plots(train, max_fit_rows)
    cv = data.where("split = 'cv'").cache()

    def evaluate(p: dict) -> tuple:
        model = estimator.copy({getattr(estimator, k): v for k, v in p.items()}).fit(fitted)
        return p, CV.accuracy(model.transform(cv)), CV.accuracy(model.transform(train))

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            scored = list(pool.map(evaluate, points))
        best = max(range(len(points)), key=lambda i: (scored[i][1], -i))
    finally:
        train.unpersist()
        cv.unpersist()
    both = CV.bounded_plots(data.where(F.col("split").isin("train", "cv")), max_fit_rows)
    refit = estimator.copy({getattr(estimator, k): v for k, v in points[best].items()}).fit(both)
    test_acc = CV.accuracy(refit.transform(data.where("split = 'test'")))
    return [(p, cv_acc, tr_acc, i == best, test_acc) for i, (p, cv_acc, tr_acc) in enumerate(scored)]


HOLDOUT_GRID = _grid(impurity=["gini", "entropy"], maxDepth=[1, 20], maxBins=[10, 300])
CATEGORICAL_HOLDOUT_GRID = _grid(impurity=["gini", "entropy"], maxDepth=[10, 20, 30], maxBins=[40, 300])
_HOLDOUT_SCHEMA = "impurity string, max_depth int, max_bins int, cv_accuracy double, train_accuracy double, best boolean, test_accuracy double"


def _holdout_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        [(p["impurity"], p["maxDepth"], p["maxBins"], c, tr, b, t) for p, c, tr, b, t in rows], _HOLDOUT_SCHEMA
    )


def cover_holdout_grid_search(spark: SparkSession, sf_dir: str, max_fit_rows: int = MAX_FIT_ROWS) -> DataFrame:
    """Tree settings ranked on the fixed cv split; the best refitted on train+cv and scored on test."""
    data = _raw_split(spark, sf_dir, CV.THREE_WAY, offset=1)
    return _holdout_frame(spark, holdout_grid_search(data, CV.tree(seed=SEED), HOLDOUT_GRID, max_fit_rows=max_fit_rows))


def cover_categorical_grid_search(spark: SparkSession, sf_dir: str, max_fit_rows: int = MAX_FIT_ROWS) -> DataFrame:
    """As the holdout search, on decoded features with wilderness (4) and soil (40) declared categorical."""
    data = _decoded_split(spark, sf_dir, CV.THREE_WAY, offset=1)
    return _holdout_frame(spark, holdout_grid_search(data, CV.tree(seed=SEED), CATEGORICAL_HOLDOUT_GRID, max_fit_rows=max_fit_rows))


def cover_forest_fixed(spark: SparkSession, sf_dir: str, max_fit_rows: int = MAX_FIT_ROWS) -> DataFrame:
    """A 20-tree entropy forest (depth 30, 300 bins) on train+cv with declared categories, scored on test."""
    data = _decoded_split(spark, sf_dir, CV.THREE_WAY, offset=1)
    known = CV.bounded_plots(data.where(F.col("split").isin("train", "cv")), max_fit_rows)
    model = CV.forest(20, "entropy", 30, 300, seed=SEED).fit(known)
    test = model.transform(data.where("split = 'test'"))
    return test.agg(
        F.lit(20).alias("num_trees"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("test_accuracy"),
        F.count("*").alias("test_rows"),
    )

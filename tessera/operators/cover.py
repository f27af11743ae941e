"""Forest-cover survey features and tree models.

Feature preparation is plain column expressions; models are ``pyspark.ml``
decision trees and random forests, whose split statistics are aggregated on
the executors.  Only fitted models and model-sized summaries (importances,
per-point metrics) reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.ml.tuning import TrainValidationSplit
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.sampling import hash_split

# The ten measured columns, in survey order.
MEASUREMENTS = [
    "elevation", "aspect", "slope", "horizontal_distance_to_hydrology", "vertical_distance_to_hydrology",
    "horizontal_distance_to_roadways", "hillshade_9am", "hillshade_noon", "hillshade_3pm",
    "horizontal_distance_to_fire_points",
]
WILDERNESS = [f"wilderness_area_{i}" for i in range(4)]
SOIL = [f"soil_type_{i}" for i in range(40)]
RAW_FEATURES = MEASUREMENTS + WILDERNESS + SOIL
DECODED_FEATURES = MEASUREMENTS + ["wilderness", "soil"]
LABEL = "cover_type"

# 80/10/10 and 90/10 cut points of the MD5 bucket of plot_id.
THREE_WAY = [(80, "train"), (90, "cv"), (100, "test")]
TWO_WAY = [(90, "train"), (100, "test")]

# Plots that one task of a tree fit has at least, once every core has a task.
PLOTS_PER_TASK = 50_000


def distinct_plots(samples: DataFrame) -> DataFrame:
    """One row per plot; a plot listed twice in full counts once."""
    return samples.dropDuplicates(["plot_id"])


def split_plots(samples: DataFrame, cuts=THREE_WAY, seed: int = 42) -> DataFrame:
    """Add ``split`` from the MD5 bucket of ``plot_id``."""
    return hash_split(samples, ["plot_id"], cuts, seed=seed)


def bounded_plots(plots: DataFrame, max_rows: int) -> DataFrame:
    """About ``max_rows`` plots, picked by a hash of their id, or all of them if there are no more than that.

    Every task of a tree fit sends statistics of all open nodes, however few
    plots it has.  So the plots are dealt out to no more tasks than pay off.
    """
    count = plots.count()
    tasks = max(min(count, max_rows) // PLOTS_PER_TASK + 1, plots.sparkSession.sparkContext.defaultParallelism)
    picked = plots.where(F.pmod(F.xxhash64("plot_id"), F.lit(1 << 30)) < max_rows / max(count, 1) * (1 << 30))
    return picked.repartition(tasks, "plot_id")


def first_set(cols: list[str]) -> Column:
    """0-based position of the first indicator equal to 1, or -1 when none is."""
    return (F.array_position(F.array(*[F.col(c) for c in cols]), 1) - 1).cast("int")


def decode_one_hot(samples: DataFrame) -> DataFrame:
    """Replace the wilderness and soil indicator groups by the position of their first 1."""
    keep = [c for c in samples.columns if c not in set(WILDERNESS + SOIL) and c not in (LABEL,)]
    return samples.select(
        *keep, first_set(WILDERNESS).alias("wilderness"), first_set(SOIL).alias("soil"), LABEL
    )


def complete(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Rows with no NULL among ``cols``."""
    return df.dropna(how="any", subset=list(cols))


def labelled(df: DataFrame, features: list[str], offset: int = 0) -> DataFrame:
    """Complete rows with a label: ``label = cover_type - offset`` as double."""
    rows = complete(df, features + [LABEL])
    return rows.withColumn("label", (F.col(LABEL) - F.lit(offset)).cast("double"))


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    """Pack ``features`` (in order) into one vector column."""
    return VectorAssembler(inputCols=features, outputCol=out).transform(df)


def with_categories(df: DataFrame, features: list[str], arities: dict[str, int], out: str = "features") -> DataFrame:
    """Assemble ``features`` and declare the ones in ``arities`` as categorical with that many values.

    Tree binning indexes categories directly, so a decoded -1 ("no indicator
    set") is folded into category 0; every other value keeps its position.
    This keeps the declared arity, which must not exceed ``maxBins``.
    """
    cols = [F.greatest(F.col(f), F.lit(0)).alias(f"_f{i}") if f in arities else F.col(f).alias(f"_f{i}") for i, f in enumerate(features)]
    shifted = df.select("*", *cols)
    vec = assemble(shifted, [f"_f{i}" for i in range(len(features))], out="_vec")
    attrs: dict[str, list] = {"numeric": [], "nominal": []}
    for i, f in enumerate(features):
        if f in arities:
            attrs["nominal"].append({"idx": i, "name": f, "num_vals": arities[f]})
        else:
            attrs["numeric"].append({"idx": i, "name": f})
    meta = {"ml_attr": {"attrs": {k: v for k, v in attrs.items() if v}, "num_attrs": len(features)}}
    return vec.drop(*[f"_f{i}" for i in range(len(features))]).withColumn(
        out, F.col("_vec").alias(out, metadata=meta)
    ).drop("_vec")


def category_arities(df: DataFrame, features: list[str], max_categories: int = 40) -> DataFrame:
    """Distinct values per feature and whether it counts as categorical (at most ``max_categories``)."""
    agg = df.agg(*[F.countDistinct(f).alias(f"_d{i}") for i, f in enumerate(features)])
    rows = [
        F.struct(F.lit(i).alias("position"), F.lit(f).alias("feature"), F.col(f"_d{i}").cast("bigint").alias("distinct_values"))
        for i, f in enumerate(features)
    ]
    return agg.select(F.inline(F.array(*rows))).withColumn(
        "categorical", F.col("distinct_values") <= F.lit(max_categories)
    )


def tree(impurity: str = "gini", max_depth: int = 5, max_bins: int = 32, min_info_gain: float = 0.0, seed: int = 42) -> DecisionTreeClassifier:
    """Decision tree; node ids are cached per row so deep trees are not re-walked on every level."""
    return DecisionTreeClassifier(
        featuresCol="features", labelCol="label", impurity=impurity, maxDepth=max_depth, maxBins=max_bins,
        minInfoGain=min_info_gain, seed=seed, cacheNodeIds=True,
    )


def forest(
    num_trees: int = 20, impurity: str = "entropy", max_depth: int = 20, max_bins: int = 300,
    min_info_gain: float = 0.0, seed: int = 42,
) -> RandomForestClassifier:
    """Random forest that averages class probabilities over its trees."""
    return RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=num_trees, impurity=impurity, maxDepth=max_depth,
        maxBins=max_bins, minInfoGain=min_info_gain, featureSubsetStrategy="auto", seed=seed, cacheNodeIds=True,
    )


def accuracy(predictions: DataFrame) -> float:
    """Share of rows with ``prediction == label`` (0.0 for no rows)."""
    row = predictions.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")).first()
    return float(row["a"]) if row and row["a"] is not None else 0.0


def label_prediction(predictions: DataFrame, cast: str = "double") -> DataFrame:
    """The (label, prediction) table every classification metric is computed from."""
    return predictions.select(F.col("label").cast(cast).alias("label"), F.col("prediction").cast(cast).alias("prediction"))


def importances(model, features: list[str]) -> list[tuple[str, float]]:
    """Feature names with their importance, largest first (model-sized, built on the driver)."""
    values = model.featureImportances.toArray()
    pairs = [(f, float(v)) for f, v in zip(features, values)]
    return sorted(pairs, key=lambda p: (-p[1], features.index(p[0])))


def tune_with_split(
    data: DataFrame,
    stages_before: list,
    estimator,
    param_maps: list[dict],
    train_ratio: float = 0.9,
    seed: int = 42,
    parallelism: int = 4,
):
    """Fit every parameter map on a seeded ``train_ratio`` part of ``data``, score accuracy on the rest.

    Returns the ``TrainValidationSplitModel``; its ``bestModel`` is the
    first best point refitted on all of ``data``.
    """
    pipeline = Pipeline(stages=list(stages_before) + [estimator])
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="accuracy")
    tvs = TrainValidationSplit(
        estimator=pipeline, estimatorParamMaps=param_maps, evaluator=evaluator, trainRatio=train_ratio,
        seed=seed, parallelism=parallelism,
    )
    return tvs.fit(data)


def vector_indexer(max_categories: int = 40) -> VectorIndexer:
    """Treat features with at most ``max_categories`` values as categorical; unseen ones are kept."""
    return VectorIndexer(inputCol="raw_features", outputCol="features", maxCategories=max_categories, handleInvalid="keep")


def leaf_model(pipeline_model: PipelineModel):
    return pipeline_model.stages[-1]


def _cover_line_fields(lines: DataFrame, value: str, offset: float) -> DataFrame:
    parts = F.split(F.col(value), ",", -1)
    nums = F.transform(parts, lambda p: p.try_cast("double"))
    ok = (F.size(parts) >= 2) & F.forall(parts, lambda p: (p != "") & p.try_cast("double").isNotNull())
    return lines.select(
        "*",
        (F.element_at(nums, -1) - F.lit(offset)).alias("label"),
        F.slice(nums, 1, F.size(nums) - 1).alias("features"),
        F.coalesce(ok, F.lit(False)).alias("_ok"),
    )


def parse_cover_lines(lines: DataFrame, value: str = "value", offset: float = 1.0, drop_malformed: bool = False) -> DataFrame:
    """Comma-separated numeric lines to ``(label, features)``.

    Every value is read as a double; the last minus ``offset`` is the label
    and the others, in order, are the features.  An empty or non-numeric
    value fails the job, or drops the line when ``drop_malformed`` (see
    :func:`cover_line_rejects`).
    """
    typed = _cover_line_fields(lines, value, offset)
    if drop_malformed:
        typed = typed.where("_ok")
    else:
        typed = typed.where(
            F.when(F.col("_ok"), F.lit(True)).otherwise(F.raise_error(F.concat(F.lit("malformed survey line: "), F.col(value))))
        )
    return typed.select("label", "features")


def cover_line_rejects(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines :func:`parse_cover_lines` cannot read."""
    return _cover_line_fields(lines, value, 0.0).where(~F.col("_ok")).select(value)

"""Fitting, scoring and cross-validating fraud classifiers with Spark MLlib.

Two model kinds share one interface: class-weighted gradient-boosted trees
with logistic loss, and an unweighted multilayer perceptron on scaled
features.  Both are ``pyspark.ml`` pipelines over the seven ordered features,
so fitting and scoring are distributed and the fitted pipeline saves and
loads as a unit.  The fraud probability is the second element of the model's
probability vector; the model's own class prediction is never used.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, MultilayerPerceptronClassifier
from pyspark.ml.feature import Bucketizer, RobustScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskweave.context import new_work_path, shared_dir, ship_package
from riskweave.functions.calendar import FEATURES, all_features_usable
from riskweave.models import boosting
from riskweave.operators.evaluation import roc_auc

SEED = 42
LABEL = "TX_FRAUD"
WEIGHT = "_weight"

ROWS_PER_PART = 50_000  # rows of a fit in one partition
TREE_PARTS = 24  # partitions of a fit of trees by MLlib, which has hundreds of short jobs, until each holds MOST_PER_PART rows
MOST_PER_PART = 1_000_000
CUT_ROWS = 1 << 16  # about so many different rows give the thresholds that trees may split at
LEAST_SHARES = 100_000  # no row of a large fit stands for more than this part of all
BATCH_ROWS = 64  # rows of one update of the perceptron
MOST_SCALED = 8.0  # scaled values beyond this count as this in training; hidden units are saturated there

# Default boosted-tree parameters for single fits: the low end of the search ranges.
TREE_DEFAULTS = {
    "n_estimators": 100,
    "max_depth": 4,
    "learning_rate": 0.1,
    "subsample": 0.8,
    "colsample_bytree": 0.8,
    "min_child_weight": 1,
    "gamma": 0.0,
}

NEURAL_DEFAULTS = {"hidden_1": 16, "hidden_2": 8, "lr": 0.01, "max_iter": 5}


def _labelled(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col(LABEL).cast("double"))


def weighted(df: DataFrame, scale_pos_weight: float | None) -> DataFrame:
    """Add the training weight: ``scale_pos_weight`` for fraud rows, 1 otherwise."""
    w = float(scale_pos_weight) if scale_pos_weight else 1.0
    return df.withColumn(WEIGHT, F.when(F.col(LABEL) == 1, F.lit(w)).otherwise(F.lit(1.0)))


def boosted_trees(params: dict, seed: int = SEED) -> Pipeline:
    """Gradient-boosted trees; the parameter names follow common boosting libraries."""
    gbt = GBTClassifier(
        featuresCol="features",
        labelCol="label",
        weightCol=WEIGHT,
        lossType="logistic",
        maxIter=int(params["n_estimators"]),
        maxDepth=int(params["max_depth"]),
        stepSize=float(params["learning_rate"]),
        subsamplingRate=float(params["subsample"]),
        featureSubsetStrategy=str(float(params["colsample_bytree"])),
        minInstancesPerNode=int(params["min_child_weight"]),
        minInfoGain=float(params.get("gamma", 0.0)),
        maxBins=256,
        seed=seed,
    )
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), gbt])


def tree_parts(n_rows: int) -> int:
    """Partitions for fitting trees by MLlib.

    Every level of every tree is a job with two tasks per partition, so many small
    partitions cost more than the rows in them.
    """
    return max(min(n_rows // ROWS_PER_PART + 1, TREE_PARTS), n_rows // MOST_PER_PART + 1)


def in_fixed_order(
    rows: DataFrame, parts: Callable[[int], int] = lambda n_rows: n_rows // ROWS_PER_PART + 1, values: list[str] = [*FEATURES, LABEL]
) -> DataFrame:
    """The same rows, dealt and sorted by their own values, so that a fit depends on nothing else.

    Row sampling and mini-batches follow the partitions; their number here depends
    only on the number of rows, not on the session's settings.
    """
    shared_dir(rows.sparkSession)
    place = F.xxhash64(*values)
    return rows.repartition(parts(rows.count()), place).sortWithinPartitions(place, *values).checkpoint()


def _usable_or_fail(n_rows: int, unusable: int) -> None:
    if not n_rows or unusable:
        raise ValueError("trees are fitted on one or more rows, all with a label and every feature")


def _unusable() -> Column:
    return F.count_if(~all_features_usable() | F.col(LABEL).isNull()).alias("unusable")


def _cuts(some: DataFrame) -> list[np.ndarray]:
    """The thresholds that trees may split each feature at, from different rows with their number of copies."""
    each = F.inline(F.array(*[F.struct(F.lit(i).alias("feature"), F.col(f).cast("double").alias("value")) for i, f in enumerate(FEATURES)]))
    found = some.select("copies", each).groupBy("feature").applyInPandas(boosting.cuts_of, "feature int, cuts array<double>")
    return [np.array(r["cuts"]) for r in sorted(found.collect())]  # at most 255 thresholds a feature


def alike_rows(rows: DataFrame, least_rows: int = 1) -> tuple[Bucketizer, DataFrame]:
    """The ranges of values that trees tell apart, and ``rows`` with one row for all that fall into the same ranges.

    ``share`` is the number of rows that a row stands for.  Their number is bounded by the
    ranges, and five of seven features are parts of the time, so it grows more slowly than
    the rows.  A group is dealt over several rows where nodes need ``least_rows`` rows, and
    where it is so large that row sampling would take or leave much at once.
    """
    place = F.xxhash64(*FEATURES)
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct(place).alias("different"), _unusable()).first()
    _usable_or_fail(size["n"], size["unusable"])
    some = rows.filter(F.pmod(place, F.lit(max(1, size["different"] // CUT_ROWS))) == 0)
    cuts = [np.unique(c[np.isfinite(c)]) for c in _cuts(some.groupBy(*FEATURES).agg(F.count(F.lit(1)).alias("copies")))]
    ranges = Bucketizer(
        splitsArray=[[-np.inf, *(c.tolist() or [0.0]), np.inf] for c in cuts], inputCols=FEATURES, outputCols=[f"_range_{f}" for f in FEATURES]
    )
    alike = ranges.transform(rows).groupBy(LABEL, *ranges.getOutputCols()).agg(F.count(F.lit(1)).alias("copies"))
    dealt = F.least("copies", F.greatest(F.lit(least_rows), F.ceil(F.col("copies") * LEAST_SHARES / size["n"]))).cast("int")
    return ranges, alike.select(LABEL, *ranges.getOutputCols(), (F.col("copies") / dealt).alias("share"), F.explode(F.sequence(F.lit(1), dealt))).drop("col")


def _fit_many(params: dict, rows: DataFrame, scale_pos_weight: float | None, seed: int) -> PipelineModel:
    """Boosted trees fitted by MLlib on one weighted row for all rows that no tree can tell apart."""
    ranges, alike = alike_rows(rows, int(params["min_child_weight"]))
    assembler, gbt = boosted_trees(params, seed).getStages()
    assembler.setInputCols(ranges.getOutputCols())
    fixed = in_fixed_order(alike, tree_parts, alike.columns)
    data = weighted(_labelled(fixed), scale_pos_weight).withColumn(WEIGHT, F.col(WEIGHT) * F.col("share"))
    return PipelineModel([ranges, *Pipeline(stages=[assembler, gbt]).fit(data).stages])


def fit_trees(params: dict, rows: DataFrame, scale_pos_weight: float | None = None, seed: int = SEED) -> PipelineModel:
    """Boosted trees as an MLlib model.

    Rows that fill no more than one partition are fitted in one job by
    :mod:`riskweave.models.boosting`; MLlib fits more, with a job for every level of every tree.
    """
    if rows.count() > MOST_PER_PART:
        return _fit_many(params, rows, scale_pos_weight, seed)
    ship_package(rows.sparkSession)
    shared_dir(rows.sparkSession)
    values = [F.col(f).cast("double").alias(f) for f in FEATURES]
    alike = rows.groupBy(F.col(LABEL).cast("int").alias(LABEL), *values).agg(F.count(F.lit(1)).alias("copies"))
    alike = alike.select(F.xxhash64(LABEL, *FEATURES).alias("key"), "copies", LABEL, *FEATURES).checkpoint()
    size = alike.agg(F.count(F.lit(1)).alias("different"), F.sum("copies").alias("n"), _unusable()).first()
    _usable_or_fail(size["n"], size["unusable"])
    cuts = _cuts(alike.filter(F.pmod("key", F.lit(max(1, size["different"] // CUT_ROWS))) == 0))
    grow = boosting.tree_grower(params, cuts, float(scale_pos_weight or 1.0), size["n"], seed)
    nodes = alike.select("key", "copies", F.col(LABEL).alias("label"), *FEATURES).repartition(1).mapInPandas(grow, boosting.NODES_SCHEMA)
    return _as_mllib(params, nodes, seed)


_FORMS: dict[str, tuple[dict, str, StructType]] = {}


def _form(spark: SparkSession) -> tuple[dict, str, StructType]:
    """How this Spark version describes a saved tree model, one of its trees, and the table of trees."""
    app = spark.sparkContext.applicationId
    if app not in _FORMS:
        few = spark.createDataFrame([(Vectors.dense([float(i)] * len(FEATURES)), float(i % 2)) for i in range(8)], ["features", "label"])
        path = f"{new_work_path(spark, 'tree-form')}/model"
        GBTClassifier(maxIter=1, maxDepth=1).fit(few.coalesce(1)).write().save(path)
        trees = spark.read.parquet(f"{path}/treesMetadata")
        _FORMS[app] = json.loads(spark.read.text(f"{path}/metadata").first()[0]), trees.first()[1], trees.schema
    return _FORMS[app]


def _as_mllib(params: dict, nodes: DataFrame, seed: int) -> PipelineModel:
    """An MLlib model of the given tree nodes.

    They are written as MLlib saves a model, and loaded from there.
    """
    spark = nodes.sparkSession
    assembler, gbt = boosted_trees(params, seed).getStages()
    (about, tree, columns), path, n_trees = _form(spark), f"{new_work_path(spark, 'trees')}/model", int(params["n_estimators"])
    about = about | {"uid": gbt.uid, "numTrees": n_trees, "paramMap": {p.name: gbt.getOrDefault(p) for p in gbt.params if gbt.isSet(p)}}
    spark.createDataFrame([(json.dumps(about),)], "value string").coalesce(1).write.text(f"{path}/metadata")
    steps = [(i, tree, 1.0 if i == 0 else float(params["learning_rate"])) for i in range(n_trees)]
    spark.createDataFrame(steps, columns).coalesce(1).write.parquet(f"{path}/treesMetadata")

    unknown, inner = F.lit(float("nan")), F.col("child") >= 0  # the spread within nodes is not needed for splits
    split = F.struct(
        F.col("feature").alias("featureIndex"),
        F.when(inner, F.array("threshold")).otherwise(F.array().cast("array<double>")).alias("leftCategoriesOrThreshold"),
        F.lit(-1).alias("numCategories"),
    )
    node = F.struct(
        "id", "prediction", unknown.alias("impurity"), F.array("weight", "total", unknown).alias("impurityStats"), F.col("n").alias("rawCount"), "gain",
        F.col("child").alias("leftChild"), F.when(inner, F.col("child") + 1).otherwise(F.lit(-1)).alias("rightChild"), split.alias("split"),
    )
    nodes.select(F.col("tree").alias("treeID"), node.alias("nodeData")).write.parquet(f"{path}/data")
    return PipelineModel([assembler, GBTClassificationModel.load(path)])


def _layer_views(flat: np.ndarray, layers: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Weights (inputs x outputs) and offsets of each layer, as views of the model's one weight vector."""
    views, at = [], 0
    for n_in, n_out in zip(layers, layers[1:]):
        views.append((flat[at : at + n_in * n_out].reshape(n_in, n_out), flat[at + n_in * n_out : at + (n_in + 1) * n_out]))
        at += (n_in + 1) * n_out
    return views


def _gradient(flat: np.ndarray, layers: list[int], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Gradient of the mean cross-entropy for sigmoid hidden layers and a softmax output."""
    weights, gradient = _layer_views(flat, layers), np.zeros_like(flat)
    values = [x]
    for i, (w, b) in enumerate(weights):
        z = np.clip(values[-1] @ w + b, -50, 50)
        if i < len(weights) - 1:
            values.append(1 / (1 + np.exp(-z)))
        else:
            odds = np.exp(z - z.max(axis=1, keepdims=True))
            values.append(odds / odds.sum(axis=1, keepdims=True))
    error = values.pop()
    error[np.arange(len(y)), y] -= 1
    error /= len(y)
    for (w, _), (gw, gb), inputs in zip(reversed(weights), reversed(_layer_views(gradient, layers)), reversed(values)):
        gw[:], gb[:] = inputs.T @ error, error.sum(axis=0)
        error = (error @ w.T) * inputs * (1 - inputs)
    return gradient


def _one_pass(flat: np.ndarray, layers: list[int], rate: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Many small Adam updates over the rows of one partition; gives the weights it ends with."""

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        own, mean, square, step, rows = flat.copy(), np.zeros_like(flat), np.zeros_like(flat), 0, 0
        for batch in batches:
            x = np.clip(np.stack(batch["x"].to_numpy()), -MOST_SCALED, MOST_SCALED)
            y = batch["y"].to_numpy()
            for at in range(0, len(y), BATCH_ROWS):
                g = _gradient(own, layers, x[at : at + BATCH_ROWS], y[at : at + BATCH_ROWS])
                step += 1
                mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
                own -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
            rows += len(y)
        if rows:
            yield pd.DataFrame({"part": [part], "weights": [own.tolist()], "n": [rows]})

    return train


def _mean_weights(ends: DataFrame) -> np.ndarray:
    """Mean of the partitions' weights by their rows, summed in a fixed order so that it is always the same."""
    each = ends.select("part", "n", F.posexplode("weights").alias("place", "w"))
    listed = F.array_sort(F.collect_list(F.struct("part", (F.col("w") * F.col("n")).alias("w"))))  # one entry per partition
    means = each.groupBy("place").agg((F.aggregate(listed, F.lit(0.0), lambda total, s: total + s["w"]) / F.sum("n")).alias("w"))
    return np.array([w for _, w in sorted(map(tuple, means.collect()))])


def fit_neural(
    params: dict, data: DataFrame, seed: int = SEED, check: DataFrame | None = None, patience: int = 5
) -> tuple[PipelineModel, list[dict]]:
    """A two-hidden-layer perceptron on scaled features, without class weights, and how it learned.

    In each pass every partition trains on from the shared weights, and Spark
    averages the results.  Features are scaled by median and quartiles, so that a
    few huge amounts do not flatten all others.  The finished weights go into an
    MLlib perceptron, which saves, loads and scores like any other model.

    With ``check``, rows that are not fitted on, the AUC on them is taken after every
    pass.  The model has the weights of the best pass, the earliest on ties, and
    training ends once ``patience`` passes in a row were no better.  The curve has one
    entry per pass: pass, auc and kept.  Without ``check`` it is empty and the last
    pass counts.
    """
    ship_package(data.sparkSession)
    layers = [len(FEATURES), int(params["hidden_1"]), int(params["hidden_2"]), 2]
    scaling = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            RobustScaler(inputCol="features", outputCol="scaled", withCentering=True, withScaling=True),
        ]
    ).fit(data)
    scaled = scaling.transform(data)
    rows = scaled.select(vector_to_array("scaled").alias("x"), F.col("label").cast("int").alias("y"))
    draws = np.random.default_rng(seed)
    flat = np.concatenate(
        [np.append(draws.normal(0, n_in**-0.5, n_in * n_out), np.zeros(n_out)) for n_in, n_out in zip(layers, layers[1:])]
    )
    # MLlib looks at the labels of whatever it is given, also when it only takes over weights.
    both = scaled.groupBy("label").agg(F.first("scaled").alias("scaled"))

    def with_weights(weights: np.ndarray) -> PipelineModel:
        perceptron = MultilayerPerceptronClassifier(
            featuresCol="scaled", labelCol="label", layers=layers, maxIter=0, initialWeights=Vectors.dense(weights), seed=seed
        )
        return PipelineModel([*scaling.stages, perceptron.fit(both)])

    curve: list[dict] = []
    best: PipelineModel | None = None
    for number in range(1, int(params["max_iter"]) + 1):
        ends = rows.mapInPandas(_one_pass(flat, layers, float(params["lr"])), "part int, weights array<double>, n long")
        flat = _mean_weights(ends)
        if check is None:
            continue
        model = with_weights(flat)
        auc = roc_auc(probabilities(model, check, [LABEL]), []).first()["auc"]
        if auc is None:
            raise ValueError("the rows that training is checked on lack a class")
        top = max((c["auc"] for c in curve), default=-1.0)
        curve.append({"pass": number, "auc": auc, "kept": auc > top})
        if auc > top:
            best = model
            for earlier in curve[:-1]:
                earlier["kept"] = False
        elif number - next(c["pass"] for c in curve if c["kept"]) >= patience:
            break
    return best or with_weights(flat), curve


def fit(kind: str, params: dict, rows: DataFrame, scale_pos_weight: float | None = None, seed: int = SEED) -> PipelineModel:
    """Fit a pipeline on rows with the seven features and the label."""
    rows = rows.select(*FEATURES, LABEL)
    if kind == "boosted_trees":
        return fit_trees(params, rows, scale_pos_weight, seed)
    return fit_neural(params, _labelled(in_fixed_order(rows)), seed)[0]


def probabilities(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Score rows: ``keep`` columns plus ``fraud_probability`` in [0, 1]."""
    scored = model.transform(rows.select(*dict.fromkeys([*keep, *FEATURES])))
    return scored.select(*keep, vector_to_array("probability")[1].alias("fraud_probability"))


def fold_scores(
    kind: str, params: dict, rows: DataFrame, k: int, scale_pos_weight: float | None = None,
    seed: int = SEED, parallelism: int = 4,
) -> list[dict]:
    """Fit on k - 1 folds and score the other, for every fold; one dict per fold.

    Folds are fitted concurrently from driver threads; each fit is itself a
    distributed job.  Every fit row is scored exactly once.
    """

    def one(f: int) -> dict:
        model = fit(kind, params, rows.filter(F.col("fold") != f), scale_pos_weight, seed)
        held = rows.filter(F.col("fold") == f)
        auc = roc_auc(probabilities(model, held, [LABEL]), []).first()
        return {"fold": f, "n_rows": auc["n_pos"] + auc["n_neg"], "n_pos": auc["n_pos"], "auc": auc["auc"]}

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, k))) as pool:
        return list(pool.map(one, range(k)))


def mean_auc(folds: list[dict]) -> float | None:
    values = [f["auc"] for f in folds if f["auc"] is not None]
    return float(np.mean(values)) if values else None


def draw_tree_params(n_trials: int, seed: int = SEED) -> list[dict]:
    """Seeded random search over the boosted-tree ranges; the same seed repeats the trials."""
    rng = np.random.RandomState(seed)
    trials = []
    for _ in range(n_trials):
        trials.append(
            {
                "n_estimators": int(rng.randint(100, 601)),
                "max_depth": int(rng.randint(3, 11)),
                "learning_rate": float(np.exp(rng.uniform(np.log(0.01), np.log(0.3)))),
                "subsample": float(rng.uniform(0.6, 1.0)),
                "colsample_bytree": float(rng.uniform(0.6, 1.0)),
                "min_child_weight": int(rng.randint(1, 11)),
                "gamma": float(rng.uniform(0.0, 0.001)),
            }
        )
    return trials


def draw_neural_params(n_trials: int, seed: int = SEED, max_iter: int = 1) -> list[dict]:
    rng = np.random.RandomState(seed)
    return [
        {
            "hidden_1": int(rng.randint(8, 65)),
            "hidden_2": int(rng.randint(8, 65)),
            "lr": float(np.exp(rng.uniform(np.log(0.001), np.log(0.05)))),
            "max_iter": max_iter,
        }
        for _ in range(n_trials)
    ]


def params_json(params: dict) -> str:
    return json.dumps(params, sort_keys=False)

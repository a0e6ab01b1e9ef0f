"""Jobs that train, tune, explain, save and score the fraud models.

Training data follows the pipeline's fixed recipe: usable train-split rows
with all seven features, a stratified 10% sample, then a stratified 80/20
fit/test split (seed 42).  The sampled parts are small, so they are
checkpointed once (cutting the long ranking lineage) and every fit reads the
checkpoint.  Only parameters, metrics and per-fold summaries reach the driver.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from riskweave.context import new_work_path, shared_dir
from riskweave.functions.calendar import FEATURES, all_features_usable
from riskweave.models import training as tr
from riskweave.operators import evaluation as ev
from riskweave.operators.ranking import with_position
from riskweave.operators.splits import drift_rows, feature_rows, training_rows, usable_transactions
from riskweave.operators.stratify import class_weight as weight_of, hash_key, stratified_folds
from riskweave.plans.sampling import model_rows, parts_from
from riskweave.sources.bundle import Bundle, load_bundle, save_bundle
from riskweave.sources.tables import load_table

SEED = 42
KEEP = ["TRANSACTION_ID", "TX_FRAUD"]


def training_parts(spark: SparkSession, data_dir: str, ci_only: bool = False) -> DataFrame:
    """Sampled fit/test rows, checkpointed to the shared folder."""
    shared_dir(spark)
    train = training_rows(model_rows(spark, data_dir))
    if ci_only:
        train = train.filter(F.col("in_ci"))
    return parts_from(train, SEED).checkpoint()


def _scale_pos_weight(fit_rows: DataFrame) -> float | None:
    return weight_of(fit_rows).first()["scale_pos_weight"]


def _drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift_rows(model_rows(spark, data_dir))


def _fit_trees(parts: DataFrame, params: dict | None = None):
    fit_rows = parts.filter(F.col("part") == "fit")
    return tr.fit("boosted_trees", params or tr.TREE_DEFAULTS, fit_rows, _scale_pos_weight(fit_rows))


def _checked_neural(parts: DataFrame, params: dict | None = None) -> tuple[PipelineModel, list[dict]]:
    """The network with the weights of the pass that did best on the test part, and all passes."""
    rows = {part: parts.filter(F.col("part") == part).select(*FEATURES, "TX_FRAUD") for part in ("fit", "test")}
    if rows["fit"].select("TX_FRAUD").distinct().count() < 2:
        raise ValueError("the fit part lacks a class")
    data = tr.in_fixed_order(rows["fit"]).withColumn("label", F.col("TX_FRAUD").cast("double"))
    return tr.fit_neural(params or tr.NEURAL_DEFAULTS, data, SEED, check=rows["test"])


def _fit_neural(parts: DataFrame, params: dict | None = None) -> PipelineModel:
    return _checked_neural(parts, params)[0]


def neural_training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the network on the test part after each training pass, and which pass is kept."""
    _, curve = _checked_neural(training_parts(spark, data_dir))
    return spark.createDataFrame([(c["pass"], c["auc"], c["kept"]) for c in curve], "pass int, auc double, kept boolean")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit class-weighted boosted trees on the fit part and score the drift rows."""
    model = _fit_trees(training_parts(spark, data_dir))
    return tr.probabilities(model, _drift(spark, data_dir), KEEP)


def train_neural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the unweighted perceptron on the fit part and score the drift rows."""
    model = _fit_neural(training_parts(spark, data_dir))
    return tr.probabilities(model, _drift(spark, data_dir), KEEP)


FOLD_SCHEMA = StructType(
    [
        StructField("fold", IntegerType()),
        StructField("n_rows", LongType()),
        StructField("n_pos", LongType()),
        StructField("auc", DoubleType()),
    ]
)


def _folded(parts: DataFrame, k: int) -> DataFrame:
    fit_rows = parts.filter(F.col("part") == "fit")
    return stratified_folds(fit_rows, k).checkpoint()


def cross_validate(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per-fold AUC of one boosted-tree parameter set under stratified k-fold cross-validation."""
    parts = training_parts(spark, data_dir)
    folded = _folded(parts, k)
    scale = _scale_pos_weight(parts.filter(F.col("part") == "fit"))
    folds = tr.fold_scores("boosted_trees", tr.TREE_DEFAULTS, folded, k, scale)
    return spark.createDataFrame([(f["fold"], f["n_rows"], f["n_pos"], f["auc"]) for f in folds], FOLD_SCHEMA)


TRIAL_SCHEMA = StructType(
    [
        StructField("trial", IntegerType()),
        StructField("params", StringType()),
        StructField("cv_roc_auc", DoubleType()),
        StructField("is_best", BooleanType()),
    ]
)


def search(kind: str, trials: list[dict], folded: DataFrame, k: int, scale: float | None, parallelism: int = 8) -> list[dict]:
    """Cross-validate every trial; all (trial, fold) fits share one pool of driver threads."""

    def one(job: tuple[int, int]) -> tuple[int, dict]:
        t, f = job
        model = tr.fit(kind, trials[t], folded.filter(F.col("fold") != f), scale)
        auc = ev.roc_auc(tr.probabilities(model, folded.filter(F.col("fold") == f), [tr.LABEL]), []).first()
        return t, {"fold": f, "auc": auc["auc"], "n_rows": auc["n_pos"] + auc["n_neg"], "n_pos": auc["n_pos"]}

    jobs = [(t, f) for t in range(len(trials)) for f in range(k)]
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(jobs)))) as pool:
        done = list(pool.map(one, jobs))
    results = []
    for t, params in enumerate(trials):
        folds = [d for tt, d in done if tt == t]
        results.append({"trial": t, "params": params, "folds": folds, "cv_roc_auc": tr.mean_auc(folds)})
    best = _best(results)
    for r in results:
        r["is_best"] = r["trial"] == best["trial"]
    return results


def _best(results: list[dict]) -> dict:
    scored = [r for r in results if r["cv_roc_auc"] is not None]
    if not scored:
        return results[0]
    return max(scored, key=lambda r: (r["cv_roc_auc"], -r["trial"]))


def tune(spark: SparkSession, data_dir: str, n_trials: int = 5, k: int = 5) -> DataFrame:
    """Seeded random search over boosted-tree parameters, each trial cross-validated."""
    parts = training_parts(spark, data_dir)
    folded = _folded(parts, k)
    scale = _scale_pos_weight(parts.filter(F.col("part") == "fit"))
    results = search("boosted_trees", tr.draw_tree_params(n_trials, SEED), folded, k, scale)
    rows = [(r["trial"], tr.params_json(r["params"]), r["cv_roc_auc"], r["is_best"]) for r in results]
    return spark.createDataFrame(rows, TRIAL_SCHEMA)


def split_importance(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """Features ranked by how many tree nodes split on them, with their share of split gain."""
    model = _fit_trees(training_parts(spark, data_dir))
    path = new_work_path(spark, "tree-model")
    model.write().overwrite().save(path)
    nodes = spark.read.parquet(f"{path}/stages/{len(model.stages) - 1}_{model.stages[-1].uid}/data")
    internal = nodes.filter(F.col("nodeData.leftChild") >= 0).select(
        F.col("nodeData.split.featureIndex").alias("idx"), F.col("nodeData.gain").alias("gain")
    )
    names = F.array(*[F.lit(f) for f in FEATURES])
    per_feature = internal.groupBy("idx").agg(F.count(F.lit(1)).alias("splits"), F.sum("gain").alias("_g"))
    total = per_feature.agg(F.sum("_g").alias("_total"))
    # At most one row per model feature, so one task may rank them.
    ranked = per_feature.withColumn("_r", F.row_number().over(Window.orderBy(F.desc("splits"), "idx")) - 1)
    joined = ranked.withColumn("_k", F.lit(1)).join(F.broadcast(total.withColumn("_k", F.lit(1))), "_k")
    return joined.filter(F.col("_r") < top).select(
        F.element_at(names, F.col("idx") + 1).alias("feature"),
        F.col("splits").cast("long"),
        (F.col("_g") / F.col("_total")).alias("gain"),
        (F.col("_r") + 1).cast("int").alias("rank"),
    )


def permuted_rows(rows: DataFrame, features: list[str] = FEATURES, seed: int = SEED) -> DataFrame:
    """For each feature, ``rows`` with its values shuffled among them; ``permuted`` names the feature.

    Rows are numbered once, in the order of a seeded hash.  A feature's row ``i`` then
    takes the value of row ``(a * i + b) mod n``, with its own ``a`` and ``b`` drawn from
    the seed and ``a`` coprime to ``n``, so that every value is used once.
    """
    hashed = rows.withColumn("_h", hash_key("TRANSACTION_ID", seed, "permute"))
    numbered = with_position(hashed, ["_h", "TRANSACTION_ID"], out="_i").drop("_h")
    n, draws, variants = rows.count(), np.random.default_rng(seed), []
    for feature in features:
        step = next(a for a in iter(lambda: int(draws.integers(1, n + 1)), None) if math.gcd(a, n) == 1) if n else 1
        source = (F.col("_i").cast("decimal(19,0)") * step + int(draws.integers(n + 1))) % max(n, 1)
        values = numbered.select(F.col("_i").alias("_from"), F.col(feature).alias("_v"))
        moved = numbered.withColumn("_from", source.cast("long")).join(values, "_from")
        variants.append(moved.withColumn(feature, F.col("_v")).select(*rows.columns, F.lit(feature).alias("permuted")))
    return reduce(DataFrame.union, variants)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC lost on test rows when each feature is shuffled, for the perceptron; rank 1 = largest drop."""
    parts = training_parts(spark, data_dir)
    model = _fit_neural(parts)
    test = parts.filter(F.col("part") == "test").select("TRANSACTION_ID", "TX_FRAUD", *FEATURES)
    variants = test.withColumn("permuted", F.lit(None).cast("string")).unionByName(permuted_rows(test))
    scored = tr.probabilities(model, variants, ["permuted", "TX_FRAUD"])
    aucs = ev.roc_auc(scored.withColumn("permuted", F.coalesce("permuted", F.lit("<none>"))), ["permuted"])
    base = aucs.filter(F.col("permuted") == "<none>").select(F.col("auc").alias("_base"), F.lit(1).alias("_k"))
    drops = aucs.filter(F.col("permuted") != "<none>").withColumn("_k", F.lit(1)).join(F.broadcast(base), "_k")
    order = F.array_position(F.array(*[F.lit(f) for f in FEATURES]), F.col("permuted"))
    drops = drops.select(F.col("permuted").alias("feature"), (F.col("_base") - F.col("auc")).alias("auc_drop"),
                         order.alias("_order"))
    rank = F.row_number().over(Window.orderBy(F.desc("auc_drop"), "_order"))  # one row per model feature
    return drops.select("feature", "auc_drop", rank.cast("int").alias("rank"))


def _test_threshold(model, parts: DataFrame) -> dict:
    """F1-best threshold on the test part (ties to the lowest), with test precision and recall."""
    test = parts.filter(F.col("part") == "test")
    scored = tr.probabilities(model, test, KEEP)
    best = ev.best_f1_threshold(ev.pr_curve(scored, []), []).first()
    if best is None:
        raise ValueError("the test part holds no fraud rows; no threshold can be chosen")
    return best.asDict()


def trained_bundle(spark: SparkSession, data_dir: str, kind: str = "boosted_trees") -> tuple[Bundle, DataFrame]:
    parts = training_parts(spark, data_dir)
    model = _fit_trees(parts) if kind == "boosted_trees" else _fit_neural(parts)
    chosen = _test_threshold(model, parts)
    return Bundle(model, float(chosen["threshold"]), list(FEATURES), kind), parts


def model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a trained model with threshold and feature order, reload it in a new session, compare scores."""
    bundle, _ = trained_bundle(spark, data_dir)
    path = new_work_path(spark, "bundle")
    save_bundle(spark, bundle, path)
    save_bundle(spark, bundle, path)
    other = spark.newSession()
    loaded = load_bundle(other, path)
    if loaded.decision_threshold != bundle.decision_threshold:
        raise AssertionError("loaded threshold differs from the saved one")
    drift = _drift(spark, data_dir)
    before = tr.probabilities(bundle.model, drift, ["TRANSACTION_ID"]).withColumnRenamed("fraud_probability", "probability_before")
    after = tr.probabilities(loaded.model, drift, ["TRANSACTION_ID"]).withColumnRenamed("fraud_probability", "probability_after")
    return before.join(after, "TRANSACTION_ID").withColumn("decision_threshold", F.lit(loaded.decision_threshold))


def score_with_bundle(bundle: Bundle, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Append probability, decision (probability >= threshold) and the threshold used."""
    scored = tr.probabilities(bundle.model, rows, keep)
    t = F.lit(bundle.decision_threshold)
    return scored.withColumns(
        {"fraud_prediction": (F.col("fraud_probability") >= t).cast("int"), "decision_threshold": t}
    )


def score_transactions(spark: SparkSession, data_dir: str, bundle_path: str | None = None) -> DataFrame:
    """Score usable transactions with a saved bundle (loaded once) and write the scored table."""
    if bundle_path is None:
        bundle, _ = trained_bundle(spark, data_dir)
        bundle_path = new_work_path(spark, "bundle")
        save_bundle(spark, bundle, bundle_path)
    bundle = load_bundle(spark, bundle_path)
    rows = feature_rows(usable_transactions(load_table(spark, data_dir, "transactions"))).filter(all_features_usable())
    scored = score_with_bundle(bundle, rows, ["TRANSACTION_ID"])
    out = new_work_path(spark, "scored")
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("TRANSACTION_ID", "fraud_probability", "fraud_prediction", "decision_threshold")


def evaluate_drift_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and confusion metrics of a saved bundle on the later drift split, at its stored threshold."""
    bundle, _ = trained_bundle(spark, data_dir)
    path = new_work_path(spark, "bundle")
    save_bundle(spark, bundle, path)
    bundle = load_bundle(spark, path)
    scored = tr.probabilities(bundle.model, _drift(spark, data_dir), KEEP)
    auc = ev.roc_auc(scored, []).withColumn("_k", F.lit(1))
    conf = ev.confusion_at(scored, F.lit(bundle.decision_threshold), []).withColumn("_k", F.lit(1))
    return auc.join(conf, "_k").select(
        (F.col("n_pos") + F.col("n_neg")).alias("n_rows"), "n_pos", "auc",
        F.lit(bundle.decision_threshold).alias("decision_threshold"),
        "tp", "fp", "fn", "tn", "precision", "recall", "f1",
    )


PRESET_SCHEMA = StructType(
    [
        StructField("preset", StringType()),
        StructField("n_fit", LongType()),
        StructField("n_test", LongType()),
        StructField("n_fit_fraud", LongType()),
        StructField("n_test_fraud", LongType()),
        StructField("best_params", StringType()),
        StructField("best_cv_auc", DoubleType()),
        StructField("decision_threshold", DoubleType()),
        StructField("test_f1", DoubleType()),
        StructField("test_precision", DoubleType()),
        StructField("test_recall", DoubleType()),
    ]
)


def run_preset(spark: SparkSession, data_dir: str, preset: str, out_dir: str | None = None) -> DataFrame:
    """Sample, split, tune with cross-validation, refit on fit, pick the F1-best test threshold, save.

    ``full`` and ``ci`` tune boosted trees (5 trials x 5 folds; ``ci`` uses the
    earliest tenth of the train split); ``neural`` tunes the perceptron
    (1 trial x 3 folds at one pass per fold fit, refit with up to five).  Every
    trial, the bundle and the report are written under ``out_dir``.
    """
    kind = "neural" if preset == "neural" else "boosted_trees"
    parts = training_parts(spark, data_dir, ci_only=(preset == "ci"))
    k = 3 if kind == "neural" else 5
    folded = _folded(parts, k)
    fit_rows = parts.filter(F.col("part") == "fit")
    scale = _scale_pos_weight(fit_rows) if kind == "boosted_trees" else None
    trials = tr.draw_neural_params(1, SEED, max_iter=1) if kind == "neural" else tr.draw_tree_params(5, SEED)
    results = search(kind, trials, folded, k, scale)
    best = _best(results)
    final_params = dict(best["params"], max_iter=5) if kind == "neural" else best["params"]
    model = tr.fit(kind, final_params, fit_rows, scale)
    chosen = _test_threshold(model, parts)

    out = out_dir or new_work_path(spark, f"run-{preset}")
    trial_rows = [(r["trial"], tr.params_json(r["params"]), r["cv_roc_auc"], r["is_best"]) for r in results]
    spark.createDataFrame(trial_rows, TRIAL_SCHEMA).write.mode("overwrite").parquet(f"{out}/trials")
    save_bundle(spark, Bundle(model, float(chosen["threshold"]), list(FEATURES), kind), f"{out}/bundle")

    sizes = parts.groupBy().agg(
        F.count_if(F.col("part") == "fit").alias("n_fit"),
        F.count_if(F.col("part") == "test").alias("n_test"),
        F.count_if((F.col("part") == "fit") & (F.col("TX_FRAUD") == 1)).alias("n_fit_fraud"),
        F.count_if((F.col("part") == "test") & (F.col("TX_FRAUD") == 1)).alias("n_test_fraud"),
    ).first()
    row = (
        preset, sizes["n_fit"], sizes["n_test"], sizes["n_fit_fraud"], sizes["n_test_fraud"],
        tr.params_json(final_params), best["cv_roc_auc"], float(chosen["threshold"]), float(chosen["f1"]),
        float(chosen["precision"]), float(chosen["recall"]),
    )
    report = spark.createDataFrame([row], PRESET_SCHEMA)
    report.write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def train_full_preset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The production boosted-tree run on the whole train split."""
    return run_preset(spark, data_dir, "full")


def train_ci_preset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quick CI run on the earliest tenth of the train split."""
    return run_preset(spark, data_dir, "ci")


def train_neural_preset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neural-network alternative: one trial over three folds, then a refit."""
    return run_preset(spark, data_dir, "neural")

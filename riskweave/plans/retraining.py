"""Jobs that retrain the model on recent transactions and release it if that helps."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.context import new_work_path, written
from riskweave.functions.calendar import FEATURES, all_features_usable
from riskweave.models import training as tr
from riskweave.operators import evaluation as ev
from riskweave.operators.drift import exact_quantiles, long_values, train_baseline
from riskweave.operators.splits import feature_rows, split_by_time
from riskweave.operators.stratify import class_weight
from riskweave.sources.bundle import Bundle, load_bundle, released_baseline, save_bundle
from riskweave.sources.tables import load_table

RECENT_SHARE = 0.5


def retraining_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable transactions with all features and their ``period``: train, recent or latest.

    Recent is the first half of the drift split by count, latest the rest.
    """
    split = split_by_time(load_table(spark, data_dir, "transactions"))
    drift = split.filter(F.col("split") == "drift").drop("split", "in_ci")
    n = drift.count()
    # The later half is found like the drift split itself; half a row more keeps rounding from losing one.
    halves = split_by_time(drift, drift_ratio=(n - math.floor(n * RECENT_SHARE) + 0.5) / n if n else 0.0)
    later = halves.withColumn("period", F.when(F.col("split") == "train", F.lit("recent")).otherwise(F.lit("latest")))
    train = split.filter(F.col("split") == "train").withColumn("period", F.lit("train"))
    rows = train.unionByName(later)
    return feature_rows(rows.withColumn("split", F.col("period"))).filter(all_features_usable()).withColumnRenamed("split", "period")


def _candidates(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, tuple[PipelineModel, DataFrame, DataFrame]]]:
    """The latest rows, and by name each model with its fitted rows and its scores of the latest ones."""
    rows = written(retraining_rows(spark, data_dir).select("period", "TX_FRAUD", *FEATURES), "retraining-rows")
    latest = rows.filter(F.col("period") == "latest")

    def fitted_model(name: str, periods: list[str]) -> tuple[PipelineModel, DataFrame, DataFrame]:
        fitted = rows.filter(F.col("period").isin(periods))
        weight = class_weight(fitted).first()
        if not weight["n_pos"] or not weight["n_neg"]:
            raise ValueError(f"the rows to fit the {name} model on lack a class")
        model = tr.fit("boosted_trees", tr.TREE_DEFAULTS, fitted, weight["scale_pos_weight"])
        return model, fitted, written(tr.probabilities(model, latest, ["TX_FRAUD"]), f"{name}-scores")

    periods = {"current": ["train"], "retrained": ["train", "recent"]}
    with ThreadPoolExecutor(max_workers=len(periods)) as pool:  # fits have many short jobs that leave cores free
        return latest, dict(zip(periods, pool.map(fitted_model, periods, periods.values())))


def retrain_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC on the latest transactions of the current model and of one also fitted on recent ones."""
    _, models = _candidates(spark, data_dir)
    rows = []
    for name, (_, fitted, scores) in models.items():
        counts, auc = class_weight(fitted).first(), ev.roc_auc(scores, []).first()
        n_pos, n_neg = auc["n_pos"] or 0, auc["n_neg"] or 0
        rows.append((name, counts["n_neg"] + counts["n_pos"], counts["n_pos"], n_pos + n_neg, n_pos, auc["auc"]))
    return spark.createDataFrame(rows, "model string, n_fit long, n_fit_fraud long, n_eval long, n_eval_fraud long, auc double")


def release(spark: SparkSession, model: PipelineModel, fitted: DataFrame, threshold: float | None, path: str) -> None:
    """Put a model in use with its threshold and the baseline of its fitted rows, all in one step."""
    values = long_values(fitted, [])
    baseline = train_baseline(values).join(exact_quantiles(values), "feature", "left")
    save_bundle(spark, Bundle(model, threshold, list(FEATURES), "boosted_trees"), path, baseline)


def release_retrained_model(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Release the current model, then the retrained one if it does better on the latest transactions."""
    _, models = _candidates(spark, data_dir)
    path = path or new_work_path(spark, "releases")
    rows, best = [], None
    for name, (model, fitted, scores) in models.items():
        auc = ev.roc_auc(scores, []).first()["auc"]
        chosen = ev.best_f1_threshold(ev.pr_curve(scores, []), []).first()
        threshold = chosen["threshold"] if chosen else None
        released = name == "current" or (auc is not None and best is not None and auc > best)
        if released:
            release(spark, model, fitted, threshold, path)
            best, in_use = auc, name
        rows.append((name, auc, threshold, released))
    served = load_bundle(spark.newSession(), path)
    if served.decision_threshold != dict((r[0], r[2]) for r in rows)[in_use] or released_baseline(spark, served).count() != len(FEATURES):
        raise RuntimeError(f"the release under {path} is not the one just made")
    return spark.createDataFrame([(*r, r[0] == in_use) for r in rows], "model string, auc double, decision_threshold double, released boolean, in_use boolean")

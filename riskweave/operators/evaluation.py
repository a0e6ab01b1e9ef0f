"""Evaluation of (label, probability) tables: AUC, precision-recall curves, thresholds.

Every function takes a DataFrame with a 0/1 label column, a score column and
optional group columns (run, split, trial, fold ...) and returns one row per
group or per group and distinct score.  Rows are first collapsed to distinct
(group, score) with positive and negative counts, so tied scores cost one row;
running sums over the collapsed table use the bucketed helper in
:mod:`riskweave.operators.ranking`, never a single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.context import written
from riskweave.operators.ranking import desc, join_on_keys, running_totals

F1_EPS = 1e-8


def usable_scores(df: DataFrame, score: str = "fraud_probability") -> DataFrame:
    """Distinct rows whose score is neither null nor NaN."""
    return df.dropDuplicates().filter(F.col(score).isNotNull() & ~F.isnan(score))


def score_counts(df: DataFrame, group_cols: Sequence[str], label: str, score: str) -> DataFrame:
    """Positive and negative rows of each distinct score, written once because ranking reads them several times."""
    counts = df.groupBy(*group_cols, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )
    return written(counts, "score-counts")


def roc_auc(
    df: DataFrame, group_cols: Sequence[str] = (), label: str = "TX_FRAUD", score: str = "fraud_probability",
    broadcast_offsets: bool = True,
) -> DataFrame:
    """Exact AUC per group: share of (positive, negative) pairs ranked right, ties half.

    Computed over every distinct score as ``sum(pos * (neg_below + neg / 2)) / (P * N)``;
    null when a class is absent.  Output: group, n_pos, n_neg, auc.
    """
    group_cols = list(group_cols)
    counts = score_counts(df, group_cols, label, score)
    cum = running_totals(counts, ["score"], ["neg"], group_cols, prefix="below_", inclusive=False,
                         broadcast_offsets=broadcast_offsets)
    agg = cum.groupBy(*group_cols).agg(
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos").cast("double") * (F.col("below_neg") + F.col("neg") / 2.0)).alias("_u"),
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return agg.select(*group_cols, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"), auc.alias("auc"))


def pr_curve(
    df: DataFrame, group_cols: Sequence[str] = (), label: str = "TX_FRAUD", score: str = "fraud_probability"
) -> DataFrame:
    """Precision, recall and F1 at every distinct score ``s`` (score >= s predicted fraud).

    ``f1 = 2PR / (P + R + 1e-8)``; recall and F1 are null for a group without
    positives.  No extra point beyond the highest score is emitted.
    """
    group_cols = list(group_cols)
    counts = score_counts(df, group_cols, label, score)
    cum = running_totals(counts, [desc("score")], ["pos", "neg"], group_cols, prefix="cum_")
    positives = cum.groupBy(*group_cols).agg(F.sum("pos").alias("_p"))
    with_p = join_on_keys(cum, positives, group_cols, broadcast=False)
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    precision = tp / (tp + fp)
    recall = F.when(F.col("_p") > 0, tp / F.col("_p"))
    return with_p.select(
        *group_cols,
        F.col("score").alias("threshold"),
        tp.cast("long").alias("tp"),
        fp.cast("long").alias("fp"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1_score(precision, recall).alias("f1"),
        F.col("_p").alias("positives"),
    )


def f1_score(precision: Column, recall: Column, eps: float = F1_EPS) -> Column:
    return 2 * precision * recall / (precision + recall + F.lit(eps))


def best_f1_threshold(curve: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group, the threshold with the highest F1; equal F1 goes to the lowest threshold.

    Groups without positives give no row.
    """
    best = F.max(F.struct(F.col("f1"), (-F.col("threshold")).alias("neg_t"), "threshold", "tp", "fp", "precision", "recall"))
    return (
        curve.filter(F.col("positives") > 0)
        .groupBy(*group_cols)
        .agg(best.alias("b"))
        .select(*group_cols, "b.threshold", "b.f1", "b.tp", "b.fp", "b.precision", "b.recall")
    )


def confusion_at(
    df: DataFrame, threshold: Column, group_cols: Sequence[str] = (), label: str = "TX_FRAUD", score: str = "fraud_probability"
) -> DataFrame:
    """Confusion counts, precision, recall and F1 per group at a threshold (score >= t is fraud).

    precision is 0 when nothing is predicted fraud, recall null without
    positives, F1 ``2PR / (P + R)`` and 0 when both are 0.
    """
    pred = F.col(score) >= threshold
    pos = F.col(label) == 1
    agg = df.groupBy(*group_cols).agg(
        F.count_if(pred & pos).alias("tp"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"),
        F.count_if(~pred & ~pos).alias("tn"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(F.lit(0.0))
    recall = F.when(tp + fn > 0, tp / (tp + fn))
    f1 = F.when((precision + recall) > 0, 2 * precision * recall / (precision + recall)).when(
        recall.isNotNull(), F.lit(0.0)
    )
    return agg.withColumns({"precision": precision, "recall": recall, "f1": f1})


def mean_fold_auc(fold_auc: DataFrame, trial_cols: Sequence[str]) -> DataFrame:
    """Unweighted mean of non-null fold AUCs per trial, with the number of such folds."""
    return fold_auc.groupBy(*trial_cols).agg(
        F.count("auc").cast("int").alias("n_folds"),
        F.avg("auc").alias("cv_roc_auc"),
    )


def best_trial(trials: DataFrame, run_cols: Sequence[str], trial: str = "trial") -> DataFrame:
    """Highest ``cv_roc_auc`` per run; equal values go to the lowest trial number."""
    best = F.max(F.struct(F.col("cv_roc_auc"), (-F.col(trial)).alias("neg_trial"), F.col(trial).alias("t")))
    return (
        trials.filter(F.col("cv_roc_auc").isNotNull())
        .groupBy(*run_cols)
        .agg(best.alias("b"))
        .select(*run_cols, F.col("b.t").alias("best_trial"), F.col("b.cv_roc_auc").alias("best_cv_auc"))
    )

"""Jobs that evaluate logged model probabilities (``model_outputs``) per run.

They rebuild what a training run reports -- fold and trial AUCs, the best
trial, the F1-best threshold on test, confusion metrics at the stored
threshold -- from the logged probabilities alone, so runs can be audited and
compared without refitting anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators import evaluation as ev
from riskweave.sources.tables import load_table

HELD_OUT = ("test", "drift")


def scored_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct logged rows whose probability is neither null nor NaN."""
    return ev.usable_scores(load_table(spark, data_dir, "model_outputs"))


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "model_runs")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC per run on its held-out test rows and its later drift rows."""
    rows = scored_outputs(spark, data_dir).filter(F.col("split").isin(*HELD_OUT))
    return ev.roc_auc(rows, ["run_id", "split"]).select("run_id", "split", "n_pos", "n_neg", "auc")


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 at every distinct probability, per run and held-out split."""
    rows = scored_outputs(spark, data_dir).filter(F.col("split").isin(*HELD_OUT))
    return ev.pr_curve(rows, ["run_id", "split"]).select(
        "run_id", "split", "threshold", "tp", "fp", "precision", "recall", "f1"
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The F1-best threshold per run and held-out split; ties go to the lowest threshold."""
    rows = scored_outputs(spark, data_dir).filter(F.col("split").isin(*HELD_OUT))
    curve = ev.pr_curve(rows, ["run_id", "split"])
    return ev.best_f1_threshold(curve, ["run_id", "split"]).select("run_id", "split", "threshold", "f1", "tp", "fp")


def _with_threshold(spark: SparkSession, data_dir: str, splits: tuple[str, ...]) -> DataFrame:
    thresholds = runs(spark, data_dir).filter(F.col("decision_threshold").isNotNull()).select(
        "run_id", "decision_threshold"
    )
    rows = scored_outputs(spark, data_dir).filter(F.col("split").isin(*splits))
    return rows.join(thresholds, "run_id")


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud decisions for each run's drift rows at the run's stored threshold (equal counts as fraud)."""
    rows = load_table(spark, data_dir, "model_outputs").dropDuplicates().filter(F.col("split") == "drift")
    thresholds = runs(spark, data_dir).filter(F.col("decision_threshold").isNotNull()).select(
        "run_id", "decision_threshold"
    )
    p = F.col("fraud_probability")
    decision = F.when(p.isNull() | F.isnan(p), F.lit(None)).otherwise((p >= F.col("decision_threshold")).cast("int"))
    return rows.join(thresholds, "run_id").select(
        "run_id", "TRANSACTION_ID", "fraud_probability", "decision_threshold", decision.alias("fraud_prediction")
    )


def missed_fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frauds caught and missed at each run's stored threshold, by kind of fraud, with their amounts."""
    frauds = _with_threshold(spark, data_dir, HELD_OUT).filter(F.col("TX_FRAUD") == 1)
    payments = load_table(spark, data_dir, "transactions").dropDuplicates(["TRANSACTION_ID"]).select(
        "TRANSACTION_ID", "TX_FRAUD_SCENARIO", F.coalesce(F.nanvl("TX_AMOUNT", F.lit(0.0)), F.lit(0.0)).alias("amount")
    )
    caught = F.col("fraud_probability") >= F.col("decision_threshold")
    amount = F.coalesce("amount", F.lit(0.0))
    return (
        frauds.join(payments, "TRANSACTION_ID", "left")
        .groupBy("run_id", "split", "TX_FRAUD_SCENARIO")
        .agg(
            F.count(F.lit(1)).alias("n_fraud"),
            F.count_if(caught).alias("n_caught"),
            (F.count_if(caught) / F.count(F.lit(1))).alias("recall"),
            F.sum(amount).alias("fraud_amount"),
            F.sum(F.when(caught, F.lit(0.0)).otherwise(amount)).alias("missed_amount"),
        )
    )


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision, recall and F1 at each run's stored threshold, on test and drift."""
    rows = _with_threshold(spark, data_dir, HELD_OUT)
    metrics = ev.confusion_at(rows, F.col("decision_threshold"), ["run_id", "split", "decision_threshold"])
    return metrics.select(
        "run_id", "split", "decision_threshold", "tp", "fp", "fn", "tn", "precision", "recall", "f1"
    )


def _fold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = scored_outputs(spark, data_dir).filter(F.col("split") == "cv")
    return ev.roc_auc(rows, ["run_id", "trial", "fold"])


def fold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of each cross-validation fold of each tuning trial."""
    return _fold_auc(spark, data_dir).select("run_id", "trial", "fold", "n_pos", "n_neg", "auc")


def _trial_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.mean_fold_auc(_fold_auc(spark, data_dir), ["run_id", "trial"])


def trial_cv_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated AUC per trial: the unweighted mean of its fold AUCs."""
    return _trial_auc(spark, data_dir).select("run_id", "trial", "n_folds", "cv_roc_auc")


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's best tuning trial by cross-validated AUC, ties to the earliest trial."""
    return ev.best_trial(_trial_auc(spark, data_dir), ["run_id"]).select("run_id", "best_trial", "best_cv_auc")


def run_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's report rebuilt from logs: best CV AUC, F1-best test threshold and test metrics there."""
    best = ev.best_trial(_trial_auc(spark, data_dir), ["run_id"]).select("run_id", "best_cv_auc")
    test = scored_outputs(spark, data_dir).filter(F.col("split") == "test")
    chosen = ev.best_f1_threshold(ev.pr_curve(test, ["run_id"]), ["run_id"])
    return chosen.join(best, "run_id", "left").select(
        "run_id",
        "best_cv_auc",
        F.col("threshold").alias("decision_threshold"),
        F.col("f1").alias("test_f1"),
        F.col("precision").alias("test_precision"),
        F.col("recall").alias("test_recall"),
    )


def best_run_per_preset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best run of each preset by cross-validated AUC (then earliest start, then lowest id)."""
    best = ev.best_trial(_trial_auc(spark, data_dir), ["run_id"]).select("run_id", "best_cv_auc")
    joined = runs(spark, data_dir).join(best, "run_id")
    pick = F.max(
        F.struct(
            F.col("best_cv_auc"),
            (-F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', started_at)")).alias("neg_start"),
            (-F.col("run_id")).alias("neg_run"),
            F.col("run_id").alias("r"),
            F.col("decision_threshold").alias("t"),
        )
    )
    return joined.groupBy("preset").agg(pick.alias("b")).select(
        "preset", F.col("b.r").alias("run_id"), F.col("b.best_cv_auc").alias("best_cv_auc"),
        F.col("b.t").alias("decision_threshold"),
    )


# Reference SQL (DuckDB).  AUC is the pair-share definition, computed with
# per-score counts; curves use window sums over distinct probabilities.
SCORED_CTE = """
scored AS (
  SELECT DISTINCT * FROM model_outputs WHERE fraud_probability IS NOT NULL AND NOT isnan(fraud_probability)
)
"""


def _auc_sql(where: str, keys: str) -> str:
    return f"""
per_score AS (
  SELECT {keys}, fraud_probability AS s, count(*) FILTER (WHERE TX_FRAUD = 1) AS pos,
         count(*) FILTER (WHERE TX_FRAUD = 0) AS neg
  FROM scored WHERE {where} GROUP BY {keys}, fraud_probability
),
cum AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY {keys} ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM per_score
),
auc AS (
  SELECT {keys}, sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
  FROM cum GROUP BY {keys}
)
"""


ROC_AUC_SQL = "WITH " + SCORED_CTE + "," + _auc_sql("split IN ('test', 'drift')", "run_id, split") + """
SELECT run_id, split, n_pos, n_neg, auc FROM auc
"""

FOLD_AUC_SQL = "WITH " + SCORED_CTE + "," + _auc_sql("split = 'cv'", "run_id, trial, fold") + """
SELECT run_id, trial, fold, n_pos, n_neg, auc FROM auc
"""

TRIAL_AUC_CTE = _auc_sql("split = 'cv'", "run_id, trial, fold") + """,
trials AS (SELECT run_id, trial, count(auc)::INTEGER AS n_folds, avg(auc) AS cv_roc_auc FROM auc GROUP BY run_id, trial),
best AS (
  SELECT run_id, arg_max(trial, (cv_roc_auc, -trial)) AS best_trial, max(cv_roc_auc) AS best_cv_auc
  FROM trials WHERE cv_roc_auc IS NOT NULL GROUP BY run_id
)
"""

TRIAL_CV_AUC_SQL = "WITH " + SCORED_CTE + "," + TRIAL_AUC_CTE + """
SELECT run_id, trial, n_folds, cv_roc_auc FROM trials
"""

BEST_TRIAL_SQL = "WITH " + SCORED_CTE + "," + TRIAL_AUC_CTE + """
SELECT run_id, best_trial, best_cv_auc FROM best
"""


def _curve_sql(where: str, keys: str, prefix: str = "") -> str:
    p = prefix
    return f"""
{p}per_score AS (
  SELECT {keys}, fraud_probability AS s, count(*) FILTER (WHERE TX_FRAUD = 1) AS pos,
         count(*) FILTER (WHERE TX_FRAUD = 0) AS neg
  FROM scored WHERE {where} GROUP BY {keys}, fraud_probability
),
{p}curve AS (
  SELECT {keys}, s AS threshold,
    sum(pos) OVER (PARTITION BY {keys} ORDER BY s DESC ROWS UNBOUNDED PRECEDING)::BIGINT AS tp,
    sum(neg) OVER (PARTITION BY {keys} ORDER BY s DESC ROWS UNBOUNDED PRECEDING)::BIGINT AS fp,
    sum(pos) OVER (PARTITION BY {keys}) AS positives
  FROM {p}per_score
),
{p}metrics AS (
  SELECT *, tp / (tp + fp) AS precision, CASE WHEN positives > 0 THEN tp / positives END AS recall FROM {p}curve
),
{p}scored_curve AS (SELECT *, 2 * precision * recall / (precision + recall + 1e-8) AS f1 FROM {p}metrics)
"""


PR_CURVE_SQL = "WITH " + SCORED_CTE + "," + _curve_sql("split IN ('test', 'drift')", "run_id, split") + """
SELECT run_id, split, threshold, tp, fp, precision, recall, f1 FROM scored_curve
"""

BEST_F1_THRESHOLD_SQL = "WITH " + SCORED_CTE + "," + _curve_sql("split IN ('test', 'drift')", "run_id, split") + """
SELECT run_id, split, arg_max(threshold, (f1, -threshold)) AS threshold, max(f1) AS f1,
       arg_max(tp, (f1, -threshold)) AS tp, arg_max(fp, (f1, -threshold)) AS fp
FROM scored_curve WHERE positives > 0 GROUP BY run_id, split
"""

APPLY_THRESHOLD_SQL = """
SELECT o.run_id, o.TRANSACTION_ID, o.fraud_probability, r.decision_threshold,
       CASE WHEN o.fraud_probability IS NULL OR isnan(o.fraud_probability) THEN NULL
            WHEN o.fraud_probability >= r.decision_threshold THEN 1 ELSE 0 END AS fraud_prediction
FROM (SELECT DISTINCT * FROM model_outputs WHERE split = 'drift') o
JOIN model_runs r ON r.run_id = o.run_id AND r.decision_threshold IS NOT NULL
"""

THRESHOLD_METRICS_SQL = "WITH " + SCORED_CTE + """,
counts AS (
  SELECT s.run_id, s.split, r.decision_threshold,
    count(*) FILTER (WHERE fraud_probability >= decision_threshold AND TX_FRAUD = 1) AS tp,
    count(*) FILTER (WHERE fraud_probability >= decision_threshold AND TX_FRAUD <> 1) AS fp,
    count(*) FILTER (WHERE fraud_probability < decision_threshold AND TX_FRAUD = 1) AS fn,
    count(*) FILTER (WHERE fraud_probability < decision_threshold AND TX_FRAUD <> 1) AS tn
  FROM scored s JOIN model_runs r ON r.run_id = s.run_id AND r.decision_threshold IS NOT NULL
  WHERE s.split IN ('test', 'drift') GROUP BY s.run_id, s.split, r.decision_threshold
),
m AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM counts
)
SELECT run_id, split, decision_threshold, tp, fp, fn, tn, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
            WHEN recall IS NOT NULL THEN 0.0 END AS f1
FROM m
"""

RUN_TEST_REPORT_SQL = "WITH " + SCORED_CTE + "," + TRIAL_AUC_CTE + "," + _curve_sql("split = 'test'", "run_id", "t_") + """,
chosen AS (
  SELECT run_id, arg_max(threshold, (f1, -threshold)) AS decision_threshold, max(f1) AS test_f1,
         arg_max(precision, (f1, -threshold)) AS test_precision, arg_max(recall, (f1, -threshold)) AS test_recall
  FROM t_scored_curve WHERE positives > 0 GROUP BY run_id
)
SELECT c.run_id, b.best_cv_auc, c.decision_threshold, c.test_f1, c.test_precision, c.test_recall
FROM chosen c LEFT JOIN best b ON b.run_id = c.run_id
"""

BEST_RUN_PER_PRESET_SQL = "WITH " + SCORED_CTE + "," + TRIAL_AUC_CTE + """,
joined AS (SELECT r.*, b.best_cv_auc FROM model_runs r JOIN best b ON b.run_id = r.run_id)
SELECT preset, arg_max(run_id, (best_cv_auc, -epoch_us(started_at), -run_id)) AS run_id, max(best_cv_auc) AS best_cv_auc,
       arg_max_null(decision_threshold, (best_cv_auc, -epoch_us(started_at), -run_id)) AS decision_threshold
FROM joined GROUP BY preset
"""

MISSED_FRAUD_REPORT_SQL = """
WITH frauds AS (
  SELECT o.*, r.decision_threshold FROM (SELECT DISTINCT * FROM model_outputs) o JOIN model_runs r ON r.run_id = o.run_id
  WHERE o.split IN ('test', 'drift') AND o.TX_FRAUD = 1 AND o.fraud_probability IS NOT NULL
    AND NOT isnan(o.fraud_probability) AND r.decision_threshold IS NOT NULL
),
payments AS (
  SELECT DISTINCT TRANSACTION_ID, TX_FRAUD_SCENARIO,
         CASE WHEN TX_AMOUNT IS NULL OR isnan(TX_AMOUNT) THEN 0 ELSE TX_AMOUNT END AS amount
  FROM transactions
)
SELECT run_id, split, TX_FRAUD_SCENARIO, count(*) AS n_fraud,
       count(*) FILTER (WHERE fraud_probability >= decision_threshold) AS n_caught,
       count(*) FILTER (WHERE fraud_probability >= decision_threshold) / count(*) AS recall,
       sum(coalesce(amount, 0)) AS fraud_amount,
       coalesce(sum(coalesce(amount, 0)) FILTER (WHERE fraud_probability < decision_threshold), 0) AS missed_amount
FROM frauds LEFT JOIN payments USING (TRANSACTION_ID)
GROUP BY run_id, split, TX_FRAUD_SCENARIO
"""

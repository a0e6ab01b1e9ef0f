"""Jobs that make a model's probabilities readable: calibrated values and reasons for a flag."""

from __future__ import annotations

from functools import reduce
from math import comb

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.context import new_work_path, written
from riskweave.functions.calendar import FEATURES
from riskweave.models import training as tr
from riskweave.operators.calibration import calibrate, fit_calibration
from riskweave.operators.splits import drift_rows
from riskweave.plans.evaluation import scored_outputs
from riskweave.plans.modeling import score_with_bundle, trained_bundle
from riskweave.plans.profiling import build_baseline
from riskweave.plans.sampling import model_rows
from riskweave.sources.bundle import Bundle, load_bundle, save_bundle


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's drift probabilities, corrected by what its test rows say about them.

    The sum of the corrected values estimates the number of frauds.  Runs without
    scored test rows have no rows here.
    """
    rows = scored_outputs(spark, data_dir).select("run_id", "split", "TRANSACTION_ID", "TX_FRAUD", "fraud_probability")
    rows = written(rows.filter(F.col("split").isin("test", "drift")), "scored")
    columns = ["run_id", "TRANSACTION_ID", "fraud_probability"]
    parts = [rows.limit(0).select(*columns, F.lit(None).cast("double").alias("calibrated_probability"))]
    for (run_id,) in rows.filter(F.col("split") == "test").select("run_id").distinct().orderBy("run_id").collect():  # one row per training run
        run = rows.filter(F.col("run_id") == run_id)
        model = fit_calibration(run.filter(F.col("split") == "test"))
        parts.append(calibrate(model, run.filter(F.col("split") == "drift").select(*columns)))
    return reduce(DataFrame.union, parts)


def contributions(bundle: Bundle, rows: DataFrame, typical: dict[str, float], key: str = "TRANSACTION_ID") -> DataFrame:
    """How much each feature raised or lowered the probability of each row: its Shapley value.

    A row is scored once for every set of features that keep their own values while the
    others take typical ones, 128 times for seven features.  A set's probability
    then counts for the features in it and against the others, weighted by how many
    orders of the features lead to it, and the sums are formed where the rows were scored.
    Output: one row per row and feature.
    """
    n, own = len(FEATURES), F.col("_own")
    sets = rows.select(key, F.struct(*[F.col(f).cast("double").alias(f) for f in FEATURES]).alias("_own"))
    sets = sets.withColumn("_set", F.explode(F.sequence(F.lit(0), F.lit(2**n - 1))))
    inside = {f: F.col("_set").bitwiseAND(1 << i) != 0 for i, f in enumerate(FEATURES)}
    mixed = sets.withColumns({f: F.when(inside[f], own[f]).otherwise(F.lit(float(typical[f]))) for f in FEATURES})
    scored = tr.probabilities(bundle.model, mixed, [key, "_own", "_set"])

    size, p = F.bit_count("_set"), F.col("fraud_probability")
    joined = F.array(*[F.lit(0.0 if k == 0 else 1 / (n * comb(n - 1, k - 1))) for k in range(n + 1)])
    absent = F.array(*[F.lit(0.0 if k == n else -1 / (n * comb(n - 1, k))) for k in range(n + 1)])
    sums = scored.groupBy(key, "_own").agg(
        F.max(F.when(F.col("_set") == 2**n - 1, p)).alias("fraud_probability"),
        F.max(F.when(F.col("_set") == 0, p)).alias("base_probability"),
        *[F.sum(p * F.when(inside[f], joined[size]).otherwise(absent[size])).alias(f"_sum_{f}") for f in FEATURES],
    )
    per_feature = F.array(
        *[F.struct(F.lit(f).alias("feature"), own[f].alias("value"), F.col(f"_sum_{f}").alias("contribution")) for f in FEATURES]
    )
    return sums.select(key, F.inline(per_feature), "fraud_probability", "base_probability")


def explain_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why a saved model flagged each transaction of the drift period, feature by feature.

    Contributions are measured from the median training transaction and add up to the
    difference between the row's probability and the one of that typical transaction.
    """
    bundle, _ = trained_bundle(spark, data_dir)
    path = new_work_path(spark, "bundle")
    save_bundle(spark, bundle, path)
    bundle = load_bundle(spark, path)
    typical = {r["feature"]: r["quantiles"][1] for r in build_baseline(spark, data_dir).collect()}  # one row per feature
    scored = score_with_bundle(bundle, drift_rows(model_rows(spark, data_dir)), ["TRANSACTION_ID", *FEATURES])
    flagged = written(scored.filter(F.col("fraud_prediction") == 1).select("TRANSACTION_ID", *FEATURES), "flagged")
    return contributions(bundle, flagged, typical)

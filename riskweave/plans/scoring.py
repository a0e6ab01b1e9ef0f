"""Jobs that score the request log in batch with a saved model bundle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.context import new_work_path
from riskweave.functions.calendar import whole_hour
from riskweave.plans.modeling import score_with_bundle, trained_bundle
from riskweave.plans.requests import checked_requests
from riskweave.sources.bundle import Bundle, load_bundle, save_bundle


def saved_bundle(spark: SparkSession, data_dir: str) -> str:
    """Train boosted trees on the transactions, save them as a bundle and return its folder."""
    bundle, _ = trained_bundle(spark, data_dir)
    path = new_work_path(spark, "bundle")
    save_bundle(spark, bundle, path)
    return path


def score_requests(bundle: Bundle, checked: DataFrame) -> DataFrame:
    """Probability, decision and threshold of each valid request among validated ones."""
    return score_with_bundle(bundle, checked.filter(F.col("valid")), ["request_id", "received_at"])


def score_requests_batch(spark: SparkSession, data_dir: str, bundle_path: str | None = None) -> DataFrame:
    """Every valid request of the log with its fraud probability; a retry gets its own row."""
    bundle = load_bundle(spark, bundle_path or saved_bundle(spark, data_dir))
    return score_requests(bundle, checked_requests(spark, data_dir))


def traffic_report(spark: SparkSession, data_dir: str, bundle_path: str | None = None) -> DataFrame:
    """Requests received, rejected and flagged in each clock hour, with the mean fraud probability."""
    bundle = load_bundle(spark, bundle_path or saved_bundle(spark, data_dir))
    hour = whole_hour(F.col("received_at")).alias("hour")
    checked = checked_requests(spark, data_dir)
    received = checked.groupBy(hour).agg(F.count(F.lit(1)).alias("n_requests"), F.count_if(~F.col("valid")).alias("n_rejected"))
    scored = score_requests(bundle, checked).groupBy(hour).agg(
        F.sum("fraud_prediction").alias("n_flagged"), F.avg("fraud_probability").alias("mean_probability")
    )
    return received.join(scored, "hour", "left").fillna(0, ["n_flagged"])

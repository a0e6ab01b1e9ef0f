"""Jobs that draw the stratified training sample, the fit/test split and the folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.context import written
from riskweave.operators.splits import feature_rows, training_rows
from riskweave.operators.stratify import class_weight_from_totals, stratified_folds, stratified_keep
from riskweave.plans.preparation import split_transactions

SAMPLE_HELD_OUT = 0.9
TEST_SHARE = 0.2
SEED = 42


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable transactions with split flags and the seven features."""
    return feature_rows(split_transactions(spark, data_dir))


def sample_rows(train: DataFrame, held_out: float = SAMPLE_HELD_OUT, seed: int = SEED) -> DataFrame:
    """The stratified sample, in which each class keeps its share of the rows."""
    return stratified_keep(train, held_out, seed=seed, purpose="sample").filter(F.col("kept")).drop("kept")


def fit_test_parts(sample: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """The sample with ``part`` = 'fit' (kept by the quota) or 'test' (held out)."""
    tagged = stratified_keep(sample, test_share, seed=seed, purpose="split")
    return tagged.withColumn("part", F.when(F.col("kept"), F.lit("fit")).otherwise(F.lit("test"))).drop("kept")


def parts_from(train: DataFrame, seed: int = SEED) -> DataFrame:
    """Sampled rows with their part; the small sample is written once, between the two rankings."""
    return fit_test_parts(written(sample_rows(train, seed=seed), "sample"), seed=seed)


def training_parts(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Sampled training rows (features and label) with their fit/test part."""
    return parts_from(training_rows(model_rows(spark, data_dir)), seed)


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the training rows at the same fraud ratio, exact per-class quotas, seed 42."""
    return sample_rows(training_rows(model_rows(spark, data_dir))).select("TRANSACTION_ID", "TX_FRAUD")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample split into disjoint 80% fit and 20% test parts at the same fraud ratio."""
    return training_parts(spark, data_dir).select("TRANSACTION_ID", "TX_FRAUD", "part")


def stratified_kfold(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Balanced stratified folds over the fit rows (five for trees, three for the network)."""
    fit = training_parts(spark, data_dir).filter(F.col("part") == "fit")
    return stratified_folds(fit, k).select("TRANSACTION_ID", "TX_FRAUD", "fold")


def class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fit part's negative-to-positive ratio, used to weight fraud rows.

    The quota rule fixes the classes of the fit part, so the training rows are only counted.
    """
    train = training_rows(model_rows(spark, data_dir))
    totals = train.groupBy("TX_FRAUD").agg(F.count(F.lit(1)).alias("total"))
    return class_weight_from_totals(totals, [SAMPLE_HELD_OUT, TEST_SHARE])

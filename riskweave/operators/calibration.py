"""Corrections that make logged probabilities agree with how often fraud really happens."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_calibration(rows: DataFrame, label: str = "TX_FRAUD", score: str = "fraud_probability") -> IsotonicRegressionModel:
    """The non-decreasing function of the score that lies closest to the labels, by least squares.

    Rows with equal scores are first counted together.  Spark then pools neighbours in
    every range of scores before it joins the ranges, so only the function's steps are
    brought together, whose number grows much more slowly than that of the rows.
    """
    shares = rows.groupBy(F.col(score).cast("double").alias("score")).agg(
        F.avg(F.col(label).cast("double")).alias("share"), F.count(F.lit(1)).cast("double").alias("n")
    )
    return IsotonicRegression(featuresCol="score", labelCol="share", weightCol="n", predictionCol="calibrated_probability").fit(shares)


def calibrate(model: IsotonicRegressionModel, rows: DataFrame, score: str = "fraud_probability") -> DataFrame:
    """Add ``calibrated_probability``: linear between neighbouring learned scores, level beyond the outermost."""
    return model.setFeaturesCol(score).transform(rows)

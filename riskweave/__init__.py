"""riskweave: payment-fraud analytics on Spark.

The library turns a table of card transactions into time-ordered training,
drift and CI datasets, profiles and histograms the seven model features,
measures drift with the Population Stability Index, evaluates logged model
probabilities, trains and tunes classifiers with Spark MLlib, and scores
requests in batch or with Structured Streaming.

Every public job is a function of DataFrames (or of a SparkSession and a
folder of tables) that returns a DataFrame; nothing is collected to the
driver beyond small, bounded metadata such as per-partition counts.
"""

from riskweave.functions.calendar import FEATURES

__all__ = ["FEATURES"]

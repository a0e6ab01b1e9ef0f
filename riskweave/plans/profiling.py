"""Jobs that profile features, build baselines and count histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.context import new_work_path
from riskweave.functions.calendar import FEATURES
from riskweave.operators.drift import (
    for_every_feature,
    full_bins,
    histogram as bin_counts,
    long_values,
    profile,
    profile_of_counts,
    quantiles_of_counts,
    train_baseline,
    value_counts,
)
from riskweave.operators.splits import feature_rows, usable_transactions
from riskweave.functions.calendar import with_calendar
from riskweave.plans.preparation import SPLIT_FEATURES_CTE, split_transactions
from riskweave.sources.baseline_store import load_baselines, read_feature_keyed, save_baseline, write_feature_keyed
from riskweave.sources.tables import load_table

APPROX_ACCURACY = 10_000


def split_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form (split, feature, value) of every usable transaction."""
    return long_values(feature_rows(split_transactions(spark, data_dir)), ["split"])


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample deviation and exact p10/p50/p90 per feature in the train and drift splits."""
    counted = value_counts(split_values(spark, data_dir), ["split"])
    prof = profile_of_counts(counted, ["split"]).join(quantiles_of_counts(counted, ["split"]), ["split", "feature"], "left")
    names = spark.range(1).select(
        F.explode(F.array(F.lit("train"), F.lit("drift"))).alias("split"), F.array(*[F.lit(f) for f in FEATURES]).alias("_f")
    )
    every = names.select("split", F.explode("_f").alias("feature"))  # a split without rows is reported too
    return every.join(prof, ["split", "feature"], "left").fillna(0, ["n"]).select(
        "split", "feature", "n", "mean", "std",
        F.col("quantiles")[0].alias("p10"), F.col("quantiles")[1].alias("p50"), F.col("quantiles")[2].alias("p90"),
    )


def approx_feature_profile(spark: SparkSession, data_dir: str, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Profile of every usable transaction with bounded-memory approximate percentiles."""
    usable = with_calendar(usable_transactions(load_table(spark, data_dir, "transactions")))
    prof = for_every_feature(profile(long_values(usable, []), approx_accuracy=accuracy))
    return prof.select(
        "feature", "n", "mean", "std",
        F.col("quantiles")[0].alias("p10"), F.col("quantiles")[1].alias("p50"), F.col("quantiles")[2].alias("p90"),
    )


def train_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_values(spark, data_dir).filter(F.col("split") == "train")


def build_baseline(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile the train split and store one baseline row per feature; return the stored rows."""
    counted = value_counts(train_values(spark, data_dir))
    baseline = for_every_feature(train_baseline(counted, counted=True).join(quantiles_of_counts(counted), "feature", "left"))
    out = out_dir or new_work_path(spark, "baseline")
    save_baseline(baseline, out)
    return load_baselines(spark, out).select("feature", "n", "mean", "std", "quantiles", "bins", "counts")


def baseline_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width train bins per feature with their counts, one row per bin."""
    baseline = train_baseline(train_values(spark, data_dir))
    grid = baseline.select("feature", F.posexplode("counts").alias("bin", "count"), "bins")
    return grid.select(
        "feature",
        F.col("bin").cast("int"),
        F.element_at("bins", F.col("bin") + 1).alias("lo"),
        F.element_at("bins", F.col("bin") + 2).alias("hi"),
        F.col("count").cast("long"),
    )


def stored_baseline(spark: SparkSession, data_dir: str, baseline_id: int) -> DataFrame:
    """Rows of one stored baseline version from ``feature_baselines``."""
    return load_table(spark, data_dir, "feature_baselines").filter(F.col("baseline_id") == baseline_id).dropDuplicates(
        ["baseline_id", "feature"]
    )


def histogram(spark: SparkSession, data_dir: str, baseline_id: int = 42) -> DataFrame:
    """Counts of every usable transaction's feature values in a stored baseline's bins, empty bins included."""
    edges = stored_baseline(spark, data_dir, baseline_id).filter(F.col("bins").isNotNull()).select("feature", "bins")
    usable = with_calendar(usable_transactions(load_table(spark, data_dir, "transactions")))
    counts = bin_counts(long_values(usable, []), edges)
    return full_bins(edges, counts).select("feature", "bin", "lo", "hi", "count")


def baseline_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each stored baseline as one feature-keyed object and read all of them back."""
    baselines = load_table(spark, data_dir, "feature_baselines").dropDuplicates(["baseline_id", "feature"])
    out = out_dir or new_work_path(spark, "baseline-store")
    write_feature_keyed(baselines, out)
    return read_feature_keyed(spark, out).select(
        "baseline_id", "feature", "mean", "std", "quantiles", "bins", "counts"
    )


__all__ = [
    "FEATURES",
    "approx_feature_profile",
    "baseline_histogram",
    "baseline_store",
    "build_baseline",
    "feature_profile",
    "histogram",
]


FEATURE_PROFILE_SQL = "WITH " + SPLIT_FEATURES_CTE + """
SELECT split, feature, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std,
       quantile_cont(v, 0.1) AS p10, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.9) AS p90
FROM (SELECT split, feature, CASE WHEN NOT isnan(value) THEN value END AS v FROM long)
GROUP BY split, feature
"""

TRAIN_BINS_CTE = """
train_stats AS (
  SELECT feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
         [quantile_cont(value, 0.1), quantile_cont(value, 0.5), quantile_cont(value, 0.9)] AS quantiles,
         min(value) AS lo0, max(value) AS hi0
  FROM long WHERE split = 'train' AND value IS NOT NULL AND NOT isnan(value) GROUP BY feature
),
edges AS (
  SELECT *, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
  FROM train_stats
),
bins AS (
  SELECT feature, b::INTEGER AS bin, lo + b * ((hi - lo) / 10) AS blo,
         CASE WHEN b = 9 THEN hi ELSE lo + (b + 1) * ((hi - lo) / 10) END AS bhi, lo, hi
  FROM edges, range(10) t(b)
),
train_counts AS (
  SELECT b.feature, b.bin, b.blo, b.bhi, count(l.value) AS cnt
  FROM bins b LEFT JOIN long l ON l.feature = b.feature AND l.split = 'train'
    AND l.value >= b.blo AND (l.value < b.bhi OR (b.bin = 9 AND l.value = b.bhi))
  GROUP BY b.feature, b.bin, b.blo, b.bhi
)
"""

BUILD_BASELINE_SQL = "WITH " + SPLIT_FEATURES_CTE + "," + TRAIN_BINS_CTE + """
SELECT e.feature, e.n, e.mean, e.std, e.quantiles,
       list_append(list(c.blo ORDER BY c.bin), e.hi) AS bins, list(c.cnt ORDER BY c.bin) AS counts
FROM edges e JOIN train_counts c ON c.feature = e.feature
GROUP BY e.feature, e.n, e.mean, e.std, e.quantiles, e.hi
"""

BASELINE_HISTOGRAM_SQL = "WITH " + SPLIT_FEATURES_CTE + "," + TRAIN_BINS_CTE + """
SELECT feature, bin, blo AS lo, bhi AS hi, cnt AS count FROM train_counts
"""

HISTOGRAM_SQL = """
WITH usable AS (
  SELECT DISTINCT * FROM transactions WHERE TX_DATETIME IS NOT NULL AND TX_FRAUD IS NOT NULL
),
feats AS (
  SELECT TX_AMOUNT::DOUBLE AS TX_AMOUNT, TX_TIME_SECONDS::DOUBLE AS TX_TIME_SECONDS,
    hour(TX_DATETIME)::DOUBLE AS TX_HOUR, day(TX_DATETIME)::DOUBLE AS TX_DAY,
    (isodow(TX_DATETIME) - 1)::DOUBLE AS TX_DAYOFWEEK, month(TX_DATETIME)::DOUBLE AS TX_MONTH,
    CASE WHEN isodow(TX_DATETIME) - 1 >= 5 THEN 1.0 ELSE 0.0 END AS TX_IS_WEEKEND
  FROM usable
),
long AS (
  SELECT * FROM feats UNPIVOT INCLUDE NULLS (value FOR feature IN
    (TX_AMOUNT, TX_TIME_SECONDS, TX_HOUR, TX_DAY, TX_DAYOFWEEK, TX_MONTH, TX_IS_WEEKEND))
),
base AS (SELECT DISTINCT feature, bins FROM feature_baselines WHERE baseline_id = 42 AND bins IS NOT NULL),
grid AS (
  SELECT feature, (i - 1)::INTEGER AS bin, bins[i] AS lo, bins[i + 1] AS hi, len(bins) - 1 AS nb
  FROM base, range(1, 100) t(i) WHERE i < len(bins)
)
SELECT g.feature, g.bin, g.lo, g.hi, count(l.value) AS count
FROM grid g LEFT JOIN long l ON l.feature = g.feature AND NOT isnan(l.value)
  AND l.value >= g.lo AND (l.value < g.hi OR (g.bin = g.nb - 1 AND l.value = g.hi))
GROUP BY g.feature, g.bin, g.lo, g.hi
"""

BASELINE_STORE_SQL = """
SELECT DISTINCT baseline_id, feature, mean, std, quantiles, bins, counts FROM feature_baselines
"""

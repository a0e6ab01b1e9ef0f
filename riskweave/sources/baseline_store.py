"""Feature baselines stored as one JSON object per baseline, keyed by feature.

A stored baseline is a text file holding one object::

    {"TX_AMOUNT": {"mean": ..., "std": ..., "quantiles": [...], "bins": [...], "counts": [...]}, ...}

Older baselines lack ``bins`` and ``counts``; they read back as nulls.  Many
baselines are written as one folder per ``baseline_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, MapType, StringType, StructField, StructType

from riskweave.sources.versions import in_use, publish

FEATURE_STATS = StructType(
    [
        StructField("n", LongType()),
        StructField("mean", DoubleType()),
        StructField("std", DoubleType()),
        StructField("quantiles", ArrayType(DoubleType())),
        StructField("bins", ArrayType(DoubleType())),
        StructField("counts", ArrayType(LongType())),
    ]
)

FEATURE_KEYED = MapType(StringType(), FEATURE_STATS)


def _stats(df: DataFrame) -> list:
    return [F.col(f.name).cast(f.dataType).alias(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in FEATURE_STATS.fields]


def write_feature_keyed(baselines: DataFrame, out_dir: str, id_col: str = "baseline_id") -> None:
    """Write rows (baseline id, feature, stats...) as one feature-keyed object per baseline.

    They replace what ``out_dir`` held before in one step.  The grouping collects one entry per feature of a baseline, a handful of
    rows, so no group can grow with the data.
    """
    objects = baselines.groupBy(id_col).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("feature"), F.struct(*_stats(baselines))))).alias("obj")
    )
    texts = objects.select(id_col, F.to_json("obj").alias("value"))
    publish(baselines.sparkSession, out_dir, lambda path: texts.write.partitionBy(id_col).text(path))


def read_feature_keyed(spark: SparkSession, out_dir: str, id_col: str = "baseline_id") -> DataFrame:
    """Read feature-keyed objects back into one row per (baseline id, feature)."""
    raw = spark.read.text(in_use(spark, out_dir))
    if id_col not in raw.columns:  # no baseline was written, so there is no folder to take ids from
        raw = raw.withColumn(id_col, F.lit(None))
    parsed = raw.select(F.col(id_col).cast("long").alias(id_col), F.from_json("value", FEATURE_KEYED).alias("obj"))
    return parsed.select(id_col, F.explode("obj").alias("feature", "s")).select(id_col, "feature", "s.*")


def save_baseline(baseline: DataFrame, out_dir: str) -> None:
    """Store a single baseline (one row per feature) as one feature-keyed object."""
    write_feature_keyed(baseline.withColumn("baseline_id", F.lit(0).cast("long")), out_dir)


def load_baselines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Load a baseline saved by :func:`save_baseline`: one row per feature."""
    return read_feature_keyed(spark, out_dir).drop("baseline_id")

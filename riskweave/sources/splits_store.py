"""Writing and reading the train, drift and CI datasets, one folder each."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from riskweave.sources.tables import TRANSACTIONS_SCHEMA
from riskweave.sources.versions import in_use, publish

SPLITS = ("train", "drift", "ci")
DATASETS_SCHEMA = StructType([*TRANSACTIONS_SCHEMA.fields, StructField("pos", LongType()), StructField("split", StringType())])

_log = logging.getLogger(__name__)


def write_split_datasets(datasets: DataFrame, out_dir: str) -> dict[str, int]:
    """Write rows tagged with ``split`` to one folder per dataset; returns the rows of each.

    The three folders form one version of ``out_dir`` that replaces the one before
    as a whole.  One job writes all of it and counts the rows on the way; the counts
    are logged and stored beside the datasets.
    """
    spark = datasets.sparkSession
    sizes: dict[str, int] = {}

    def write(path: str) -> None:
        seen = Observation()
        counted = datasets.observe(seen, *[F.count_if(F.col("split") == s).alias(s) for s in SPLITS])
        counted.write.partitionBy("split").parquet(f"{path}/datasets")
        sizes.update({s: seen.get[s] for s in SPLITS})
        spark.createDataFrame(list(sizes.items()), "split string, n_rows long").coalesce(1).write.json(f"{path}/sizes")

    publish(spark, out_dir, write)
    _log.info("wrote %s", ", ".join(f"{n} {s} rows" for s, n in sizes.items()))
    return sizes


def read_split_datasets(spark: SparkSession, out_dir: str) -> DataFrame:
    """The datasets in use: the source columns, ``pos`` (null where it was not written) and ``split``."""
    return spark.read.schema(DATASETS_SCHEMA).parquet(f"{in_use(spark, out_dir)}/datasets")


def split_sizes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows of each dataset in use, as reported when they were written."""
    return spark.read.schema("split string, n_rows long").json(f"{in_use(spark, out_dir)}/sizes")

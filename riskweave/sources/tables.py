"""Declared schemas of the five fraud tables and a loader by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TRANSACTIONS_SCHEMA = StructType(
    [
        StructField("TRANSACTION_ID", LongType()),
        StructField("row_index", LongType()),
        StructField("TX_DATETIME", TimestampNTZType()),
        StructField("CUSTOMER_ID", LongType()),
        StructField("TERMINAL_ID", LongType()),
        StructField("TX_AMOUNT", DoubleType()),
        StructField("TX_TIME_SECONDS", LongType()),
        StructField("TX_TIME_DAYS", LongType()),
        StructField("TX_FRAUD", IntegerType()),
        StructField("TX_FRAUD_SCENARIO", IntegerType()),
    ]
)

TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS_SCHEMA.fields]

SCORE_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        StructField("terminal_id", LongType()),
        StructField("payload", StringType()),
    ]
)

MODEL_OUTPUTS_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("trial", IntegerType()),
        StructField("fold", IntegerType()),
        StructField("split", StringType()),
        StructField("TRANSACTION_ID", LongType()),
        StructField("TX_FRAUD", IntegerType()),
        StructField("fraud_probability", DoubleType()),
        StructField("scored_at", TimestampNTZType()),
    ]
)

FEATURE_BASELINES_SCHEMA = StructType(
    [
        StructField("baseline_id", LongType()),
        StructField("feature", StringType()),
        StructField("mean", DoubleType()),
        StructField("std", DoubleType()),
        StructField("quantiles", ArrayType(DoubleType())),
        StructField("bins", ArrayType(DoubleType())),
        StructField("counts", ArrayType(LongType())),
        StructField("created_at", TimestampNTZType()),
        StructField("source_rows", LongType()),
    ]
)

MODEL_RUNS_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("preset", StringType()),
        StructField("model_kind", StringType()),
        StructField("started_at", TimestampNTZType()),
        StructField("decision_threshold", DoubleType()),
        StructField("n_trials", IntegerType()),
        StructField("n_folds", IntegerType()),
        StructField("random_state", IntegerType()),
        StructField("params", StringType()),
        StructField("feature_order", ArrayType(StringType())),
        StructField("baseline_id", LongType()),
    ]
)

SCHEMAS = {
    "transactions": TRANSACTIONS_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "model_outputs": MODEL_OUTPUTS_SCHEMA,
    "feature_baselines": FEATURE_BASELINES_SCHEMA,
    "model_runs": MODEL_RUNS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table by name from a folder of Parquet tables.

    The declared schema is applied so that the column types do not depend on
    what a writer inferred; Parquet binds columns by name, so file column order
    does not matter.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))

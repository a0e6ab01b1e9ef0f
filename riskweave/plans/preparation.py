"""Jobs that clean, order, split and write the transaction table.

Each job takes a SparkSession and the folder holding the Parquet tables and
returns a DataFrame; jobs that write datasets put them under a fresh folder in
the shared checkpoint location (see :mod:`riskweave.context`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.context import new_work_path
from riskweave.functions.calendar import FEATURES, with_calendar
from riskweave.operators.splits import (
    CI_FRACTION,
    DRIFT_RATIO,
    assign_splits,
    chronological_order as order_rows,
    quarantine,
    split_by_time,
    split_counts as count_splits,
    split_datasets,
    usable_transactions,
)
from riskweave.sources.splits_store import read_split_datasets, write_split_datasets
from riskweave.sources.tables import TRANSACTION_COLUMNS, load_table


def ordered_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable transactions with ``pos``, ``n_usable``, ``split`` and ``in_ci``."""
    return assign_splits(order_rows(load_table(spark, data_dir, "transactions")))


def split_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable transactions with ``split`` and ``in_ci``, for jobs that need no positions."""
    return split_by_time(load_table(spark, data_dir, "transactions"))


def chronological_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable transactions numbered from 0 by time, ties broken by transaction id."""
    ordered = order_rows(load_table(spark, data_dir, "transactions"))
    return ordered.select("TRANSACTION_ID", "TX_DATETIME", "pos")


def temporal_split(spark: SparkSession, data_dir: str, ratio: float = DRIFT_RATIO) -> DataFrame:
    """Each usable transaction labelled train or drift; the last floor(n * ratio) rows are drift."""
    ordered = assign_splits(order_rows(load_table(spark, data_dir, "transactions")), drift_ratio=ratio)
    return ordered.select("TRANSACTION_ID", "pos", "split")


def head_fraction(spark: SparkSession, data_dir: str, fraction: float = CI_FRACTION) -> DataFrame:
    """The earliest ``fraction`` of the train split: the small CI training subset."""
    ordered = assign_splits(order_rows(load_table(spark, data_dir, "transactions")), ci_fraction=fraction)
    return ordered.filter(F.col("in_ci")).select("TRANSACTION_ID", "pos", "TX_DATETIME", "TX_FRAUD")


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and fraud rows in the train, drift and CI datasets."""
    return count_splits(split_transactions(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, day, weekday (Monday 0), month and weekend flag of each distinct timed transaction."""
    tx = load_table(spark, data_dir, "transactions").filter(F.col("TX_DATETIME").isNotNull()).dropDuplicates(["TRANSACTION_ID"])
    return with_calendar(tx).select("TRANSACTION_ID", *FEATURES[2:])


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input: transaction key, the seven ordered features and the label."""
    usable = usable_transactions(load_table(spark, data_dir, "transactions"))
    return with_calendar(usable).select("TRANSACTION_ID", *FEATURES, "TX_FRAUD")


def quarantine_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted and rejected rows with reasons; both sides are written to their own folder."""
    checked = quarantine(load_table(spark, data_dir, "transactions"))
    out = out_dir or new_work_path(spark, "quarantine")
    checked.write.mode("overwrite").partitionBy("accepted").parquet(out)
    back = spark.read.parquet(out)
    return back.select("TRANSACTION_ID", F.col("accepted").cast("boolean"), "errors")


def prepare_splits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order, split and write the train, drift and CI datasets; return what was written.

    Rows without a time or a label go to the folder beside the datasets whose name
    ends in ``-rejected`` and join no split.  Each run replaces the datasets; how many
    rows each one got is logged and can be read with ``splits_store.split_sizes``.
    """
    tx = load_table(spark, data_dir, "transactions")
    out = out_dir or new_work_path(spark, "splits")
    unusable = tx.filter(F.col("TX_DATETIME").isNull() | F.col("TX_FRAUD").isNull())
    unusable.dropDuplicates(["TRANSACTION_ID"]).write.mode("overwrite").parquet(f"{out}-rejected")
    datasets = split_datasets(assign_splits(order_rows(tx))).select(*TRANSACTION_COLUMNS, "pos", "split")
    write_split_datasets(datasets, out)
    return read_split_datasets(spark, out).select(*TRANSACTION_COLUMNS, "pos", "split")


def write_splits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the three datasets twice to the same folders and read them back.

    The second write replaces the first, so each folder holds each row once.
    """
    datasets = split_datasets(split_transactions(spark, data_dir)).select(*TRANSACTION_COLUMNS, "split")
    out = out_dir or new_work_path(spark, "write-splits")
    for _ in range(2):
        write_split_datasets(datasets, out)
    return read_split_datasets(spark, out).select(*TRANSACTION_COLUMNS, "split")


# Reference SQL (DuckDB) over the raw tables registered as views.  The common
# part orders usable transactions and tags splits and features.
SPLIT_FEATURES_CTE = """
usable AS (
  SELECT DISTINCT * FROM transactions WHERE TX_DATETIME IS NOT NULL AND TX_FRAUD IS NOT NULL
),
ordered AS (
  SELECT *, row_number() OVER (ORDER BY TX_DATETIME, TRANSACTION_ID) - 1 AS pos,
         count(*) OVER () AS n_usable
  FROM usable
),
split AS (
  SELECT *,
    CASE WHEN pos < n_usable - floor(n_usable * 0.2::DOUBLE) THEN 'train' ELSE 'drift' END AS split,
    pos < floor((n_usable - floor(n_usable * 0.2::DOUBLE)) * 0.1::DOUBLE) AS in_ci
  FROM ordered
),
feats AS (
  SELECT TRANSACTION_ID, TX_DATETIME, pos, n_usable, split, in_ci, TX_FRAUD,
    TX_AMOUNT::DOUBLE AS TX_AMOUNT, TX_TIME_SECONDS::DOUBLE AS TX_TIME_SECONDS,
    hour(TX_DATETIME)::DOUBLE AS TX_HOUR, day(TX_DATETIME)::DOUBLE AS TX_DAY,
    (isodow(TX_DATETIME) - 1)::DOUBLE AS TX_DAYOFWEEK, month(TX_DATETIME)::DOUBLE AS TX_MONTH,
    CASE WHEN isodow(TX_DATETIME) - 1 >= 5 THEN 1.0 ELSE 0.0 END AS TX_IS_WEEKEND
  FROM split
),
long AS (
  SELECT * FROM feats UNPIVOT INCLUDE NULLS (value FOR feature IN
    (TX_AMOUNT, TX_TIME_SECONDS, TX_HOUR, TX_DAY, TX_DAYOFWEEK, TX_MONTH, TX_IS_WEEKEND))
)
"""

CHRONOLOGICAL_ORDER_SQL = "WITH " + SPLIT_FEATURES_CTE + """
SELECT TRANSACTION_ID, TX_DATETIME, pos FROM ordered
"""

TEMPORAL_SPLIT_SQL = "WITH " + SPLIT_FEATURES_CTE + """
SELECT TRANSACTION_ID, pos, split FROM split
"""

HEAD_FRACTION_SQL = "WITH " + SPLIT_FEATURES_CTE + """
SELECT TRANSACTION_ID, pos, TX_DATETIME, TX_FRAUD FROM split WHERE in_ci
"""

SPLIT_COUNTS_SQL = "WITH " + SPLIT_FEATURES_CTE + """
SELECT 'train' AS split, count(*) FILTER (WHERE split = 'train') AS n_rows,
       count(*) FILTER (WHERE split = 'train' AND TX_FRAUD = 1) AS n_fraud FROM split
UNION ALL
SELECT 'drift', count(*) FILTER (WHERE split = 'drift'), count(*) FILTER (WHERE split = 'drift' AND TX_FRAUD = 1) FROM split
UNION ALL
SELECT 'ci', count(*) FILTER (WHERE in_ci), count(*) FILTER (WHERE in_ci AND TX_FRAUD = 1) FROM split
"""

CALENDAR_FEATURES_SQL = """
SELECT TRANSACTION_ID, hour(TX_DATETIME) AS TX_HOUR, day(TX_DATETIME) AS TX_DAY,
       isodow(TX_DATETIME) - 1 AS TX_DAYOFWEEK, month(TX_DATETIME) AS TX_MONTH,
       CASE WHEN isodow(TX_DATETIME) - 1 >= 5 THEN 1 ELSE 0 END AS TX_IS_WEEKEND
FROM (SELECT DISTINCT * FROM transactions WHERE TX_DATETIME IS NOT NULL)
"""

FEATURE_TABLE_SQL = """
SELECT TRANSACTION_ID, TX_AMOUNT, TX_TIME_SECONDS, hour(TX_DATETIME) AS TX_HOUR, day(TX_DATETIME) AS TX_DAY,
       isodow(TX_DATETIME) - 1 AS TX_DAYOFWEEK, month(TX_DATETIME) AS TX_MONTH,
       CASE WHEN isodow(TX_DATETIME) - 1 >= 5 THEN 1 ELSE 0 END AS TX_IS_WEEKEND, TX_FRAUD
FROM (SELECT DISTINCT * FROM transactions WHERE TX_DATETIME IS NOT NULL AND TX_FRAUD IS NOT NULL)
"""

QUARANTINE_TRANSACTIONS_SQL = """
SELECT TRANSACTION_ID, len(errors) = 0 AS accepted, errors FROM (
  SELECT TRANSACTION_ID, list_filter([
      CASE WHEN TX_DATETIME IS NULL THEN 'null_time' END,
      CASE WHEN TX_FRAUD IS NULL THEN 'null_label' END,
      CASE WHEN TX_FRAUD IS NOT NULL AND TX_FRAUD NOT IN (0, 1) THEN 'bad_label' END], lambda x: x IS NOT NULL) AS errors
  FROM (SELECT DISTINCT * FROM transactions)
)
"""

PREPARE_SPLITS_SQL = "WITH " + SPLIT_FEATURES_CTE + """
SELECT TRANSACTION_ID, row_index, TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS,
       TX_TIME_DAYS, TX_FRAUD, TX_FRAUD_SCENARIO, pos, split FROM split
UNION ALL
SELECT TRANSACTION_ID, row_index, TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS,
       TX_TIME_DAYS, TX_FRAUD, TX_FRAUD_SCENARIO, pos, 'ci' FROM split WHERE in_ci
"""

WRITE_SPLITS_SQL = "WITH " + SPLIT_FEATURES_CTE + """
SELECT TRANSACTION_ID, row_index, TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS,
       TX_TIME_DAYS, TX_FRAUD, TX_FRAUD_SCENARIO, split FROM split
UNION ALL
SELECT TRANSACTION_ID, row_index, TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS,
       TX_TIME_DAYS, TX_FRAUD, TX_FRAUD_SCENARIO, 'ci' FROM split WHERE in_ci
"""

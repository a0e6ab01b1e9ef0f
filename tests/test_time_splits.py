"""Splits by a cut in time order, and reports on splits that hold no rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from riskweave.operators import splits
from riskweave.plans import drift, profiling
from riskweave.sources.tables import TRANSACTION_COLUMNS


def _transactions(spark, n):
    """Times tie often, a third of all rows share one second, and some rows repeat."""
    draws = random.Random(11)
    start = dt.datetime(2023, 3, 1)
    rows = [
        (i * 7 - 100, start + dt.timedelta(seconds=50_000 if i % 3 == 0 else draws.randrange(100_000), microseconds=i % 2), i % 5 % 2)
        for i in range(n)
    ]
    return spark.createDataFrame(rows + rows[:40], "TRANSACTION_ID long, TX_DATETIME timestamp_ntz, TX_FRAUD int")


@pytest.mark.parametrize("most_sorted", [10, 100_000])
@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_cut_keys_split_like_positions(spark, monkeypatch, most_sorted, zone):
    monkeypatch.setattr(splits, "MOST_SORTED", most_sorted)
    monkeypatch.setattr(splits, "RANGES", 8)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        tx = _transactions(spark, 900)
        columns = ["TRANSACTION_ID", "split", "in_ci"]
        numbered = splits.assign_splits(splits.chronological_order(tx)).select(columns)
        assert sorted(splits.split_by_time(tx).select(columns).collect()) == sorted(numbered.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("n", [0, 1, 4])
def test_few_rows_are_all_train(spark, n):
    got = splits.split_by_time(_transactions(spark, n)).collect()
    assert len(got) == n and all(r["split"] == "train" and not r["in_ci"] for r in got)


def test_reports_keep_every_feature_without_drift_rows(spark, odd, tmp_path):
    usable = spark.read.parquet(f"{odd}/transactions.parquet").dropna(subset=list(TRANSACTION_COLUMNS))
    usable.dropDuplicates(["TRANSACTION_ID"]).limit(4).write.parquet(str(tmp_path / "transactions.parquet"))
    spark.read.parquet(f"{odd}/feature_baselines.parquet").write.parquet(str(tmp_path / "feature_baselines.parquet"))
    assert drift.drift_report(spark, str(tmp_path)).filter("n = 0 and psi is not null").count() == 7
    assert drift.psi_stored_baseline(spark, str(tmp_path)).filter("n = 0 and psi is not null").count() == 7
    profile = profiling.feature_profile(spark, str(tmp_path))
    assert profile.count() == 14 and profile.filter((F.col("split") == "drift") & (F.col("n") == 0)).count() == 7

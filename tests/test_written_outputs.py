"""What jobs write beside their result, and inputs that must fail or not overflow."""

import pytest
from pyspark.sql import functions as F

from riskweave.operators.stratify import quota_table
from riskweave.functions.calendar import FEATURES
from riskweave.plans import drift, preparation, profiling, requests
from riskweave.sources import splits_store, versions
from riskweave.sources.tables import SCHEMAS, TRANSACTIONS_SCHEMA
from riskweave.sources.transactions_csv import read_transactions_csv


def test_rejected_transactions_stay_readable(spark, odd, tmp_path):
    preparation.prepare_splits(spark, odd, str(tmp_path / "splits"))
    tx = spark.read.parquet(f"{odd}/transactions.parquet")
    want = tx.filter("TX_DATETIME is null or TX_FRAUD is null").select("TRANSACTION_ID").distinct().count()
    assert want > 0 and spark.read.parquet(str(tmp_path / "splits-rejected")).count() == want


def test_rejected_requests_are_written(spark, odd, tmp_path):
    checked = requests.validate_requests(spark, odd, str(tmp_path / "rejected"))
    written = spark.read.parquet(str(tmp_path / "rejected"))
    assert written.count() == checked.filter(~F.col("valid")).count() > 0
    assert written.filter(F.size("errors") == 0).count() == 0


def test_quotas_of_very_large_classes(spark):
    totals = spark.createDataFrame([(0, 990_000_000_000), (1, 10_000_000_000)], "TX_FRAUD int, total long")
    quotas = {r["TX_FRAUD"]: r["quota"] for r in quota_table(totals, 0.9, "TX_FRAUD").collect()}
    assert quotas == {0: 99_000_000_000, 1: 1_000_000_000}


def test_csv_files_of_different_tools_are_bound_by_name(spark, odd, tmp_path):
    tx = spark.read.schema(TRANSACTIONS_SCHEMA).parquet(f"{odd}/transactions.parquet")
    text = tx.select(*[F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(c) if c == "TX_DATETIME" else F.col(c) for c in tx.columns])
    out, half = str(tmp_path / "csv files"), F.col("TRANSACTION_ID") % 2 == 0
    text.filter(half).withColumnRenamed("row_index", "Unnamed: 0").repartition(3).write.option("header", True).csv(out)
    text.filter(~half).select(*reversed(text.columns), F.lit("more, text").alias("note")).withColumnRenamed("row_index", "").write.mode("append").option("header", True).csv(out)
    found = read_transactions_csv(spark, out)
    assert found.schema == tx.schema
    assert sorted(map(repr, found.collect())) == sorted(map(repr, tx.collect()))


def test_csv_files_with_bad_text_or_missing_columns_fail(spark, tmp_path):
    names = [f.name for f in TRANSACTIONS_SCHEMA.fields]
    for header, row, message in ((names, ["1", "x"] + [""] * 8, "row_index"), (names[:-1], ["1"] * 9, "TX_FRAUD_SCENARIO"), ([*names, ""], ["1"] * 11, "repeats")):
        path = tmp_path / f"{message}.csv"
        path.write_text(",".join(header) + "\n" + ",".join(row) + "\n")
        with pytest.raises(Exception, match=message):
            read_transactions_csv(spark, str(path)).collect()


def test_a_write_that_breaks_off_leaves_the_version_before(spark, tmp_path):
    root = str(tmp_path / "out")
    write = lambda n: lambda path: spark.range(n).write.parquet(path)
    first = versions.publish(spark, root, write(3))

    def broken(path):
        write(5)(path)
        raise OSError("disk full")

    with pytest.raises(OSError):
        versions.publish(spark, root, broken)
    assert versions.in_use(spark, root) == first and spark.read.parquet(first).count() == 3
    assert spark.read.parquet(versions.publish(spark, root, write(4))).count() == 4 and spark.read.parquet(versions.in_use(spark, root)).count() == 4


def test_split_sizes_are_reported(spark, odd, tmp_path):
    written = preparation.prepare_splits(spark, odd, str(tmp_path / "splits"))
    sizes = {r["split"]: r["n_rows"] for r in splits_store.split_sizes(spark, str(tmp_path / "splits")).collect()}
    assert sizes == {r["split"]: r["count"] for r in written.groupBy("split").count().collect()} and len(sizes) == 3


def test_empty_transactions(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    folder = str(tmp_path)
    assert preparation.prepare_splits(spark, folder).count() == preparation.write_splits(spark, folder).count() == 0
    for job in (profiling.build_baseline, profiling.approx_feature_profile, drift.drift_report):
        rows = job(spark, folder).collect()
        assert {r["feature"] for r in rows} == set(FEATURES) and {r["n"] for r in rows} == {0}

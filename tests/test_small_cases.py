"""Hand-built inputs with known answers: bins, PSI, curves, calendar, validation, splits."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.functions.calendar import calendar_columns
from riskweave.functions.request_body import validate
from riskweave.functions.timestamps import parse_timestamp
from riskweave.operators import evaluation as ev
from riskweave.operators.drift import exact_quantiles, histogram, psi_from_counts
from riskweave.operators.splits import assign_splits
from riskweave.plans.drift import rolling_from_records

EDGES = [0.0, 10.0, 20.0, 30.0]
EXPECTED = [50, 30, 20]


def _baseline(spark):
    return spark.createDataFrame([("x", EDGES, EXPECTED)], "feature string, bins array<double>, counts array<bigint>")


def _values(spark, values):
    return spark.createDataFrame([("g", "x", v) for v in values], "g string, feature string, value double")


@pytest.mark.parametrize(
    "values,counts,psi",
    [
        ([5.0] * 5 + [15.0] * 3 + [25.0] * 2, [5, 3, 2], 0.0),
        ([0.0, 10.0, 20.0, 30.0], [1, 1, 2], 0.457289),
        ([-1.0, 5.0, 15.0, 31.0], [1, 1, 0], 2.623618),
        ([5.0, 5.0, 5.0], [3, 0, 0], 6.571251),
        ([40.0, 50.0, 60.0], [0, 0, 0], 12.785861),
    ],
)
def test_histogram_and_psi(spark, values, counts, psi):
    base = _baseline(spark)
    hist = histogram(_values(spark, values), base, ["g"])
    got = {r["bin"]: r["count"] for r in hist.collect() if r["bin"] >= 0}
    assert [got.get(i, 0) for i in range(3)] == counts
    row = psi_from_counts(hist, base, ["g"]).first()
    assert row["psi"] == pytest.approx(psi, abs=1e-6)
    assert row["n"] == len(values)


def test_nan_and_null_count_in_n_only(spark):
    base = _baseline(spark)
    values = spark.createDataFrame([("g", "x", 5.0), ("g", "x", float("nan")), ("g", "x", None)],
                                   "g string, feature string, value double")
    row = psi_from_counts(histogram(values, base, ["g"]), base, ["g"]).first()
    assert row["n"] == 3 and row["n_out_of_range"] == 0


def test_exact_quantiles_interpolate_between_repeated_values(spark):
    values = [3.0] * 40 + [8.5, -2.0, 1e9, 8.5, 0.0, float("nan"), None]
    got = {r["g"]: r["quantiles"] for r in exact_quantiles(_values(spark, values).union(_values(spark, [1.0, 2.0]).withColumn("g", F.lit("h"))), ["g"]).collect()}
    assert got["g"] == pytest.approx(np.quantile(values[:-2], [0.1, 0.5, 0.9]).tolist())
    assert got["h"] == pytest.approx([1.1, 1.5, 1.9])


def test_rolling_psi_windows(spark):
    base = _baseline(spark)
    values = [5.0] * 10 + [15.0] * 10 + [25.0] * 10
    cols = ["TX_AMOUNT", "TX_TIME_SECONDS", "TX_HOUR", "TX_DAY", "TX_DAYOFWEEK", "TX_MONTH", "TX_IS_WEEKEND"]
    rows = [(i + 1, len(values), v, *([None] * 6)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "record_no long, n_records long, " + ", ".join(f"{c} double" for c in cols))
    base = base.withColumn("feature", F.lit("TX_AMOUNT"))
    out = {r["checkpoint"]: r for r in rolling_from_records(df, base, "record_no", "n_records").collect()}
    assert out[10]["psi"] == pytest.approx(6.571251, abs=1e-6)
    assert out[20]["psi"] == pytest.approx(2.543380, abs=1e-6)
    assert out[30]["psi"] == pytest.approx(6.938234, abs=1e-6)
    assert [out[c]["n"] for c in (10, 20, 30)] == [10, 20, 20]


def test_rolling_psi_with_collapsed_copies_equals_expanded(spark):
    """A run of identical copies counted once with a multiplicity gives the same windows."""
    base = _baseline(spark).withColumn("feature", F.lit("TX_AMOUNT"))
    cols = ["TX_AMOUNT", "TX_TIME_SECONDS", "TX_HOUR", "TX_DAY", "TX_DAYOFWEEK", "TX_MONTH", "TX_IS_WEEKEND"]
    schema = "first long, copies long, n_records long, " + ", ".join(f"{c} double" for c in cols)
    expanded = spark.createDataFrame([(i + 1, 1, 47, 5.0 if i < 3 or i >= 40 else 25.0, *([None] * 6)) for i in range(47)], schema)
    collapsed = spark.createDataFrame(
        [(1, 3, 47, 5.0, *([None] * 6)), (4, 37, 47, 25.0, *([None] * 6)), (41, 7, 47, 5.0, *([None] * 6))], schema
    )
    a = sorted(tuple(r) for r in rolling_from_records(expanded, base, "first", "n_records", copies="copies").collect())
    b = sorted(tuple(r) for r in rolling_from_records(collapsed, base, "first", "n_records", copies="copies").collect())
    assert a == b and len(a) == 4


LABELS = [0, 0, 1, 0, 1, 0, 1, 1]
SCORES = [0.1, 0.2, 0.35, 0.4, 0.4, 0.7, 0.8, 0.9]


def _scored(spark):
    return spark.createDataFrame(list(zip(LABELS, SCORES)), "TX_FRAUD int, fraud_probability double")


def test_auc_with_ties(spark):
    assert ev.roc_auc(_scored(spark)).first()["auc"] == pytest.approx(0.78125)


def test_pr_curve_and_best_threshold(spark):
    curve = {r["threshold"]: r for r in ev.pr_curve(_scored(spark)).collect()}
    assert (curve[0.35]["tp"], curve[0.35]["fp"]) == (4, 2)
    assert curve[0.35]["f1"] == pytest.approx(0.8, abs=1e-6)
    assert (curve[0.4]["tp"], curve[0.4]["fp"]) == (3, 2)
    assert len(curve) == 7
    best = ev.best_f1_threshold(ev.pr_curve(_scored(spark))).first()
    assert best["threshold"] == 0.35


def test_equal_probability_counts_as_fraud(spark):
    df = spark.createDataFrame([(1, 0.5), (0, 0.4)], "TX_FRAUD int, fraud_probability double")
    row = ev.confusion_at(df, F.lit(0.5)).first()
    assert (row["tp"], row["fp"], row["fn"], row["tn"]) == (1, 0, 0, 1)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_calendar_features_ignore_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 1, d, 23, 30),) for d in (1, 6, 7)], "TX_DATETIME timestamp_ntz")
        rows = df.select(*[c.alias(n) for n, c in calendar_columns().items()]).collect()
        assert [r["TX_DAYOFWEEK"] for r in rows] == [0, 5, 6]
        assert [r["TX_IS_WEEKEND"] for r in rows] == [0, 1, 1]
        assert [r["TX_HOUR"] for r in rows] == [23, 23, 23]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_parse_timestamp_strict_and_lenient(spark):
    df = spark.createDataFrame([("2023-02-01 11:05:08",), ("2023-02-01T11:05:08",), ("2023-02-30 10:00:00",), ("n/a",), ("",)], "t string")
    lenient = [r[0] for r in df.select(parse_timestamp(F.col("t"), strict=False)).collect()]
    assert lenient[0] == lenient[1] == dt.datetime(2023, 2, 1, 11, 5, 8)
    assert lenient[2:] == [None, None, None]
    with pytest.raises(Exception):
        df.select(parse_timestamp(F.col("t"), strict=True)).collect()
    valid = spark.createDataFrame([("2023-02-01 11:05:08",), ("2023-02-01T11:05:08",)], "t string")
    assert len(valid.select(parse_timestamp(F.col("t"), strict=True)).collect()) == 2


# Request bodies below are made up for the test.
BODY = '"TX_AMOUNT": 12.5, "TX_TIME_SECONDS": 100, "TX_DAY": 3, "TX_DAYOFWEEK": 2, "TX_MONTH": 7, "TX_IS_WEEKEND": 0'


@pytest.mark.parametrize(
    "hour,expected,errors",
    [
        ("14", 14, []), ("14.0", 14, []), ('"14"', 14, []), ('"14.0"', 14, []), ("true", 1, []),
        ("14.5", None, ["TX_HOUR:type"]), ("null", None, ["TX_HOUR:null"]), ('"n/a"', None, ["TX_HOUR:type"]),
        (None, None, ["TX_HOUR:missing"]),
    ],
)
def test_request_integer_coercion(spark, hour, expected, errors):
    body = "{" + BODY + (f', "TX_HOUR": {hour}' if hour is not None else "") + "}"
    df = spark.createDataFrame([(1, body)], "request_id long, payload string")
    row = validate(df).first()
    assert row["errors"] == errors
    assert row["TX_HOUR"] == expected


@pytest.mark.parametrize("after", [" junk", '{"a": 1}', "]", ', {"a": 1}'])
def test_request_body_ends_with_its_object(spark, after):
    body = "{" + BODY + ', "TX_HOUR": 1}'
    rows = spark.createDataFrame([(1, body + after), (2, f" {body}\n")], "request_id long, payload string")
    assert {r["request_id"]: r["errors"] for r in validate(rows).collect()} == {1: ["body"], 2: []}


def test_request_numbers_lose_no_digits(spark):
    wide = "1234567890123456789012345678901.5"
    body = "{" + BODY.replace("12.5", f'"{wide}"') + ', "TX_HOUR": %s}'
    rows = spark.createDataFrame([(1, body % "14.0000000001"), (2, body % "14")], "request_id long, payload string")
    got = {r["request_id"]: r for r in validate(rows).collect()}
    assert got[1]["errors"] == ["TX_HOUR:type"]
    assert got[2]["errors"] == [] and got[2]["TX_AMOUNT"] == float(wide)


@pytest.mark.parametrize("payload", ["[1, 2]", "", '{"TX_AMOUNT": 1', "  "])
def test_request_body_must_be_object(spark, payload):
    df = spark.createDataFrame([(1, payload)], "request_id long, payload string")
    assert validate(df).first()["errors"] == ["body"]


def test_request_keys_are_case_sensitive(spark):
    body = "{" + BODY.replace("TX_AMOUNT", "tx_amount") + ', "TX_HOUR": 1}'
    row = validate(spark.createDataFrame([(1, "  " + body + " ")], "request_id long, payload string")).first()
    assert row["errors"] == ["TX_AMOUNT:missing"]


@pytest.mark.parametrize("n,ratio,n_drift", [(100, 0.29, 28), (4, 0.2, 0), (10, 0.2, 2)])
def test_temporal_split_sizes(spark, n, ratio, n_drift):
    df = spark.range(n).select(F.col("id").alias("pos"), F.lit(n).cast("long").alias("n_usable"))
    rows = assign_splits(df, drift_ratio=ratio).collect()
    assert sum(r["split"] == "drift" for r in rows) == n_drift
    if n == 4:
        assert not any(r["in_ci"] for r in rows)

"""Histories, calibration and explanations against plain computations on small rows."""

import datetime as dt
import math
import random

import pytest
from riskweave.operators import history
from riskweave.operators.calibration import calibrate, fit_calibration
from riskweave.plans.explanation import calibrate_probabilities
from riskweave.plans.investigation import HISTORY_COLUMNS, history_features, point_of_compromise, with_history
from riskweave.sources.tables import TRANSACTIONS_SCHEMA

NOON = dt.datetime(2024, 3, 31, 12)


def _payments(spark, rows):
    """Rows of (id, time, customer, terminal, amount, fraud)."""
    full = [(i, i, t, c, m, a, 0, 0, f, 0) for i, t, c, m, a, f in rows]
    return spark.createDataFrame(full, TRANSACTIONS_SCHEMA)


def test_history_has_exact_edges_and_survives_huge_amounts(spark):
    day, second = dt.timedelta(days=1), dt.timedelta(seconds=1)
    rows = _payments(spark, [
        (1, NOON - 30 * day, 5, 8, 1e15, 0),  # just inside 30 days
        (2, NOON - 30 * day - second, 5, 8, 7.0, 0),
        (3, NOON - day, 5, 8, 0.1, 1),  # just inside one day, but its label is not known yet
        (4, NOON - second, 5, None, math.nan, 0),
        (5, NOON, 5, 8, 3.0, 0),
        (6, NOON, 5, 8, 4.0, 0),  # same second: neither counts for the other
        (7, NOON - 7 * day, None, 8, 2.0, 1),  # its label becomes known now
        (8, NOON - 7 * day - second, None, 8, 2.0, 1),
        (9, NOON + second, 5, 8, 9.0, 1),
    ])
    found = {r["TRANSACTION_ID"]: r.asDict() for r in with_history(rows).select("TRANSACTION_ID", *HISTORY_COLUMNS).collect()}
    assert len(found) == 9
    for row in (found[5], found[6]):
        assert (row["customer_n_1d"], row["customer_amount_1d"], row["customer_n_30d"]) == (2, pytest.approx(0.1, abs=1e-9), 3)
        assert row["customer_amount_30d"] == pytest.approx((1e15 + 0.1) / 2)
        assert (row["terminal_n_1d"], row["terminal_fraud_1d"], row["terminal_n_30d"]) == (1, 1.0, 3)
        assert row["terminal_fraud_30d"] == pytest.approx(1 / 3)
    assert found[9]["terminal_n_1d"] == 2
    assert all(found[4][c] is None for c in HISTORY_COLUMNS if c.startswith("terminal"))
    assert all(found[7][c] is None for c in HISTORY_COLUMNS if c.startswith("customer"))
    assert found[2]["customer_n_30d"] == 0 and found[2]["customer_amount_30d"] is None


def test_history_moves_each_payment_once_per_key(spark, capsys):
    with_history(_payments(spark, [(1, NOON, 5, 8, 3.0, 0)])).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 2 and "Generate" not in plan


def test_busy_keys_have_the_same_history(spark, monkeypatch):
    pick = random.Random(4)
    rows = [
        (i, NOON + dt.timedelta(hours=pick.randrange(1500), seconds=pick.randrange(2)), pick.choice([None, 1, 1, 1, 2, 3]), pick.choice([None, 7, 7, 8]),
         float(pick.randrange(50)), int(pick.random() < 0.3))
        for i in range(300)
    ]
    payments = _payments(spark, rows)
    plain = sorted(with_history(payments).select("TRANSACTION_ID", *HISTORY_COLUMNS).collect())
    monkeypatch.setattr(history, "MOST_OF_KEY", 100)
    assert sorted(with_history(payments).select("TRANSACTION_ID", *HISTORY_COLUMNS).collect()) == plain
    assert len(plain) == 300


def test_exposure_ends_at_the_first_fraud(spark, tmp_path):
    day, second = dt.timedelta(days=1), dt.timedelta(seconds=1)
    rows = [
        (1, NOON, 1, None, 5.0, 1), (2, NOON - 30 * day, 1, 10, 5.0, 0), (3, NOON - second, 1, 11, 5.0, 0),
        (4, NOON, 1, 12, 5.0, 0), (5, NOON - 30 * day - second, 1, 13, 5.0, 0), (6, NOON, 2, 10, 5.0, 0),
        (7, NOON - day, 1, 10, 5.0, 0), (7, NOON - day, 1, 10, 5.0, 0), (8, NOON + day, 1, 12, 5.0, 1),
    ]
    _payments(spark, rows).write.parquet(str(tmp_path / "transactions.parquet"))
    found = {r["TERMINAL_ID"]: tuple(r)[1:] for r in point_of_compromise(spark, str(tmp_path)).collect()}
    assert found == {10: (2, 1, 0.5), 11: (1, 1, 1.0), 12: (1, 0, 0.0), 13: (1, 0, 0.0)}


def test_empty_transactions_have_no_history(spark, tmp_path):
    _payments(spark, []).write.parquet(str(tmp_path / "transactions.parquet"))
    assert history_features(spark, str(tmp_path)).count() == 0
    assert point_of_compromise(spark, str(tmp_path)).count() == 0


def _closest_rising(rows):
    """Isotonic values by the max-min formula over all spans of neighbouring scores."""
    scores = sorted({s for s, _ in rows})
    at = {s: [y for t, y in rows if t == s] for s in scores}

    def mean(a, b):
        labels = [y for s in scores[a : b + 1] for y in at[s]]
        return sum(labels) / len(labels)

    return {s: max(min(mean(a, b) for b in range(i, len(scores))) for a in range(i + 1)) for i, s in enumerate(scores)}


def test_calibration_is_the_closest_rising_function(spark):
    rows = [(((i * 37) % 50) / 50, int((i * i * 7 + i // 3) % 11 < i % 50 // 6)) for i in range(150)]
    expected = _closest_rising(rows)
    model = fit_calibration(spark.createDataFrame(rows, "fraud_probability double, TX_FRAUD int").repartition(5))
    scores = spark.createDataFrame([(s,) for s in expected] + [(-1.0,), (2.0,), (0.01,)], "fraud_probability double")
    found = dict(map(tuple, calibrate(model, scores).collect()))
    assert {s: found[s] for s in expected} == pytest.approx(expected)
    assert found[-1.0] == pytest.approx(expected[0.0]) and found[2.0] == pytest.approx(expected[0.98])
    assert found[0.01] == pytest.approx((expected[0.0] + expected[0.02]) / 2)


def test_every_scored_drift_row_is_calibrated(spark, odd):
    outputs = spark.read.parquet(f"{odd}/model_outputs.parquet").distinct().filter("fraud_probability is not null and not isnan(fraud_probability)")
    tested = outputs.filter("split = 'test'").select("run_id").distinct()
    rows = calibrate_probabilities(spark, odd).collect()
    assert len(rows) == outputs.filter("split = 'drift'").join(tested, "run_id", "left_semi").count() > 0
    rows.sort(key=lambda r: (r["run_id"], r["fraud_probability"]))
    for a, b in zip(rows, rows[1:]):
        assert a["run_id"] != b["run_id"] or a["calibrated_probability"] <= b["calibrated_probability"] + 1e-12

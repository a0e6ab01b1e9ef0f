"""Checked training of the network, shuffled features, and releases of retrained models."""

import random

import pytest
from pyspark.sql import functions as F

from riskweave.functions.calendar import FEATURES
from riskweave.models import training as tr
from riskweave.operators.evaluation import roc_auc
from riskweave.plans import retraining
from riskweave.plans.modeling import permuted_rows

SMALL_TREES = dict(tr.TREE_DEFAULTS, n_estimators=4, max_depth=3)


def _rows(spark, n=900):
    """Made-up payments in which high amounts are mostly fraud."""
    pick = random.Random(2)
    rows = [(i, fraud, pick.gauss(300.0 if fraud else 60.0, 90.0), *(float(pick.randrange(9)) for _ in FEATURES[1:])) for i in range(n) for fraud in [int(i % 9 == 0)]]
    return spark.createDataFrame(rows, "TRANSACTION_ID long, TX_FRAUD int, " + ", ".join(f"{f} double" for f in FEATURES))


def test_weights_of_the_best_pass_are_kept(spark, monkeypatch):
    rows, mean, passes = _rows(spark), tr._mean_weights, []

    def worse_from_the_third_on(ends):
        passes.append(1)
        return mean(ends) * (len(passes) < 3)  # later on the network knows nothing

    monkeypatch.setattr(tr, "_mean_weights", worse_from_the_third_on)
    data = rows.withColumn("label", F.col("TX_FRAUD").cast("double"))
    model, curve = tr.fit_neural(dict(tr.NEURAL_DEFAULTS, max_iter=6, lr=0.05), data, check=rows, patience=2)
    kept = [c for c in curve if c["kept"]]
    assert len(kept) == 1 and kept[0]["pass"] < 3 and len(curve) == kept[0]["pass"] + 2 < 6
    assert kept[0]["auc"] == max(c["auc"] for c in curve) > curve[-1]["auc"]
    assert roc_auc(tr.probabilities(model, rows, ["TX_FRAUD"]), []).first()["auc"] == kept[0]["auc"]


def test_large_tree_fits_have_few_partitions_of_bounded_size():
    assert [tr.tree_parts(n) for n in (0, 60_000, 12_000_000, 30_000_000)] == [1, 2, 24, 31]


def test_one_numbering_shuffles_every_feature(spark):
    rows = _rows(spark, 60)
    before = {r["TRANSACTION_ID"]: r for r in rows.collect()}
    shuffled = permuted_rows(rows).collect()
    assert len(shuffled) == 60 * len(FEATURES) and sorted(shuffled) == sorted(permuted_rows(rows.repartition(5)).collect())
    for feature in FEATURES:
        own = [r for r in shuffled if r["permuted"] == feature]
        assert sorted(r[feature] for r in own) == sorted(r[feature] for r in before.values())
        assert all(r[f] == before[r["TRANSACTION_ID"]][f] for r in own for f in FEATURES if f != feature)
        assert any(r[feature] != before[r["TRANSACTION_ID"]][feature] for r in own)


def test_fitting_without_fraud_fails_clearly(spark, odd, tmp_path):
    spark.read.parquet(f"{odd}/transactions.parquet").withColumn("TX_FRAUD", F.lit(0)).write.parquet(str(tmp_path / "transactions.parquet"))
    with pytest.raises(ValueError, match="lack a class"):
        retraining.retrain_comparison(spark, str(tmp_path))

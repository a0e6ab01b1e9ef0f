"""Exact ranks, stratified quotas, models, bundles and streams."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from riskweave.functions.calendar import FEATURES
from riskweave.models import training as tr
from riskweave.operators import stratify
from riskweave.operators.ranking import desc, running_totals, with_position
from riskweave.operators.stratify import class_weight, stratified_folds, stratified_keep
from riskweave.plans import sampling
from riskweave.sources.baseline_store import read_feature_keyed, write_feature_keyed


def _rows_with_hot_key(n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        t = 7 if i % 3 == 0 else rnd.randint(0, 500)  # a third of rows share one time
        rows.append((i, t, rnd.choice([0, 0, 0, 1])))
    return rows


@pytest.mark.parametrize("partitions", [1, 7])
def test_positions_match_a_sort_and_ignore_partitioning(spark, partitions):
    rows = _rows_with_hot_key()
    df = spark.createDataFrame(rows, "id long, t long, g int").repartition(partitions)
    got = {r["id"]: r["pos"] for r in with_position(df, ["t", "id"], total_col="n").collect()}
    expected = {r[0]: i for i, r in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == expected


def test_grouped_descending_positions(spark):
    rows = _rows_with_hot_key()
    df = spark.createDataFrame(rows, "id long, t long, g int")
    got = {r["id"]: (r["pos"], r["n"]) for r in with_position(df, [desc("t"), "id"], ["g"], total_col="n").collect()}
    for g in (0, 1):
        members = sorted([r for r in rows if r[2] == g], key=lambda r: (-r[1], r[0]))
        for i, r in enumerate(members):
            assert got[r[0]] == (i, len(members))


def test_running_totals_across_buckets(spark):
    rows = _rows_with_hot_key(500)
    df = spark.createDataFrame(rows, "id long, t long, g int")
    out = {r["id"]: r["cum_g"] for r in running_totals(df, ["t", "id"], ["g"], rows_per_bucket=37).collect()}
    acc = 0
    for r in sorted(rows, key=lambda r: (r[1], r[0])):
        acc += r[2]
        assert out[r[0]] == acc


def _labelled(spark, n=8000, positives=80):
    rows = [(i, 1 if i < positives else 0) for i in range(n)]
    return spark.createDataFrame(rows, "TRANSACTION_ID long, TX_FRAUD int")


def test_stratified_quotas(spark):
    df = _labelled(spark)
    kept = stratified_keep(df, 0.9).filter("kept")
    assert kept.count() == 800
    assert kept.filter("TX_FRAUD = 1").count() == 8
    split = stratified_keep(kept.drop("kept"), 0.2)
    assert split.filter("kept").count() == 640 and split.filter("not kept").count() == 160


def test_sample_membership_is_repeatable_under_repartitioning(spark):
    a = {r[0] for r in stratified_keep(_labelled(spark), 0.9).filter("kept").select("TRANSACTION_ID").collect()}
    b = {r[0] for r in stratified_keep(_labelled(spark).repartition(5), 0.9).filter("kept").select("TRANSACTION_ID").collect()}
    assert a == b


@pytest.mark.parametrize("k", [3, 5])
def test_folds_are_balanced_overall_and_per_class(spark, k):
    folds = stratified_folds(_labelled(spark, 643, 13), k).collect()
    for subset in (folds, [r for r in folds if r["TX_FRAUD"] == 1], [r for r in folds if r["TX_FRAUD"] == 0]):
        sizes = [sum(r["fold"] == f for r in subset) for f in range(k)]
        assert max(sizes) - min(sizes) <= 1


def test_folds_fail_when_a_class_is_too_small(spark):
    with pytest.raises(Exception, match="fewer rows"):
        stratified_folds(_labelled(spark, 100, 2), 5).collect()


def test_class_weight(spark):
    row = class_weight(_labelled(spark, 100, 20)).first()
    assert (row["n_neg"], row["n_pos"], row["scale_pos_weight"]) == (80, 20, 4.0)


def test_baseline_store_round_trip_with_old_layout(spark, tmp_path):
    rows = [
        (41, "TX_AMOUNT", 1.0, 2.0, [0.1, 0.5, 0.9], None, None),
        (42, "TX_AMOUNT", 1.5, 2.5, [0.2, 0.6, 0.8], [0.0, 1.0, 2.0], [3, 0]),
        (42, "TX_HOUR", 12.0, 4.0, [5.0, 11.0, 18.0], [0.0, 12.0, 23.0], [10, 12]),
    ]
    schema = "baseline_id long, feature string, mean double, std double, quantiles array<double>, bins array<double>, counts array<bigint>"
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "baselines")
    write_feature_keyed(df, path)
    back = read_feature_keyed(spark, path).select(*df.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def _training_frame(spark, n=1200, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        fraud = 1 if rnd.random() < 0.1 else 0
        amount = rnd.uniform(300, 2000) if fraud else rnd.uniform(1, 200)
        rows.append((i, amount, rnd.randint(0, 86400 * 30), rnd.randint(0, 23), rnd.randint(1, 28),
                     rnd.randint(0, 6), 6, rnd.randint(0, 1), fraud))
    schema = ("TRANSACTION_ID long, TX_AMOUNT double, TX_TIME_SECONDS long, TX_HOUR int, TX_DAY int, "
              "TX_DAYOFWEEK int, TX_MONTH int, TX_IS_WEEKEND int, TX_FRAUD int")
    return spark.createDataFrame(rows, schema)


SMALL_TREES = dict(tr.TREE_DEFAULTS, n_estimators=5, max_depth=3)

# Three made-up requests; the training frame's frauds begin at an amount of 300.
TYPICAL = (0, 83.17, 1_904_411, 17, 23, 0, 1, 0, 0)
SMALL = (1, 2.49, 777_213, 23, 9, 0, 1, 0, 0)
LARGE = (2, 1731.9, 2_350_008, 4, 28, 5, 1, 1, 0)


def test_boosted_trees_learn_the_amount_signal(spark):
    train = _training_frame(spark)
    model = tr.fit("boosted_trees", SMALL_TREES, train, scale_pos_weight=9.0)
    held = _training_frame(spark, 600, seed=9)
    from riskweave.operators.evaluation import roc_auc

    assert roc_auc(tr.probabilities(model, held, ["TX_FRAUD"])).first()["auc"] > 0.9


def test_trees_on_few_rows_take_few_jobs_and_match_mllib(spark):
    train, held = _training_frame(spark), _training_frame(spark, 600, seed=9)
    params = dict(tr.TREE_DEFAULTS, n_estimators=20, subsample=1.0, colsample_bytree=1.0)
    spark.sparkContext.setJobGroup("few rows", "trees")
    try:
        model = tr.fit("boosted_trees", params, train, scale_pos_weight=9.0)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("few rows")
    assert 0 < len(jobs) < 60  # MLlib starts one for every level of the 20 trees

    again = tr.fit("boosted_trees", params, train.repartition(7), scale_pos_weight=9.0)
    plain = tr.boosted_trees(params).fit(tr.weighted(tr._labelled(train), 9.0))
    scores = [
        {r["TRANSACTION_ID"]: r["fraud_probability"] for r in tr.probabilities(m, held, ["TRANSACTION_ID"]).collect()}
        for m in (model, again, plain)
    ]
    assert scores[0] == scores[1]
    assert sum(abs(scores[0][i] - scores[2][i]) for i in scores[0]) / len(scores[0]) < 0.02


def test_neural_is_repeatable(spark):
    train = _training_frame(spark, 600)
    params = dict(tr.NEURAL_DEFAULTS, max_iter=3)
    a = tr.probabilities(tr.fit("neural", params, train), train, ["TRANSACTION_ID"]).orderBy("TRANSACTION_ID").collect()
    b = tr.probabilities(tr.fit("neural", params, train), train, ["TRANSACTION_ID"]).orderBy("TRANSACTION_ID").collect()
    assert a == b


def test_parameter_draws_are_seeded_and_in_range():
    a, b = tr.draw_tree_params(5, 42), tr.draw_tree_params(5, 42)
    assert a == b
    for p in a:
        assert 100 <= p["n_estimators"] <= 600 and 3 <= p["max_depth"] <= 10
        assert 0.01 <= p["learning_rate"] <= 0.3 and 0.6 <= p["subsample"] <= 1.0


def test_stream_drift_equals_batch_backfill(spark, sf001):
    from riskweave.plans.requests import request_rolling_psi
    from riskweave.streaming.jobs import stream_drift

    stream = sorted(tuple(r) for r in stream_drift(spark, sf001).collect())
    batch = sorted(tuple(r) for r in request_rolling_psi(spark, sf001).select("checkpoint", "feature", "psi", "n").collect())
    assert len(stream) == len(batch)
    for s, b in zip(stream, batch):
        assert s[:2] == b[:2] and s[3] == b[3]
        assert s[2] == pytest.approx(b[2], abs=1e-9)


@pytest.mark.parametrize("kind,params", [("boosted_trees", SMALL_TREES), ("neural", dict(tr.NEURAL_DEFAULTS, max_iter=1))])
def test_fits_ignore_partitioning(spark, kind, params):
    train = _training_frame(spark, 600)
    a, b = (
        tr.probabilities(tr.fit(kind, params, train.repartition(n), 9.0), train, ["TRANSACTION_ID"]).orderBy("TRANSACTION_ID").collect()
        for n in (8, 1)
    )
    assert a == b


def test_neural_finds_later_fraud_and_follows_its_rate(spark, data_root):
    from riskweave.operators.evaluation import roc_auc
    from riskweave.operators.splits import drift_rows
    from riskweave.plans.modeling import training_parts
    from riskweave.plans.sampling import model_rows

    tables = os.path.join(data_root, "sf0.1")
    fit_rows, later = training_parts(spark, tables).filter("part = 'fit'"), drift_rows(model_rows(spark, tables))
    aucs = [
        roc_auc(tr.probabilities(tr.fit("neural", dict(tr.NEURAL_DEFAULTS, lr=rate), fit_rows), later, ["TX_FRAUD"])).first()["auc"]
        for rate in (0.01, 0.001)
    ]
    assert aucs[0] >= 0.6 and aucs[0] != aucs[1]


def test_drift_stream_in_many_batches_with_a_restart(spark, odd, tmp_path):
    """Late requests reach the stream in other micro-batches than their neighbours in time."""
    from riskweave.plans.drift import checked_baseline
    from riskweave.plans.requests import request_rolling_psi
    from riskweave.streaming.jobs import drift_series, latest_drift, request_stream, start_drift

    requests, baseline = spark.read.parquet(f"{odd}/score_requests.parquet"), checked_baseline(spark, odd, 43)
    src, out = str(tmp_path / "requests"), str(tmp_path / "out")
    start_drift(request_stream(spark, f"{odd}/score_requests.parquet").filter("false"), baseline, out).awaitTermination()
    assert {r["psi"] for r in latest_drift(spark, out).collect()} == {0.0} and latest_drift(spark, out).count() == len(FEATURES)
    out = str(tmp_path / "second")
    for run in (0, 1):
        for part in (0, 1):
            requests.filter(F.pmod("request_id", F.lit(4)) == 2 * run + part).coalesce(1).write.parquet(f"{src}/part={run}{part}")
        start_drift(request_stream(spark, src + "/*", 1), baseline, out).awaitTermination()
        so_far = tmp_path / f"tables{run}"
        requests.filter(F.pmod("request_id", F.lit(4)) < 2 * run + 2).write.parquet(str(so_far / "score_requests.parquet"))
        spark.read.parquet(f"{odd}/feature_baselines.parquet").write.parquet(str(so_far / "feature_baselines.parquet"))
        want = {(r["checkpoint"], r["feature"]): (r["psi"], r["n"]) for r in request_rolling_psi(spark, str(so_far)).collect()}
        got = {(r["checkpoint"], r["feature"]): (r["psi"], r["n"]) for r in drift_series(spark, out).collect()}
        assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k], abs=1e-9) for k in want)
        last = max(c for c, _ in want)
        latest = {r["feature"]: r["psi"] for r in latest_drift(spark, out).collect()}
        assert latest == {f: pytest.approx(psi, abs=1e-9) for (c, f), (psi, _) in want.items() if c == last}


@pytest.mark.parametrize("most_sorted", [2, 100_000])
def test_sample_holds_the_lowest_hashes_of_each_class(spark, monkeypatch, most_sorted):
    monkeypatch.setattr(stratify, "MOST_SORTED", most_sorted)
    order = lambda i: (hashlib.md5(f"42:sample:{i}".encode()).hexdigest(), i)
    kept = {r[0] for r in stratified_keep(_labelled(spark, 9000, 90), 0.9).filter("kept").collect()}
    assert kept == set(sorted(range(90), key=order)[:9]) | set(sorted(range(90, 9000), key=order)[:891])
    assert stratified_keep(_labelled(spark, 0, 0), 0.9).count() == 0


def test_class_weight_follows_from_class_counts(spark, sf001):
    fit = sampling.training_parts(spark, sf001).filter("part = 'fit'")
    assert tuple(sampling.class_weight(spark, sf001).first()) == tuple(class_weight(fit).first())


def test_large_fits_see_rows_that_trees_cannot_tell_apart_once(spark, monkeypatch):
    train, held = _training_frame(spark, 3000), _training_frame(spark, 600, seed=9)
    train = train.unionByName(train).unionByName(train.limit(1).crossJoin(spark.range(2000)).drop("id")).coalesce(2).cache()
    monkeypatch.setattr(tr, "LEAST_SHARES", 1)
    groups = tr.alike_rows(train)[1].agg(F.sum("share"), F.count("*")).first()
    assert groups[0] == 8000 and groups[1] <= 3000
    assert tr.alike_rows(train, least_rows=2)[1].count() == 2 * groups[1]
    monkeypatch.setattr(tr, "LEAST_SHARES", 100)
    assert tr.alike_rows(train)[1].agg(F.max("share")).first()[0] <= 80

    monkeypatch.setattr(tr, "MOST_PER_PART", 1000)
    params = dict(tr.TREE_DEFAULTS, n_estimators=2, subsample=1.0, colsample_bytree=1.0)
    model = tr.fit("boosted_trees", params, train, 9.0)
    again = tr.fit("boosted_trees", params, train.repartition(7), 9.0)
    plain = tr.boosted_trees(params).fit(tr.weighted(tr._labelled(train), 9.0))
    scores = [{r["TRANSACTION_ID"]: r["fraud_probability"] for r in tr.probabilities(m, held, ["TRANSACTION_ID"]).collect()} for m in (model, again, plain)]
    assert scores[0] == scores[1]
    assert sum(abs(scores[0][i] - scores[2][i]) for i in scores[0]) / len(scores[0]) < 0.02

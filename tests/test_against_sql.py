"""Each SQL-checkable job equals its DuckDB reference SQL on the dirty sample tables."""

import importlib

import pytest

from oracle import compare, duck

JOBS = [
    ("preparation", "chronological_order"),
    ("preparation", "temporal_split"),
    ("preparation", "head_fraction"),
    ("preparation", "split_counts"),
    ("preparation", "calendar_features"),
    ("preparation", "feature_table"),
    ("preparation", "quarantine_transactions"),
    ("preparation", "prepare_splits"),
    ("preparation", "write_splits"),
    ("profiling", "feature_profile"),
    ("profiling", "build_baseline"),
    ("profiling", "baseline_histogram"),
    ("profiling", "histogram"),
    ("profiling", "baseline_store"),
    ("drift", "drift_report"),
    ("drift", "daily_psi"),
    ("drift", "psi_stored_baseline"),
    ("drift", "rolling_psi"),
    ("requests", "validate_requests"),
    ("requests", "request_rejection_summary"),
    ("requests", "request_daily_psi"),
    ("requests", "request_rolling_psi"),
    ("requests", "rolling_psi_by_terminal"),
    ("evaluation", "roc_auc"),
    ("evaluation", "pr_curve"),
    ("evaluation", "best_f1_threshold"),
    ("evaluation", "apply_threshold"),
    ("evaluation", "threshold_metrics"),
    ("evaluation", "missed_fraud_report"),
    ("evaluation", "fold_auc"),
    ("evaluation", "trial_cv_auc"),
    ("evaluation", "best_trial"),
    ("evaluation", "run_test_report"),
    ("evaluation", "best_run_per_preset"),
    ("investigation", "history_features"),
    ("investigation", "point_of_compromise"),
    ("investigation", "daily_review_queue"),
]


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_job_matches_reference_sql(spark, odd, module, name):
    mod = importlib.import_module(f"riskweave.plans.{module}")
    df = getattr(mod, name)(spark, odd)
    problems = compare(df, duck(odd), getattr(mod, name.upper() + "_SQL"))
    assert not problems, "\n".join(problems)


def test_flagship_matches_reference_sql_at_larger_scale(spark, sf001):
    from riskweave.plans import drift

    problems = compare(drift.drift_report(spark, sf001), duck(sf001), drift.DRIFT_REPORT_SQL)
    assert not problems, "\n".join(problems)

"""Modelling jobs against their reference SQL over the sf0.01 tables and the odd rows."""

from __future__ import annotations

import os

import pytest

from ledgerlake.plans import modelling as M
from ledgerlake.plans import modelling_sql as MQ
from tests.frames import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    ("median_label", M.median_risk_label, MQ.MEDIAN_RISK_LABEL_SQL),
    ("mean_ranks", M.score_mean_ranks, MQ.SCORE_MEAN_RANKS_SQL),
    ("gain_curve", M.score_gain_curve, MQ.SCORE_GAIN_CURVE_SQL),
    ("roc_auc", M.roc_auc, MQ.ROC_AUC_SQL),
    ("pr_auc", M.pr_auc, MQ.PR_AUC_SQL),
    ("ks", M.ks_statistic, MQ.KS_STATISTIC_SQL),
    ("confusion", M.confusion_metrics, MQ.CONFUSION_METRICS_SQL),
    ("sweep", M.threshold_sweep, MQ.THRESHOLD_SWEEP_SQL),
    ("best_threshold", M.best_threshold, MQ.BEST_THRESHOLD_SQL),
    ("ols_coefficients", M.ols_coefficients, MQ.OLS_COEFFICIENTS_SQL),
    ("ols_intercept_only", M.ols_intercept_only, MQ.OLS_INTERCEPT_ONLY_SQL),
    ("ols_predictions", M.ols_predictions, MQ.OLS_PREDICTIONS_SQL),
    ("model_save_reload", M.model_save_reload, MQ.MODEL_SAVE_RELOAD_SQL),
    ("clean_frame", M.clean_model_frame, MQ.CLEAN_MODEL_FRAME_SQL),
    ("binary_label", M.binary_label, MQ.BINARY_LABEL_SQL),
    ("review_decisions", M.review_decisions, MQ.REVIEW_DECISIONS_SQL),
    ("decision_counts", M.decision_counts, MQ.DECISION_COUNTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, job, sql, which):
    data_dir = os.path.join(data_root, which)
    result = job(spark, data_dir)
    con = duck(data_dir)
    cols = con.sql(sql).columns
    assert_same_rows(spark_rows(result, cols), duck_rows(con, sql, cols), rel=1e-9, abs_=1e-9)


def test_required_columns_report_and_failure(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    report = M.required_columns_check(spark, data_dir)
    assert [tuple(r) for r in report.collect()] == [("target", 3)]
    with pytest.raises(ValueError, match="target"):
        M.required_columns_check(spark, data_dir, fail=True)


def test_scan_model_input_fails_when_absent(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        M.scan_model_input(spark, str(tmp_path))

"""Least squares, logistic regression and the tree challengers against brute-force fits."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest

from ledgerlake.operators import prep, validation
from ledgerlake.plans import modelling as M


def _frame(data_root):
    path = os.path.join(data_root, "sf0.01", "model_frame.parquet")
    return duckdb.sql(f"SELECT y, x1, x2 FROM '{path}'").fetchnumpy()


def _newton_logistic(x1, x2, label, steps=30):
    X = np.column_stack([np.ones_like(x1), x1, x2])
    beta = np.zeros(3)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-X @ beta))
        w = p * (1 - p)
        beta = beta + np.linalg.solve(X.T @ (X * w[:, None]), X.T @ (label - p))
    return beta


def test_logistic_matches_newton_fit(spark, data_root):
    raw = _frame(data_root)
    y, x1, x2 = (np.ma.filled(np.ma.asarray(raw[c], dtype=float), np.nan) for c in ("y", "x1", "x2"))
    label = (y >= np.median(y)).astype(float)
    keep = ~np.isnan(x1) & ~np.isnan(x2)
    expected = _newton_logistic(x1[keep], x2[keep], label[keep])
    got = {r["term"]: r["estimate"] for r in M.logistic_coefficients(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert [got["(Intercept)"], got["x1"], got["x2"]] == pytest.approx(expected.tolist(), rel=1e-7, abs=1e-9)


def test_tree_challengers_score_probabilities(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    for job in (M.random_forest_scores, M.boosted_trees_scores):
        scores = job(spark, data_dir)
        stats = scores.agg({"score": "min", "*": "count"}).first()
        assert stats[1] == scores.where("x1 IS NOT NULL AND x2 IS NOT NULL").count()
        assert 0.0 <= stats[0]
        assert scores.where("score > 1 OR score IS NULL").count() == 0
    importance = M.tree_feature_importance(spark, data_dir).collect()
    for model in ("random_forest", "gradient_boosting"):
        assert sum(r["importance"] for r in importance if r["model"] == model) == pytest.approx(1.0)


def test_clean_names():
    assert prep.clean_names(["CustomerID", "Amount %", "# items", "2nd", "née", "a b", "a_b"]) == [
        "customer_id", "amount_percent", "number_items", "x2nd", "nee", "a_b", "a_b_2"
    ]


def test_clean_frame_trims_unicode_whitespace(spark):
    # made-up values with tabs, no-break and ideographic spaces at the edges
    df = spark.createDataFrame([("\t a b ", 1), ("　x ", 2), (None, 3)], "Name string, Count int")
    out = prep.clean_frame(df)
    assert out.columns == ["name", "count"]
    assert [r["name"] for r in out.collect()] == ["a b", "x", None]


def test_curve_summary_matches_single_metrics(spark):
    df = spark.createDataFrame([(1, 0.9), (0, 0.8), (1, 0.7), (0, 0.3), (1, 0.3)], "label int, score double")
    s = validation.curve_summary(df)
    from ledgerlake.operators import ranking

    assert s["roc_auc"] == pytest.approx(ranking.roc_auc(df).first()[0])
    assert s["pr_auc"] == pytest.approx(ranking.pr_auc(df).first()[0])
    assert s["ks"] == pytest.approx(ranking.ks_statistic(df).first()[0])

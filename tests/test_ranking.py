"""Rank metrics, order statistics and PSI on small frames built here, against
brute-force versions written with NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerlake.operators import labels, ranking, stats


def _frame(spark, pairs):
    return spark.createDataFrame(pairs, "label int, score double")


def test_perfect_ordering(spark):
    df = _frame(spark, [(0, 0.1), (0, 0.2), (0, 0.3), (1, 0.7), (1, 0.8), (1, 0.9)])
    assert ranking.roc_auc(df).first()["roc_auc"] == 1.0
    assert ranking.ks_statistic(df).first()["ks"] == 1.0
    assert ranking.pr_auc(df).first()["pr_auc"] > 0.9


def test_ties_form_one_step(spark):
    # Worked by hand: scores 0.5 x3 (labels 1, 0, 1) and 0.2 (label 0).
    df = _frame(spark, [(1, 0.5), (0, 0.5), (1, 0.5), (0, 0.2)])
    ranks = sorted(tuple(r) for r in ranking.mean_ranks(df).collect())
    assert ranks == [(0, 0.2, 1.0), (0, 0.5, 3.0), (1, 0.5, 3.0), (1, 0.5, 3.0)]
    # positive ranks 3 + 3, P = 2, N = 2 -> (6 - 3) / 4
    assert ranking.roc_auc(df).first()["roc_auc"] == pytest.approx(0.75)
    # points (0, 1) -> (1, 2/3) -> (1, 1/2): area 1 * (1 + 2/3) / 2
    assert ranking.pr_auc(df).first()["pr_auc"] == pytest.approx(5 / 6)
    curve = {r["score"]: r for r in ranking.gain_curve(df).collect()}
    assert (curve[0.5]["tp"], curve[0.5]["fp"]) == (2, 1)
    assert (curve[0.2]["tp"], curve[0.2]["fp"]) == (2, 2)


def test_one_class_gives_null(spark):
    df = _frame(spark, [(1, 0.2), (1, 0.4)])
    assert ranking.roc_auc(df).first()["roc_auc"] is None
    assert ranking.ks_statistic(df).first()["ks"] is None
    assert ranking.pr_auc(df).first()["pr_auc"] == pytest.approx(1.0)


def _brute_auc(labels_, scores):
    pos = [s for l, s in zip(labels_, scores) if l == 1]
    neg = [s for l, s in zip(labels_, scores) if l == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_matches_pair_count_with_many_buckets(spark):
    rng = np.random.default_rng(3)
    scores = np.round(rng.random(600), 2)  # heavy ties
    labels_ = (rng.random(600) < scores).astype(int)
    df = _frame(spark, [(int(l), float(s)) for l, s in zip(labels_, scores)])
    steps = ranking.ScoreSteps(df, bucket_size=5)
    assert steps.total_n == 600
    below = {r["score"]: r["below_n"] for r in steps.steps.collect()}
    assert below == {float(s): int((scores < s).sum()) for s in np.unique(scores)}
    auc = ranking.roc_auc(df).first()["roc_auc"]
    assert auc == pytest.approx(_brute_auc(labels_, scores), rel=1e-12)


def test_confusion_counts_sum_to_rows(spark):
    df = _frame(spark, [(1, 0.9), (0, 0.6), (1, 0.4), (0, 0.1), (None, 0.5), (1, None)])
    row = ranking.confusion_metrics(df, threshold=0.5).first()
    assert (row["tp"], row["fp"], row["tn"], row["fn"]) == (1, 1, 1, 1)
    assert row["f1"] == pytest.approx(0.5)


def test_best_threshold_rejects_unknown_metric(spark):
    sweep = ranking.threshold_sweep(_frame(spark, [(1, 0.9), (0, 0.1)]))
    with pytest.raises(ValueError):
        ranking.best_threshold(sweep, "lift")
    best = ranking.best_threshold(sweep, "f1").first()
    assert best["threshold"] == 0.15 and best["value"] == 1.0


def _brute_psi(expected, actual, bins=10):
    e_known = np.array([v for v in expected if v is not None], dtype=float)
    a_known = np.array([v for v in actual if v is not None], dtype=float)
    both = np.concatenate([e_known, a_known])
    lo, hi = both.min(), both.max()
    if lo == hi:
        return 0.0
    edges = sorted(set(np.quantile(e_known, [i / bins for i in range(bins + 1)]).tolist()))
    if len(edges) < 3:
        edges = [lo + i * (hi - lo) / bins for i in range(bins)] + [hi]
    else:
        edges[0], edges[-1] = lo, hi
    inner = edges[1:-1]
    nb = len(edges) - 1

    def shares(values, length):
        counts = [0] * nb
        for v in values:
            counts[sum(1 for x in inner if v > x)] += 1
        return [max(c / length, 0.0001) for c in counts]

    es, as_ = shares(e_known, len(expected)), shares(a_known, len(actual))
    return sum((a - e) * math.log(a / e) for a, e in zip(as_, es))


@pytest.mark.parametrize("seed", [0, 1])
def test_psi_matches_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    expected = [float(v) for v in np.round(rng.normal(50, 10, 400))] + [None] * 5
    actual = [float(v) for v in np.round(rng.normal(55, 12, 300))] + [None] * 3
    e = spark.createDataFrame([(v,) for v in expected], "score double")
    a = spark.createDataFrame([(v,) for v in actual], "score double")
    got = ranking.psi(e, a).first()["psi"]
    assert got == pytest.approx(_brute_psi(expected, actual), rel=1e-12)


def test_psi_of_sample_against_itself_is_zero_and_point_range(spark):
    e = spark.createDataFrame([(float(v),) for v in range(50)], "score double")
    assert ranking.psi(e, e).first()["psi"] == pytest.approx(0.0)
    flat = spark.createDataFrame([(3.0,), (3.0,)], "score double")
    assert ranking.psi(flat, flat).first()["psi"] == 0.0


def test_psi_few_edges_uses_equal_widths(spark):
    expected = [1.0] * 20 + [2.0]
    actual = [1.0, 1.5, 2.0, 3.0]
    e = spark.createDataFrame([(v,) for v in expected], "score double")
    a = spark.createDataFrame([(v,) for v in actual], "score double")
    assert ranking.psi(e, a).first()["psi"] == pytest.approx(_brute_psi(expected, actual), rel=1e-12)


def test_order_statistics_narrow_in_rounds(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.normal(size=3000), np.full(1500, 0.25), [np.inf, -np.inf]])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,), (float("nan"),)], "v double")
    ordered = np.sort(values)
    ranks = [0, 1, 10, 1200, 2000, 2500, 3500, len(values) - 2, len(values) - 1]
    got = stats.order_statistics(df, "v", ranks, buckets=16, direct_limit=50)
    assert got == {k: float(ordered[k]) for k in ranks}


def test_exact_quantiles_and_median(spark):
    values = [5.0, 1.0, 3.0, 2.0, 4.0, 4.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert stats.exact_median(df, "v") == pytest.approx(3.5)
    qs = stats.exact_quantiles(df, "v", [0.0, 0.1, 0.5, 1.0], buckets=4, direct_limit=2)
    assert qs == pytest.approx(np.quantile(values, [0.0, 0.1, 0.5, 1.0]).tolist())


def test_binary_label_branches(spark):
    text = spark.createDataFrame([("yes",), ("no",), (None,), ("yes",)], "c string")
    assert [r["label"] for r in labels.binary_label(text, "c").collect()] == [1, 0, None, 1]
    nums = spark.createDataFrame([(0,), (1,), (None,)], "c int")
    assert [r["label"] for r in labels.binary_label(nums, "c").collect()] == [0, 1, None]
    with pytest.raises(ValueError):
        labels.binary_label(spark.createDataFrame([(0,), (2,)], "c int"), "c")
    with pytest.raises(ValueError):
        labels.binary_label(spark.createDataFrame([("a",), ("b",), ("c",)], "c string"), "c")


def test_decisions_and_threshold_guard(spark):
    df = spark.createDataFrame([(0.9,), (0.8,), (0.5,), (0.49,), (None,), (float("nan"),)], "score double")
    got = [r["decision"] for r in labels.review_decisions(df).collect()]
    assert got == ["reject", "reject", "investigate", "approve", None, None]
    with pytest.raises(ValueError):
        labels.review_decisions(df, reject=0.5, investigate=0.5)

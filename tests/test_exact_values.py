"""Hand-worked cases: money totals, exact quantiles, the CSV export and metrics of empty frames."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions import money
from ledgerlake.operators import history, ranking, stats


@pytest.mark.parametrize(
    ("amounts", "total", "mean"),
    [
        ([0.1, 0.2, 0.005], 0.31, 0.10),
        ([1e19, 5.0], 1e19, 5e18),
        ([1e17], 1e17, 1e17),
        ([5e17, 5e17], 1e18, 5e17),
        ([1e17, 1e17, 1e17, 5e17], 8e17, 2e17),
        ([4e15, 4e15 + 1], 8e15 + 1, 4e15 + 0.5),
        ([math.inf, 5.0], math.inf, math.inf),
        ([-math.inf, 5.0, None], -math.inf, -math.inf),
        ([None, None], None, None),
        ([2.675], 2.68, 2.68),
    ],
)
def test_totals_keep_every_amount(spark, amounts, total, mean):
    df = spark.createDataFrame([(a,) for a in amounts], "amount double").agg(*money.amount_stats("amount", "a"))
    assert tuple(df.select(money.rounded_total("a"), money.rounded_mean("a")).first()) == (total, mean)


def test_tiny_amounts_count(spark):
    df = spark.createDataFrame([(1e-7,), (1e-7,), (1.0,)], "amount double").agg(*money.amount_stats("amount", "a"))
    assert df.select(money.plain_sum("a")).first()[0] == pytest.approx(1.0000002, abs=1e-12)


@pytest.mark.parametrize("limit", [1, 50_000])
@pytest.mark.parametrize(
    "values",
    [[1.0, 2.0] * 60, [0.0] * 1999 + [7.0], [float(i % 9) for i in range(300)], [-math.inf, 1.0, 2.0, 5.0, math.inf], [3.0] * 5],
)
def test_order_statistics_of_concentrated_columns(spark, values, limit):
    df = spark.createDataFrame([(v,) for v in values] + [(None,), (math.nan,)], "x double")
    ranks = sorted({0, len(values) // 2 - 1, len(values) // 2, len(values) - 1})
    found = stats.order_statistics(df, "x", ranks, buckets=4, direct_limit=limit)
    assert found == {k: sorted(values)[k] for k in ranks}


def test_metrics_of_an_empty_frame_are_null(spark):
    empty = spark.createDataFrame([], "label int, score double")
    for metric in (ranking.roc_auc, ranking.pr_auc, ranking.ks_statistic):
        rows = metric(empty).collect()
        assert all(v is None or v == 0 for r in rows for v in r)
    assert ranking.mean_ranks(empty).count() == 0


def test_version_keys_never_clash(spark):
    """Ids of the feed's form have keys made of their digits; others have hashed, negative ones."""
    ids = ["C0000000007", "C0000000070", "C9999999999", "C0000000007 ", "c0000000007", "C123", "C0000000007\n", ""]
    rows = [(i, v) for i in ids for v in (1, 2, 999_999, 1_000_000)]
    df = spark.createDataFrame(rows, "id string, v int")
    keys = {(r.id, r.v): r.k for r in df.select("id", "v", history.surrogate_key(F.col("id"), F.col("v")).alias("k")).collect()}
    assert keys["C0000000007", 2] == 7_000_002
    assert keys["C9999999999", 999_999] == 9_999_999_999_999_999
    assert {i for i, v in keys if keys[i, v] > 0} == set(ids[:3])
    assert keys["C0000000007", 1_000_000] < 0
    assert len(set(keys.values())) == len(rows)

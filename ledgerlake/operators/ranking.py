"""Ranking metrics of a score against a 0/1 label: mean ranks, gain curve,
ROC-AUC, PR-AUC, KS, confusion counts, threshold sweeps and PSI.

Ranks and running totals need the scores in global order.  A window with no
partition would put every row in one task, so the order is built in pieces:

1. rows collapse to one row per distinct score with its row and positive
   counts (map-side combine, so a score shared by a third of the rows
   becomes one row);
2. approximate quantiles of the distinct scores cut them into buckets, so
   tied scores always share a bucket; there are as many buckets as keep
   each near ``SCORES_PER_BUCKET`` scores, whatever the size of the input;
3. per-bucket totals (one row per bucket) become starting offsets, which
   are small and go into the plan as literals;
4. inside each bucket a window adds the running counts to the offset.

Equal scores form one step, so no result depends on row order.  Rows with a
NULL label or a NULL or NaN score are left out.  Counts are exact integers;
rates and areas are doubles.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.sources.scratch import stored

# Thresholds of the default sweep: k/20 for k = 1..19 (0.05 to 0.95).
DEFAULT_GRID = [k / 20 for k in range(1, 20)]

# Distinct scores that one task sorts at a time.
SCORES_PER_BUCKET = 200_000

# Smallest share a PSI bin may have, so that empty bins give a finite log.
PSI_FLOOR = 0.0001

# Columns of a confusion-metrics row that a threshold can be tuned on.
CONFUSION_METRICS = ["tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "specificity", "f1"]


def scored_rows(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """``label`` as int and ``score`` as double, rows with a missing value left out."""
    s = F.col(score).cast("double")
    return df.select(F.col(label).cast("int").alias("label"), s.alias("score")).where(
        F.col("label").isNotNull() & s.isNotNull() & ~F.isnan(s)
    )


class ScoreSteps:
    """One row per distinct score, ascending, with the counts strictly below it.

    ``steps`` has columns score, n, pos, below_n, below_pos; ``total_n`` and
    ``total_pos`` are the row and positive counts of the whole input.  The
    per-score frame is stored in the shared scratch space, as it feeds three
    passes.
    """

    def __init__(self, df: DataFrame, label: str = "label", score: str = "score", bucket_size: int = SCORES_PER_BUCKET):
        rows = scored_rows(df, label, score)
        spark = rows.sparkSession
        per_score = rows.groupBy("score").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos"))
        per_score = stored(spark, per_score, "score-steps")
        buckets = max(-(-per_score.count() // bucket_size), spark.sparkContext.defaultParallelism)
        probs = [i / buckets for i in range(1, buckets)]
        sketch = F.percentile_approx("score", probs or [0.5], 20 * buckets)
        cut_row = per_score.agg(sketch.alias("cuts")).first()
        cuts = sorted({c for c in (cut_row["cuts"] or []) if c is not None and math.isfinite(c)})
        splits = [-math.inf, *(cuts or [0.0]), math.inf]
        bucketed = Bucketizer(splits=splits, inputCol="score", outputCol="_bucket").transform(per_score)
        bucketed = bucketed.withColumn("_bucket", F.col("_bucket").cast("int"))
        totals = {
            r["_bucket"]: (r["n"], r["pos"])
            for r in bucketed.groupBy("_bucket").agg(F.sum("n").alias("n"), F.sum("pos").alias("pos")).collect()
        }
        off_n, off_pos, run_n, run_pos = [], [], 0, 0
        for b in range(len(splits) - 1):
            off_n.append(run_n)
            off_pos.append(run_pos)
            n, pos = totals.get(b, (0, 0))
            run_n += n
            run_pos += pos
        self.total_n = run_n
        self.total_pos = run_pos
        self.total_neg = run_n - run_pos
        b1 = F.col("_bucket") + 1
        before = Window.partitionBy("_bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
        self.steps = bucketed.select(
            "score",
            "n",
            "pos",
            (F.element_at(F.array(*[F.lit(v) for v in off_n]), b1) + F.coalesce(F.sum("n").over(before), F.lit(0)))
            .cast("long")
            .alias("below_n"),
            (F.element_at(F.array(*[F.lit(v) for v in off_pos]), b1) + F.coalesce(F.sum("pos").over(before), F.lit(0)))
            .cast("long")
            .alias("below_pos"),
        )

    def mean_rank(self) -> Column:
        """Ascending rank shared by the rows of a step: rows below + (rows in step + 1) / 2."""
        return F.col("below_n") + (F.col("n") + F.lit(1)) / F.lit(2.0)


def _rate(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def mean_ranks(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Every input row with its ascending mean rank (ties share the mean of their ranks).

    Each row finds its rank by an equi-join on the score to the per-score
    steps; a very common score is split across tasks by adaptive skew-join
    handling.
    """
    steps = ScoreSteps(df, label, score)
    ranks = steps.steps.select("score", steps.mean_rank().alias("rank"))
    return scored_rows(df, label, score).join(ranks, "score", "inner").select("label", "score", "rank")


def gain_curve(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Per distinct score: positives (tp) and negatives (fp) at or above it, precision,
    recall (tp / P) and false-positive rate (fp / N); rates are NULL on a zero denominator."""
    s = ScoreSteps(df, label, score)
    return _curve(s)


def _curve(s: ScoreSteps) -> DataFrame:
    tp = F.lit(s.total_pos) - F.col("below_pos")
    fp = F.lit(s.total_neg) - (F.col("below_n") - F.col("below_pos"))
    return s.steps.select(
        "score",
        tp.cast("long").alias("tp"),
        fp.cast("long").alias("fp"),
        "n",
        "pos",
        s.mean_rank().alias("mean_rank"),
    ).select(
        "score",
        "tp",
        "fp",
        _rate(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _rate(F.col("tp"), F.lit(s.total_pos)).alias("recall"),
        _rate(F.col("fp"), F.lit(s.total_neg)).alias("fpr"),
        "n",
        "pos",
        "mean_rank",
    )


def previous_precision() -> Column:
    """Precision of the curve point before a step (the next higher score), 1 at the start.

    That point's counts are the step's own minus the step's rows, so no
    ordered pass is needed.
    """
    prev_tp = F.col("tp") - F.col("pos")
    prev_fp = F.col("fp") - (F.col("n") - F.col("pos"))
    return F.when(prev_tp + prev_fp == 0, F.lit(1.0)).otherwise(
        prev_tp.cast("double") / (prev_tp + prev_fp).cast("double")
    )


def roc_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """(sum of positives' mean ranks - P(P+1)/2) / (P*N); NULL when P or N is 0."""
    s = ScoreSteps(df, label, score)
    p, n = float(s.total_pos), float(s.total_neg)
    rank_sum = F.sum(F.col("pos").cast("double") * s.mean_rank())
    value = (rank_sum - F.lit(p * (p + 1) / 2)) / F.lit(p * n) if p > 0 and n > 0 else F.lit(None)
    return s.steps.agg(value.cast("double").alias("roc_auc"))


def pr_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Trapezoid area under (recall, precision) over the steps in descending score, from (0, 1).

    A step raises recall by its positives over P, so its trapezoid is that
    rise times the mean of its precision and the previous point's.
    """
    s = ScoreSteps(df, label, score)
    p = float(s.total_pos)
    if p > 0:
        area = F.sum((F.col("pos") / F.lit(p)) * (F.col("precision") + previous_precision()) / F.lit(2.0))
    else:
        area = F.lit(None)
    return _curve(s).agg(area.cast("double").alias("pr_auc"))


def ks_statistic(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Largest |recall - fpr| over the steps; NULL when P or N is 0."""
    s = ScoreSteps(df, label, score)
    gap = F.max(F.abs(F.col("recall") - F.col("fpr"))) if s.total_pos > 0 and s.total_neg > 0 else F.lit(None)
    return _curve(s).agg(gap.cast("double").alias("ks"))


def _metrics(threshold: Column, tp: Column, fp: Column, tn: Column, fn: Column, extra: list[Column]) -> list[Column]:
    def zero_safe(num: Column, den: Column) -> Column:
        return F.coalesce(_rate(num, den), F.lit(0.0))

    precision = zero_safe(tp, tp + fp)
    recall = zero_safe(tp, tp + fn)
    return [
        *extra,
        threshold.cast("double").alias("threshold"),
        tp.cast("long").alias("tp"),
        fp.cast("long").alias("fp"),
        tn.cast("long").alias("tn"),
        fn.cast("long").alias("fn"),
        _rate(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        zero_safe(tn, tn + fp).alias("specificity"),
        zero_safe(precision * recall * 2, precision + recall).alias("f1"),
    ]


def threshold_sweep(
    df: DataFrame, label: str = "label", score: str = "score", thresholds: list[float] | None = None
) -> DataFrame:
    """Confusion counts and rates at each threshold (predict 1 when score >= threshold).

    All thresholds are counted in one pass: two conditional counts per
    threshold inside one aggregate, combined map-side, then unpivoted.
    """
    grid = list(DEFAULT_GRID if thresholds is None else thresholds)
    rows = scored_rows(df, label, score)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("label").alias("p")]
    for i, t in enumerate(grid):
        at_or_above = F.col("score") >= F.lit(float(t))
        aggs.append(F.count_if(at_or_above).alias(f"pp{i}"))
        aggs.append(F.count_if(at_or_above & (F.col("label") == 1)).alias(f"tp{i}"))
    counts = rows.agg(*aggs)
    structs = []
    for i, t in enumerate(grid):
        p = F.coalesce(F.col("p"), F.lit(0))
        neg = F.col("n") - p
        tp, pp = F.col(f"tp{i}"), F.col(f"pp{i}")
        fp = pp - tp
        structs.append(
            F.struct(
                *_metrics(F.lit(float(t)), tp, fp, neg - fp, p - tp, [F.lit(i + 1).alias("position")])
            )
        )
    return counts.select(F.inline(F.array(*structs)))


def confusion_metrics(df: DataFrame, label: str = "label", score: str = "score", threshold: float = 0.5) -> DataFrame:
    """One row of confusion counts and rates at ``threshold``."""
    return threshold_sweep(df, label, score, [threshold]).drop("position")


def best_threshold(sweep: DataFrame, metric: str = "f1") -> DataFrame:
    """The grid threshold with the largest ``metric``, the first position on ties.

    One row: metric, threshold, value.  An unknown metric raises ``ValueError``.
    """
    if metric not in CONFUSION_METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {', '.join(CONFUSION_METRICS)}")
    pick = F.max_by(F.struct("threshold", F.col(metric).cast("double").alias("value")),
                    F.struct(F.col(metric).cast("double"), -F.col("position")))
    return sweep.agg(pick.alias("best")).select(
        F.lit(metric).alias("metric"), F.col("best.threshold").alias("threshold"), F.col("best.value").alias("value")
    )


def _psi_edges(expected: DataFrame, column: str, lo: float, hi: float, bins: int) -> list[float]:
    from ledgerlake.operators import stats

    qs = stats.exact_quantiles(expected, column, [i / bins for i in range(bins + 1)])
    edges = sorted({q for q in qs if q is not None})
    if len(edges) < 3:
        width = (hi - lo) / bins
        return [lo + i * width for i in range(bins)] + [hi]
    edges[0], edges[-1] = lo, hi
    return edges


def psi(
    expected: DataFrame, actual: DataFrame, column: str = "score", bins: int = 10, floor: float = PSI_FLOOR
) -> DataFrame:
    """Population stability index of ``actual`` against ``expected``: sum of (a - e) * ln(a / e).

    Edges are the distinct exact quantiles of the expected values at
    0, 1/bins, ..., 1; the first and last are stretched to the range of
    both samples, and fewer than three edges fall back to ``bins`` equal
    widths over that range.  A value's bin is the number of inner edges
    strictly below it (bins closed on the right).  A share is the bin count
    over the sample's full length, NULLs included, raised to ``floor`` and
    not renormalised.  A range of one point (or none) gives 0.
    """
    v = F.col(column).cast("double")
    e = expected.select(v.alias("v"))
    a = actual.select(v.alias("v"))
    both = e.withColumn("_s", F.lit(0)).unionByName(a.withColumn("_s", F.lit(1)))
    known = F.col("v").isNotNull() & ~F.isnan("v")
    span = both.agg(
        F.min(F.when(known, F.col("v"))).alias("lo"), F.max(F.when(known, F.col("v"))).alias("hi")
    ).first()
    lo, hi = span["lo"], span["hi"]
    spark = expected.sparkSession
    if lo is None or hi is None or not (math.isfinite(lo) and math.isfinite(hi)) or lo == hi:
        return spark.range(1).select(F.lit(0.0).alias("psi"))
    edges = _psi_edges(e, "v", lo, hi, bins)
    inner = edges[1:-1]
    nbins = len(edges) - 1
    bin_of = sum((F.col("v") > F.lit(x)).cast("int") for x in inner) if inner else F.lit(0)
    aggs = [F.count_if(F.col("_s") == 0).alias("len_e"), F.count_if(F.col("_s") == 1).alias("len_a")]
    for i in range(nbins):
        aggs.append(F.count_if(known & (F.col("_s") == 0) & (bin_of == i)).alias(f"e{i}"))
        aggs.append(F.count_if(known & (F.col("_s") == 1) & (bin_of == i)).alias(f"a{i}"))
    counts = both.agg(*aggs)
    terms = []
    for i in range(nbins):
        es = F.greatest(F.try_divide(F.col(f"e{i}").cast("double"), F.col("len_e").cast("double")), F.lit(floor))
        as_ = F.greatest(F.try_divide(F.col(f"a{i}").cast("double"), F.col("len_a").cast("double")), F.lit(floor))
        terms.append((as_ - es) * F.log(as_ / es))
    return counts.select(sum(terms[1:], terms[0]).alias("psi"))

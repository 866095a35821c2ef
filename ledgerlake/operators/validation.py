"""Validation of the risk models: one report row per model.

For each model the in-sample scores are tuned to the F1-best grid threshold
and measured by ROC-AUC, PR-AUC, KS, the population stability index between
the scores of negatives and positives, and the confusion counts at the best
threshold.  Review decisions use the best threshold to investigate and
``max(0.8, min(1, best + 0.1))`` to reject.  The report also lists each
model's five most important features.

The scores of each model are written once and every metric reads that table, so
no model is scored twice.  Models are trained and measured side by side, as one
alone leaves executors idle between its many short passes.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators import labels, models, ranking
from ledgerlake.sources.scratch import stored

REPORT_DECIMALS = 4


def curve_summary(scores: DataFrame) -> dict[str, float | None]:
    """ROC-AUC, PR-AUC and KS of one (label, score) frame in one pass over its score steps."""
    s = ranking.ScoreSteps(scores)
    p, n = float(s.total_pos), float(s.total_neg)
    row = ranking._curve(s).agg(
        F.sum(F.col("pos").cast("double") * F.col("mean_rank")).alias("rank_sum"),
        F.sum(F.col("pos").cast("double") * (F.col("precision") + ranking.previous_precision()) / F.lit(2.0)).alias("pr_area"),
        F.max(F.abs(F.col("recall") - F.col("fpr"))).alias("ks"),
    ).first()
    both = p > 0 and n > 0
    return {
        "roc_auc": (row["rank_sum"] - p * (p + 1) / 2) / (p * n) if both else None,
        "pr_auc": row["pr_area"] / p if p > 0 else None,
        "ks": row["ks"] if both else None,
    }


def cross_validate(
    frame: DataFrame,
    label: str,
    features: list[str],
    folds: int = 5,
    model_names: tuple[str, ...] = models.MODEL_NAMES,
    side_by_side: int = 4,
) -> DataFrame:
    """Train each model once per fold on the other folds, and measure it on the fold.

    A row's fold follows from its features, so exact copies share one and no model
    is measured on rows that it has seen.  Rows that lack the label or a feature
    take no part.  Several models are trained at a time, as one alone leaves
    executors idle between its passes.  Returns ``model, fold, held_out_rows,
    roc_auc, pr_auc, ks``; a metric is NULL where a fold holds one class only.
    """
    spark = frame.sparkSession
    values = F.xxhash64(*features, F.lit("fold"))
    dealt = models.training_rows(frame, label, features).withColumn("_fold", (F.pmod(values, F.lit(folds)) + 1).cast("int"))
    dealt = stored(spark, dealt, "folds", "_fold")

    def measure(task: tuple[str, int]) -> tuple:
        name, fold = task
        model = models.fit_risk_model(dealt.where(F.col("_fold") != fold).drop("_fold"), name, label, features)
        held_out = dealt.where(F.col("_fold") == fold).drop("_fold")
        scores = models.risk_scores(model, name, held_out, features).select(F.col(label).cast("int").alias("label"), "score")
        scores = stored(spark, scores, "fold-scores")
        return name, fold, scores.count(), *curve_summary(scores).values()

    tasks = [(name, fold) for name in model_names for fold in range(1, folds + 1)]
    with ThreadPool(side_by_side) as pool:
        rows = pool.map(inheritable_thread_target(spark)(measure), tasks, chunksize=1)
    return spark.createDataFrame(rows, "model string, fold int, held_out_rows long, roc_auc double, pr_auc double, ks double")


def validate_models(
    frame: DataFrame,
    label: str = "fraud_flag",
    features: list[str] | None = None,
    model_names: tuple[str, ...] = models.MODEL_NAMES,
    thresholds: list[float] | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train, score and validate each named model on ``frame`` (which carries ``label``).

    Returns one row per model: model, target, features, row_count,
    best_threshold, roc_auc, pr_auc, ks, psi, the confusion counts and rates
    at the best threshold, decision_counts (map) and top_features.  Metrics
    are rounded to four decimals.  With ``model_dir`` each fitted model is
    saved under it.
    """
    features = list(features or [c for c in frame.columns if c != label])
    spark = frame.sparkSession
    train = stored(spark, models.training_rows(frame, label, features), "training-rows")
    row_count = train.count()

    def fit(name: str) -> tuple:
        model = models.fit_risk_model(train, name, label, features)
        if model_dir:
            models.save_model(model, f"{model_dir.rstrip('/')}/{name}")
        scored = models.risk_scores(model, name, train, features)
        return model, stored(spark, scored.select(F.col(label).cast("int").alias("label"), "score"), "model-scores")

    def measure(name: str) -> tuple:
        model, scores = fit(name)
        sweep = ranking.threshold_sweep(scores, thresholds=thresholds)
        best = ranking.best_threshold(sweep, "f1").first()
        best_t = float(best["threshold"])
        summary = curve_summary(scores)
        psi = ranking.psi(scores.where(F.col("label") == 0), scores.where(F.col("label") == 1)).first()["psi"]
        confusion = ranking.confusion_metrics(scores, threshold=best_t).first().asDict()
        reject = max(labels.REJECT_THRESHOLD, min(1.0, best_t + 0.1))
        decided = labels.review_decisions(scores, "score", reject=reject, investigate=best_t)
        counts = {r["decision"]: r["n"] for r in labels.decision_counts(decided).collect()}
        return (name, best_t, summary, psi, confusion, counts), models.importance_table(model, name, train)

    with ThreadPool(len(model_names)) as pool:
        measured = pool.map(inheritable_thread_target(spark)(measure), model_names, chunksize=1)
    rows, importance_parts = zip(*measured)

    def r4(v):
        return None if v is None else round(float(v), REPORT_DECIMALS)

    report_rows = [
        (
            name, label, features, row_count, best_t,
            r4(summary["roc_auc"]), r4(summary["pr_auc"]), r4(summary["ks"]), r4(psi),
            confusion["tp"], confusion["fp"], confusion["tn"], confusion["fn"],
            r4(confusion["accuracy"]), r4(confusion["precision"]), r4(confusion["recall"]),
            r4(confusion["specificity"]), r4(confusion["f1"]), counts,
        )
        for name, best_t, summary, psi, confusion, counts in rows
    ]
    schema = (
        "model string, target string, features array<string>, row_count bigint, best_threshold double, "
        "roc_auc double, pr_auc double, ks double, psi double, tp bigint, fp bigint, tn bigint, fn bigint, "
        "accuracy double, precision double, recall double, specificity double, f1 double, "
        "decision_counts map<string,bigint>"
    )
    report = spark.createDataFrame(report_rows, schema)
    importances = importance_parts[0]
    for part in importance_parts[1:]:
        importances = importances.unionByName(part)
    top = (
        models.top_features(importances)
        .groupBy("model")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "feature", "importance"))).alias("top_features"))
    )
    return report.join(top, "model", "left")

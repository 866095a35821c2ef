"""Modelling jobs: each reads the feeds from ``data_dir`` and returns a DataFrame.

The modelling frame (``model_frame``: outcome ``y``, features ``x1``, ``x2``)
feeds least squares, the median risk label and the three risk classifiers.
Score validation metrics are also offered over a fixed formula score,
``1 / (1 + exp(1.5 - x1))``, so that they can be checked without a fit.
Fitted models, predictions and reports are saved under the lake folder
(see ``ledgerlake.settings``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import settings
from ledgerlake.operators import labels, models, prep, ranking, validation
from ledgerlake.plans import payments
from ledgerlake.sources import readers, sinks

TARGET = "y"
FEATURES = ["x1", "x2"]
LABEL = "fraud_flag"
# Columns a modelling frame is checked for, in the order they are reported.
REQUIRED_COLUMNS = ["x1", "y", "target", "x2"]
# Quarter ends compared by the bureau score drift check.
DRIFT_BASELINE_DATE = _dt.date(2024, 12, 31)
DRIFT_CURRENT_DATE = _dt.date(2025, 12, 31)


def _frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_model_input(spark, readers.table_path(data_dir, "model_frame"))


def _model_path(spark: SparkSession, name: str) -> str:
    return settings.output_path(spark, "models", name)


def formula_score(x: str = "x1") -> Column:
    """The fixed logistic score 1 / (1 + exp(1.5 - x)) used to check the metrics."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(1.5) - F.col(x)))


def labelled_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling frame with ``fraud_flag``: y at or above its exact median."""
    return labels.median_label(_frame(spark, data_dir), TARGET, LABEL)


def formula_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """label and score for every modelling row with x1 present, repeats counted."""
    framed = labelled_frame(spark, data_dir).where(F.col("x1").isNotNull())
    return framed.select(F.col(LABEL).alias("label"), formula_score().alias("score"))


# ---------------------------------------------------------------- inputs and preparation

def scan_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling frame with inferred types; a missing input fails."""
    return _frame(spark, data_dir)


def clean_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account master with snake-case names and trimmed text values."""
    return prep.clean_frame(payments.scan_accounts(spark, data_dir))


def required_columns_check(
    spark: SparkSession, data_dir: str, required: list[str] | None = None, fail: bool = False
) -> DataFrame:
    """Required columns the modelling frame lacks, with their position asked.

    With ``fail`` the job raises ``ValueError`` naming them instead.
    """
    frame = _frame(spark, data_dir)
    wanted = list(required or REQUIRED_COLUMNS)
    if fail:
        prep.require_columns(frame, wanted)
    return prep.missing_columns_report(spark, frame, wanted)


def binary_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver payments' high-value flag as a 0/1 label."""
    silver = payments.silver_frame(spark, data_dir)
    return labels.binary_label(silver, "is_high_value", "label").select("transaction_id", "label")


def median_risk_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_frame(spark, data_dir).select(TARGET, *FEATURES, LABEL)


def approx_median_risk_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.approx_median_label(_frame(spark, data_dir), TARGET, LABEL).select(TARGET, *FEATURES, LABEL)


# ---------------------------------------------------------------- least squares

def ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of y on x1 and x2; the fitted model is saved."""
    frame = _frame(spark, data_dir)
    model = models.fit_least_squares(frame, TARGET, FEATURES)
    models.save_model(model, _model_path(spark, "least_squares"))
    return models.coefficient_table(model, frame)


def ols_intercept_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model with no features: every row's prediction is the mean of y."""
    frame = _frame(spark, data_dir)
    model = models.fit_least_squares(frame, TARGET, [])
    return models.predict(model, frame.select(TARGET), []).select(TARGET, "prediction")


def ols_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every modelling row scored by the least-squares fit; predictions are written and read back."""
    frame = _frame(spark, data_dir)
    model = models.fit_least_squares(frame, TARGET, FEATURES)
    scored = models.predict(model, frame.select(TARGET, *FEATURES), FEATURES)
    path = settings.output_path(spark, "predictions", "least_squares")
    scored.write.parquet(path, mode="overwrite")
    return spark.read.parquet(path)


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the least-squares model and its predictions, reload the model and score again.

    Both predictions come from one pass: the reloaded model scores the
    output of the original one.
    """
    frame = _frame(spark, data_dir).select(TARGET, *FEATURES)
    model = models.fit_least_squares(frame, TARGET, FEATURES)
    path = _model_path(spark, "least_squares")
    models.save_model(model, path)
    scored = models.predict(model, frame, FEATURES)
    scored.write.parquet(settings.output_path(spark, "predictions", "least_squares"), mode="overwrite")
    reloaded = models.load_model(path)
    again = models.predict(reloaded, scored, FEATURES, output="reloaded_prediction")
    return again.select(TARGET, *FEATURES, "prediction", "reloaded_prediction")


# ---------------------------------------------------------------- classifiers

def _fit(spark: SparkSession, data_dir: str, name: str):
    framed = labelled_frame(spark, data_dir)
    model = models.fit_risk_model(framed, name, LABEL, FEATURES)
    models.save_model(model, _model_path(spark, name))
    return framed, model


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logistic regression of the median risk label on x1 and x2."""
    framed, model = _fit(spark, data_dir, models.LOGISTIC)
    return models.coefficient_table(model, framed)


def _scores(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    framed, model = _fit(spark, data_dir, name)
    complete = framed.where(F.col("x1").isNotNull() & F.col("x2").isNotNull()).select(TARGET, *FEATURES, LABEL)
    scored = models.risk_scores(model, name, complete, FEATURES)
    return scored.select(F.lit(name).alias("model"), TARGET, *FEATURES, LABEL, "score")


def model_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC-AUC, PR-AUC and KS of the logistic baseline and its challengers on rows they were not trained on."""
    found = validation.cross_validate(labelled_frame(spark, data_dir).select(TARGET, *FEATURES, LABEL), LABEL, FEATURES)
    name = F.when(F.col("model") == models.GRADIENT_BOOSTING, "boosted_trees").otherwise(F.col("model"))
    return found.withColumn("model", name)


def risk_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete modelling row with the logistic model's probability of the risk label."""
    return _scores(spark, data_dir, models.LOGISTIC)


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete modelling row with the 200-tree forest's class-1 probability."""
    return _scores(spark, data_dir, models.RANDOM_FOREST)


def boosted_trees_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete modelling row with the 50-round boosted trees' class-1 probability."""
    return _scores(spark, data_dir, models.GRADIENT_BOOSTING)


def logistic_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    framed, model = _fit(spark, data_dir, models.LOGISTIC)
    return models.importance_table(model, models.LOGISTIC, framed).select("model", "feature", "importance")


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean impurity decrease of the forest and gain of the boosted trees, per feature."""
    parts = []
    for name in (models.RANDOM_FOREST, models.GRADIENT_BOOSTING):
        framed, model = _fit(spark, data_dir, name)
        parts.append(models.importance_table(model, name, framed))
    return parts[0].unionByName(parts[1]).select("model", "feature", "importance")


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most important features of the logistic model."""
    framed, model = _fit(spark, data_dir, models.LOGISTIC)
    return models.top_features(models.importance_table(model, models.LOGISTIC, framed))


# ---------------------------------------------------------------- score validation

def score_mean_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.mean_ranks(formula_scores(spark, data_dir))


def score_gain_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.gain_curve(formula_scores(spark, data_dir)).select(
        "score", "tp", "fp", "precision", "recall", "fpr"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.roc_auc(formula_scores(spark, data_dir))


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.pr_auc(formula_scores(spark, data_dir))


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.ks_statistic(formula_scores(spark, data_dir))


def confusion_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return ranking.confusion_metrics(formula_scores(spark, data_dir), threshold=threshold)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.threshold_sweep(formula_scores(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str, metric: str = "f1") -> DataFrame:
    return ranking.best_threshold(ranking.threshold_sweep(formula_scores(spark, data_dir)), metric)


def psi_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI between the formula scores of negatives (expected) and positives (actual)."""
    scores = formula_scores(spark, data_dir)
    return ranking.psi(scores.where(F.col("label") == 0), scores.where(F.col("label") == 1))


def risk_score_drift_psi(
    spark: SparkSession, data_dir: str,
    baseline: _dt.date = DRIFT_BASELINE_DATE, current: _dt.date = DRIFT_CURRENT_DATE,
) -> DataFrame:
    """PSI of bureau risk scores at ``current`` against those at ``baseline``."""
    scores = payments.scan_risk_scores(spark, data_dir)
    return ranking.psi(
        scores.where(F.col("score_date") == F.lit(baseline)),
        scores.where(F.col("score_date") == F.lit(current)),
        column="risk_score",
    )


def review_decisions(
    spark: SparkSession, data_dir: str,
    reject: float = labels.REJECT_THRESHOLD, investigate: float = labels.INVESTIGATE_THRESHOLD,
) -> DataFrame:
    """Approve, investigate or reject each bureau score (score = risk_score / 100)."""
    scores = payments.scan_risk_scores(spark, data_dir).select(
        "customer_id", "score_date", (F.col("risk_score").cast("double") / F.lit(100.0)).alias("score")
    )
    return labels.review_decisions(scores, "score", reject, investigate)


def decision_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.decision_counts(review_decisions(spark, data_dir))


# ---------------------------------------------------------------- full jobs

def model_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validate the three risk models; the report is saved as JSON."""
    framed = labelled_frame(spark, data_dir).select(LABEL, *FEATURES)
    report = validation.validate_models(framed, LABEL, FEATURES, model_dir=settings.output_path(spark, "models"))
    sinks.write_validation_report_json(report, settings.output_path(spark, "reports", "model_validation"))
    return report


def modelling_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling job end to end.

    Read and clean the frame, check it has the target, fit least squares of
    the target on every other column and save the model and predictions,
    add the median risk label, then train, validate and save the
    classifiers and the validation report.  Returns the report.
    """
    frame = prep.clean_frame(_frame(spark, data_dir))
    prep.require_columns(frame, [TARGET])
    features = [c for c in frame.columns if c != TARGET]
    ols = models.fit_least_squares(frame, TARGET, features)
    models.save_model(ols, _model_path(spark, "least_squares"))
    predictions = settings.output_path(spark, "predictions", "least_squares")
    models.predict(ols, frame, features).write.parquet(predictions, mode="overwrite")
    framed = labels.risk_label(frame, TARGET, LABEL).select(LABEL, *features)
    report = validation.validate_models(framed, LABEL, features, model_dir=settings.output_path(spark, "models"))
    sinks.write_validation_report_json(report, settings.output_path(spark, "reports", "model_validation"))
    return report

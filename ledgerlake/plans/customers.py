"""Customer jobs: each reads the feeds from ``data_dir`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import settings
from ledgerlake.operators import behaviour, customers, labels, models, validation
from ledgerlake.plans import payments
from ledgerlake.sources import readers, sinks
from ledgerlake.sources.scratch import stored


def linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of customers tied together by shared accounts, for fraud review."""
    return customers.linked_customers(payments.silver_frame(spark, data_dir), payments.scan_accounts(spark, data_dir))


def customer_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training table for risk models: behaviour before each scoring, and the next scoring's outcome."""
    return customers.risk_features(
        payments.scan_risk_scores(spark, data_dir),
        payments.silver_frame(spark, data_dir),
        payments.scan_merchant_categories(spark, data_dir),
        tasks=payments.payment_tasks(spark, data_dir),
    )


def denormalised_payments(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Silver payments with all their lookups in one wide table for dashboards; replaces the gold table."""
    wide = customers.denormalised_payments(
        payments.silver_frame(spark, data_dir),
        payments.scan_accounts(spark, data_dir),
        payments.scan_merchant_categories(spark, data_dir),
        payments.history_frame(spark, data_dir, with_update_time=True),
        payments.scan_risk_scores(spark, data_dir),
    )
    path = settings.layer_path(spark, "gold", "denormalised_payments", lake_dir)
    wide.hint("rebalance", "month").write.parquet(path, mode="overwrite", partitionBy="month")
    return readers.read_layer(spark, path, wide.schema)


def payment_final_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments that the feed sent more than once, resolved into one row each."""
    tasks = payments.payment_tasks(spark, data_dir)
    final = stored(spark, customers.final_payments(payments.silver_frame(spark, data_dir), tasks), "final-payments")
    return customers.with_reused_ids(final).select(
        "transaction_id", "customer_id", "event_date", "amount", "currency", "status",
        "first_received_at", "last_received_at", "version_count", "id_reused",
    )


def payment_behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment against its customer's earlier behaviour, as input for fraud models and reviewers."""
    return behaviour.payment_behaviour(payments.silver_frame(spark, data_dir))


def risk_migration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How customers move between risk segments from one scoring to the next, for credit-risk reporting."""
    return customers.risk_migration(payments.scan_risk_scores(spark, data_dir))


def _forecast_inputs() -> dict:
    """What the forecast learns from; a missing value counts as 0, and a missing score has a flag of its own."""
    known = F.coalesce(F.col("risk_score").between(0, 100), F.lit(False))
    amount = F.when(F.col("total_amount") < float("inf"), F.col("total_amount"))
    inputs = {
        "_score": F.when(known, F.col("risk_score") / 100),
        "_no_score": (~known).cast("double"),
        "_payments": F.log1p("payment_count"),
        "_amount": F.log1p(amount),
        "_high_value": F.try_divide("high_value_count", "payment_count"),
        "_high_risk": F.try_divide("high_risk_count", "payment_count"),
    }
    return {name: F.coalesce(value.cast("double"), F.lit(0.0)) for name, value in inputs.items()}


def high_risk_forecast(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Which customers will be high risk at their next scoring, learned from all but the latest one.

    The latest scoring date is for testing: a row trains the model only if its
    outcome was known before that date.  The fitted model is saved, and a report
    on the rows whose outcome fell on the test date.  Returns every row that did
    not train the model, with its probability and review decision.  Without any
    row to learn from, every probability is 0.5.
    """
    features = stored(spark, customer_risk_features(spark, data_dir), "risk-features")
    inputs = _forecast_inputs()
    rows = features.withColumns(inputs)
    test_date = features.agg(F.max("score_date")).first()[0]
    known_before = F.coalesce(F.col("next_high").isNotNull() & (F.col("next_score_date") < F.lit(test_date)), F.lit(False))
    training, others = rows.where(known_before), rows.where(~known_before)
    if training.isEmpty():
        scored = others.withColumn("probability", F.lit(0.5))
    else:
        fit = LogisticRegression(featuresCol="_inputs", labelCol="next_high", probabilityCol="_probability", regParam=1e-4)
        model = Pipeline(stages=[VectorAssembler(inputCols=list(inputs), outputCol="_inputs"), fit]).fit(training)
        models.save_model(model, settings.output_path(spark, "models", "high_risk_forecast", root=lake_dir))
        scored = model.transform(others).withColumn("probability", vector_to_array("_probability")[1])
    scored = stored(spark, scored.select(*features.columns, "probability"), "risk-forecast")
    held_out = scored.where((F.col("next_score_date") == F.lit(test_date)) & F.col("next_high").isNotNull())
    summary = validation.curve_summary(held_out.select(F.col("next_high").alias("label"), F.col("probability").alias("score")))
    report = spark.createDataFrame([(str(test_date), *summary.values())], "test_date string, roc_auc double, pr_auc double, ks double")
    sinks.write_validation_report_json(report, settings.output_path(spark, "reports", "high_risk_forecast", root=lake_dir))
    return labels.review_decisions(scored, "probability").select("customer_id", "score_date", "probability", "decision")

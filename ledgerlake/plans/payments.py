"""Payment lakehouse jobs: each reads the raw feeds from ``data_dir`` and returns a DataFrame.

A job builds its plan lazily from the feeds; where its output is a layer
table it replaces that table under the lake folder (see
``ledgerlake.settings``) and returns the table read back, which also cuts the
lineage for whoever consumes it.  ``data_dir`` holds one Parquet dataset per
feed: ``payment_events``, ``customer_profiles``, ``account_master``,
``merchant_categories`` and ``risk_score_history``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import settings
from ledgerlake.operators import history as hist
from ledgerlake.operators import layers, marts, quality, reconcile
from ledgerlake.sources import readers, schemas, sinks
from ledgerlake.sources.scratch import stored

# Layer tables, their locations under the lake folder and partition columns.
LAYER_TABLES = {
    "bronze.transactions": ("bronze", "transactions", ("event_date",), schemas.BRONZE),
    "bronze.rejected_transactions": ("bronze", "rejected_transactions", ("event_date",), schemas.REJECTED),
    "silver.clean_transactions": ("silver", "clean_transactions", ("event_date",), schemas.SILVER),
    "silver.customer_profile_history": ("silver", "customer_profile_history", (), schemas.PROFILE_HISTORY),
    "silver.transaction_monitoring_features": (
        "silver", "transaction_monitoring_features", ("event_date",), schemas.MONITORING_FEATURES),
    "gold.customer_risk_summary": ("gold", "customer_risk_summary", ("month",), schemas.CUSTOMER_RISK_SUMMARY),
    "gold.monthly_revenue_summary": ("gold", "monthly_revenue_summary", ("month",), schemas.MONTHLY_REVENUE_SUMMARY),
}

#: Payments that one task holds at a time where they are grouped into nearly as many groups.
PAYMENTS_PER_TASK = 500_000


# ---------------------------------------------------------------- inputs

def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_transactions(spark, readers.table_path(data_dir, "payment_events"))


def raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_customers(spark, readers.table_path(data_dir, "customer_profiles"))


def bronze_frame(spark: SparkSession, data_dir: str, load_time: _dt.datetime | None = None) -> DataFrame:
    return layers.bronze_transactions(raw_transactions(spark, data_dir), load_time or settings.load_time())


def payment_tasks(spark: SparkSession, data_dir: str) -> int:
    """How many tasks to deal the payments over where a task has to hold its share of them."""
    return raw_transactions(spark, data_dir).count() // PAYMENTS_PER_TASK + 1


def classified_frame(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return layers.classify_transactions(bronze_frame(spark, data_dir), raw_customers(spark, data_dir), strict=strict)


def silver_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.silver_transactions(bronze_frame(spark, data_dir), raw_customers(spark, data_dir))


def history_frame(spark: SparkSession, data_dir: str, with_update_time: bool = False) -> DataFrame:
    return hist.profile_history(raw_customers(spark, data_dir), with_update_time=with_update_time)


def judged_by_day(spark: SparkSession, raw: DataFrame, customers: DataFrame, load_time: _dt.datetime) -> DataFrame:
    """Bronze payments with their verdicts, stored so that the rows of a day lie together.

    Tables partitioned by event date are written from it as it lies, so payments
    are shuffled twice in all, however many tables they go to.
    """
    bronze = layers.bronze_transactions(raw, load_time)
    stamps = {"ingested_at": F.lit(load_time).cast("timestamp"), "source_system": F.lit(layers.SOURCE_SYSTEM)}
    judged = layers.classify_transactions(bronze.drop(*stamps), customers)
    return stored(spark, judged.hint("rebalance", "event_date"), "payment-verdicts").withColumns(stamps)


def write_layer(
    spark: SparkSession, df: DataFrame, table: str, lake_dir: str | None = None, by_day: bool = False
) -> DataFrame:
    """Replace a layer table and return it read back under its schema.

    Rows are rebalanced on the partition columns, so that few tasks write each
    partition folder and adaptive execution splits a heavy one.  Rows that lie
    together already, as :func:`judged_by_day` stores them, are written ``by_day``.
    """
    layer, name, parts, schema = LAYER_TABLES[table]
    path = settings.layer_path(spark, layer, name, lake_dir)
    rows = df.select(*schemas.column_names(schema))
    rows = rows.hint("rebalance", *parts) if parts and not by_day else rows
    rows.write.parquet(path, mode="overwrite", partitionBy=list(parts) or None, compression="zstd")
    return readers.read_layer(spark, path, schema)


# ---------------------------------------------------------------- scans

def scan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw payment feed under its fixed ten-column schema."""
    return raw_transactions(spark, data_dir)


def scan_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw profile feed under its fixed six-column schema."""
    return raw_customers(spark, data_dir)


def scan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_accounts(spark, readers.table_path(data_dir, "account_master"))


def scan_merchant_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_merchant_categories(spark, readers.table_path(data_dir, "merchant_categories"))


def scan_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_risk_scores(spark, readers.table_path(data_dir, "risk_score_history"))


# ---------------------------------------------------------------- layers

def bronze_transactions(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Standardise every raw payment into bronze and replace the bronze table."""
    return write_layer(spark, bronze_frame(spark, data_dir), "bronze.transactions", lake_dir)


def silver_transactions(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Valid payments of known customers, banded; replaces the silver table."""
    return write_layer(spark, silver_frame(spark, data_dir), "silver.clean_transactions", lake_dir)


def rejected_transactions(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Quarantined payments with their first failing reason; replaces the quarantine table."""
    rejected = layers.rejected_from_classified(classified_frame(spark, data_dir))
    return write_layer(spark, rejected, "bronze.rejected_transactions", lake_dir)


def strict_validation_split(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Every bronze payment judged by the strict rules; writes the valid and quarantine tables.

    The verdicts are written once, partitioned by validity, and both tables
    are folders of that one write, so the split costs a single pass.
    """
    split = layers.strict_validation_split(bronze_frame(spark, data_dir), raw_customers(spark, data_dir))
    path = settings.layer_path(spark, "silver", "strict_validation_split", lake_dir)
    split.write.parquet(path, mode="overwrite", partitionBy="is_valid")
    return readers.read_layer(spark, path, split.schema)


def monitoring_features(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Per-payment monitoring flags from silver; replaces the features table."""
    feats = layers.monitoring_features(silver_frame(spark, data_dir))
    return write_layer(spark, feats, "silver.transaction_monitoring_features", lake_dir)


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze payments whose customer is not in the profile feed."""
    return layers.orphan_transactions(bronze_frame(spark, data_dir), raw_customers(spark, data_dir))


def profile_history(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Type-2 profile history; replaces the history table."""
    return write_layer(spark, history_frame(spark, data_dir), "silver.customer_profile_history", lake_dir)


def current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's current profile version."""
    return hist.current_profiles(history_frame(spark, data_dir))


# ---------------------------------------------------------------- marts

def customer_risk_summary(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Monthly activity by current risk segment and city; replaces the gold table."""
    summary = marts.customer_risk_summary(silver_frame(spark, data_dir), history_frame(spark, data_dir))
    return write_layer(spark, summary, "gold.customer_risk_summary", lake_dir)


def account_spend_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly silver spend per account type and region."""
    return marts.account_spend_by_type(silver_frame(spark, data_dir), scan_accounts(spark, data_dir))


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each month's revenue changed through payments that arrived after the month had closed."""
    return marts.month_close_restatement(silver_frame(spark, data_dir))


def approx_customer_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk summary with approximate distinct customer counts."""
    return marts.approx_customer_risk_summary(silver_frame(spark, data_dir), history_frame(spark, data_dir))


def risk_summary_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk summary with the profile version in force at each payment's time."""
    return marts.risk_summary_point_in_time(
        silver_frame(spark, data_dir), history_frame(spark, data_dir, with_update_time=True)
    )


def monthly_revenue_summary(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Monthly revenue by currency and category; replaces the gold table."""
    summary = marts.monthly_revenue_summary(silver_frame(spark, data_dir))
    return write_layer(spark, summary, "gold.monthly_revenue_summary", lake_dir)


def customer_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.customer_monthly_summary(silver_frame(spark, data_dir))


def rolling_three_month_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.rolling_three_month_spend(customer_monthly_summary(spark, data_dir))


def month_over_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.month_over_month_change(customer_monthly_summary(spark, data_dir))


def customer_spend_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.customer_spend_trends(customer_monthly_summary(spark, data_dir))


def daily_amount_range(
    spark: SparkSession, data_dir: str,
    start_date: _dt.date = _dt.date(2025, 1, 1), end_date: _dt.date = _dt.date(2025, 3, 31),
) -> DataFrame:
    return marts.daily_amount_range(silver_frame(spark, data_dir), start_date, end_date)


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.duplicate_transaction_ids(silver_frame(spark, data_dir), payment_tasks(spark, data_dir))


def outlier_review_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.outlier_review_list(silver_frame(spark, data_dir))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.reject_reason_counts(layers.rejected_from_classified(classified_frame(spark, data_dir)))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of silver amounts."""
    return marts.approx_amount_quantiles(silver_frame(spark, data_dir))


# ---------------------------------------------------------------- checks

def quality_report(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """The nine quality checks; the report is also saved as one JSON document."""
    report = stored(spark, quality.quality_report(classified_frame(spark, data_dir)), "quality-report")
    path = settings.output_path(spark, "reports", "data_quality", root=lake_dir)
    sinks.write_quality_report_json(report, path)
    return report


def accuracy_violation_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.accuracy_violation_count(bronze_frame(spark, data_dir))


def feed_age_check(
    spark: SparkSession, data_dir: str, as_of: _dt.date = _dt.date(2026, 1, 1), max_age_days: int = 45
) -> DataFrame:
    return quality.feed_age_check(silver_frame(spark, data_dir), as_of, max_age_days)


def orphans_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphans_by_customer(bronze_frame(spark, data_dir), current_profiles(spark, data_dir))


def reconciliation_report(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Layer reconciliation as the job reports it; also saved as a one-file CSV.

    Every payment is judged once, and only the columns that are compared are kept.
    """
    compared = ["transaction_id", "transaction_ts", "amount", "currency", "merchant_category", "is_silver", "reject_reason"]
    verdicts = stored(spark, classified_frame(spark, data_dir).select(*compared), "payment-verdicts")
    silver = verdicts.where("is_silver")
    report = reconcile.reconciliation_report(
        raw_transactions(spark, data_dir),
        verdicts,
        verdicts.where("reject_reason IS NOT NULL"),
        silver,
        marts.monthly_revenue_summary(silver),
    )
    report = stored(spark, report, "reconciliation-report")
    path = settings.output_path(spark, "reports", "reconciliation", root=lake_dir)
    sinks.write_reconciliation_csv(report, path)
    return report


def strict_reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    classified = classified_frame(spark, data_dir)
    silver = layers.silver_from_classified(classified)
    return reconcile.strict_reconciliation_report(
        raw_transactions(spark, data_dir),
        classified,
        classified,
        silver,
        layers.rejected_from_classified(classified),
        marts.monthly_revenue_summary(silver),
    )


def row_conservation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    classified = classified_frame(spark, data_dir)
    return reconcile.row_conservation(
        classified, layers.silver_from_classified(classified), layers.rejected_from_classified(classified)
    )


def valid_amount_not_in_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    classified = classified_frame(spark, data_dir)
    return reconcile.valid_amount_not_in_rejects(classified, layers.rejected_from_classified(classified))


# ---------------------------------------------------------------- exports

def transactions_csv_export(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Export silver payments as one CSV file with a header, replacing the last export."""
    cols = ["transaction_id", "customer_id", "event_date", "amount", "currency", "merchant_category"]
    path = settings.output_path(spark, "exports", "silver_transactions_csv", root=lake_dir)
    return sinks.export_csv(silver_frame(spark, data_dir).select(*cols), path)

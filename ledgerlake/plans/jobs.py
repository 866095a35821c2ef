"""Whole jobs over the payment lakehouse: full refresh, catalog setup and the
incremental profile history merge.  Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import settings
from ledgerlake.operators import history as hist
from ledgerlake.operators import layers, marts, quality, reconcile, upsert
from ledgerlake.plans import payments
from ledgerlake.plans.maintenance import forget_loads
from ledgerlake.sources import schemas, sinks

# Layer schemas created in the catalog.
LAYER_SCHEMAS = ("bronze", "silver", "gold")


def lakehouse_refresh(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, load_time: _dt.datetime | None = None
) -> DataFrame:
    """Full refresh: raw payments and profiles to the seven layer tables and two reports.

    Every payment is parsed and judged once, and the verdicts are stored day by
    day; bronze, quarantine, silver and its features are written from there.
    Silver is read back for the gold marts.  One load time stamps every row.  Failed quality checks do not stop the job.  Returns one row per
    table with the rows read back from it.
    """
    stamp = load_time or settings.load_time()
    raw, customers = payments.raw_transactions(spark, data_dir), payments.raw_customers(spark, data_dir)
    return refresh_layers(spark, raw, customers, lake_dir, stamp)


def refresh_layers(
    spark: SparkSession, raw: DataFrame, customers: DataFrame, lake_dir: str | None = None, stamp: _dt.datetime | None = None
) -> DataFrame:
    """:func:`lakehouse_refresh` of the given feeds."""
    stamp = stamp or settings.load_time()
    forget_loads(spark, lake_dir)

    def write(df: DataFrame, table: str, by_day: bool = False) -> DataFrame:
        return payments.write_layer(spark, df, table, lake_dir, by_day)

    classified = payments.judged_by_day(spark, raw, customers, stamp)
    valid = layers.silver_from_classified(classified)
    bronze = write(classified, "bronze.transactions", by_day=True)
    rejected = write(layers.rejected_from_classified(classified), "bronze.rejected_transactions", by_day=True)
    silver = write(valid, "silver.clean_transactions", by_day=True)
    features = write(layers.monitoring_features(valid), "silver.transaction_monitoring_features", by_day=True)
    history = write(hist.profile_history(customers), "silver.customer_profile_history")
    risk = write(marts.customer_risk_summary(silver, history), "gold.customer_risk_summary")
    revenue = write(marts.monthly_revenue_summary(silver), "gold.monthly_revenue_summary")

    report = quality.quality_report(classified)
    sinks.write_quality_report_json(report, settings.output_path(spark, "reports", "data_quality", root=lake_dir))
    recon = reconcile.reconciliation_report(raw, bronze, rejected, silver, revenue)
    sinks.write_reconciliation_csv(recon, settings.output_path(spark, "reports", "reconciliation", root=lake_dir))

    tables = {
        "bronze.transactions": bronze,
        "bronze.rejected_transactions": rejected,
        "silver.clean_transactions": silver,
        "silver.customer_profile_history": history,
        "silver.transaction_monitoring_features": features,
        "gold.customer_risk_summary": risk,
        "gold.monthly_revenue_summary": revenue,
    }
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def _ddl_columns(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def layer_catalog_setup(spark: SparkSession, data_dir: str | None = None, lake_dir: str | None = None) -> DataFrame:
    """Create the bronze, silver and gold schemas and typed layer tables if absent.

    Each table is an external Parquet table over its layer folder, with the
    partition columns the jobs write, so the catalog reads what the jobs
    store.  Bronze text columns are unbounded strings so that bad rows can
    land.  Returns the catalog's listing of the layer tables.
    """
    for name in LAYER_SCHEMAS:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name}")
    for table, (layer, folder, parts, schema) in payments.LAYER_TABLES.items():
        location = settings.layer_path(spark, layer, folder, lake_dir)
        partitioned = f" PARTITIONED BY ({', '.join(parts)})" if parts else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({_ddl_columns(schema)}) USING parquet"
            f"{partitioned} LOCATION '{location}'"
        )
    listings = [
        spark.sql(f"SHOW TABLES IN {name}").select(
            F.col("namespace").alias("schema_name"), F.col("tableName").alias("table_name")
        )
        for name in LAYER_SCHEMAS
    ]
    out = listings[0]
    for part in listings[1:]:
        out = out.unionByName(part)
    return out


def profile_history_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, buckets: int = upsert.DEFAULT_BUCKETS
) -> DataFrame:
    """Build the profile history by merging the feed month by month (NULL times first).

    Starts from an empty table at ``silver/customer_profile_history_merged``
    and merges one month of profile versions at a time; returns the table.
    """
    path = settings.layer_path(spark, "silver", "customer_profile_history_merged", lake_dir)
    customers = payments.raw_customers(spark, data_dir)
    upsert.create_empty(spark, path)
    for month in upsert.batch_months(customers):
        upsert.merge_batch(spark, path, upsert.month_batch(customers, month), buckets)
    return upsert.read_history(spark, path).select(*schemas.column_names(schemas.PROFILE_HISTORY))

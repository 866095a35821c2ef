"""Whole jobs: refresh row counts, catalog setup and the incremental history merge."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerlake.operators import upsert
from ledgerlake.plans import jobs
from ledgerlake.plans import payments as P
from ledgerlake.plans import payments_sql as Q
from tests.frames import assert_same_rows, duck, duck_rows, spark_rows


def test_refresh_counts_equal_the_layer_queries(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    lake = str(tmp_path / "lake")
    counts = {r["table_name"]: r["row_count"] for r in jobs.lakehouse_refresh(spark, data_dir, lake_dir=lake).collect()}
    con = duck(data_dir)

    def n(sql):
        return con.sql(f"SELECT count(*) FROM ({sql})").fetchall()[0][0]

    assert counts["bronze.transactions"] == n(Q.BRONZE_ROWS_SQL)
    assert counts["silver.clean_transactions"] == n(Q.SILVER_ROWS_SQL)
    assert counts["bronze.rejected_transactions"] == n(Q.REJECTED_ROWS_SQL)
    assert counts["silver.customer_profile_history"] == n(Q.PROFILE_HISTORY_SQL)
    assert counts["silver.transaction_monitoring_features"] == n(Q.MONITORING_FEATURES_SQL)
    assert counts["gold.customer_risk_summary"] == n(Q.CUSTOMER_RISK_SUMMARY_SQL)
    assert counts["gold.monthly_revenue_summary"] == n(Q.MONTHLY_REVENUE_SUMMARY_SQL)
    # one load time on every bronze row
    bronze = spark.read.parquet(os.path.join(lake, "bronze", "transactions"))
    assert bronze.agg(F.countDistinct("ingested_at")).first()[0] == 1
    assert os.path.isdir(os.path.join(lake, "reports", "data_quality"))
    assert os.path.isdir(os.path.join(lake, "reports", "reconciliation"))


def test_catalog_setup_is_repeatable(spark, data_root, tmp_path):
    lake = str(tmp_path / "lake")
    first = sorted(tuple(r) for r in jobs.layer_catalog_setup(spark, None, lake_dir=lake).collect())
    again = sorted(tuple(r) for r in jobs.layer_catalog_setup(spark, None, lake_dir=lake).collect())
    assert first == again
    assert ("gold", "monthly_revenue_summary") in first
    cols = [c.name for c in spark.catalog.listColumns("bronze.transactions")]
    assert cols[:3] == ["transaction_id", "customer_id", "account_id"]


def test_history_merge_equals_full_build_and_is_idempotent(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    lake = str(tmp_path / "lake")
    merged = jobs.profile_history_upsert(spark, data_dir, lake_dir=lake, buckets=4)
    cols = ["customer_id", "customer_name", "risk_segment", "city", "risk_score", "valid_from", "valid_to",
            "is_current", "record_hash"]
    con = duck(data_dir)
    assert_same_rows(spark_rows(merged, cols), duck_rows(con, Q.PROFILE_HISTORY_SQL, cols))
    assert merged.select("customer_sk").distinct().count() == merged.count()

    path = os.path.join(lake, "silver", "customer_profile_history_merged")
    before = sorted(tuple(r) for r in upsert.read_history(spark, path).collect())
    customers = P.raw_customers(spark, data_dir)
    last = upsert.batch_months(customers)[-1]
    upsert.merge_batch(spark, path, upsert.month_batch(customers, last), buckets=4)
    after = sorted(tuple(r) for r in upsert.read_history(spark, path).collect())
    assert before == after


def test_merged_copies_are_counted_and_keys_stay_unique(spark, tmp_path):
    """Made-up profiles: one customer in copies, and rows without a customer id in both batches."""
    path = str(tmp_path / "history")
    schema = "customer_id string, customer_name string, risk_segment string, city string, risk_score double, profile_updated_at timestamp"

    def profile(customer, city, month):
        return customer, "A", "low", city, 1.0, dt.datetime(2024, month, 1, tzinfo=dt.timezone.utc)

    first = [profile("C0000000001", "X", 2), profile(None, "X", 2)]
    second = [profile("C0000000001", "X", 2)] * 3 + [profile("C0000000001", "Y", 1), profile(None, "Y", 3)]
    upsert.create_empty(spark, path)
    for batch in (first, second, second):
        upsert.merge_batch(spark, path, spark.createDataFrame(batch, schema), buckets=2)
    held = upsert.read_history(spark, path).collect()
    assert sorted((r.customer_id or "", r.city) for r in held) == [("", "X"), ("", "Y")] + [("C0000000001", "X")] * 3 + [("C0000000001", "Y")]
    assert len({r.customer_sk for r in held}) == 6 and sum(r.is_current for r in held) == 2


def test_reconciliation_judges_payments_once(spark, data_root, tmp_path):
    kept = os.path.join(spark.conf.get("spark.checkpoint.dir"), "ledgerlake")
    before = set(os.listdir(kept)) if os.path.isdir(kept) else set()
    P.reconciliation_report(spark, os.path.join(data_root, "odd"), str(tmp_path))
    verdicts = [name for name in set(os.listdir(kept)) - before if name.startswith("payment-verdicts")]
    assert len(verdicts) == 1
    assert "customer_id" not in spark.read.parquet(os.path.join(kept, verdicts[0])).columns

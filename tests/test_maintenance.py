"""Daily loads, merged files and monthly checks of stored layers, on a small built feed."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import jobs, maintenance, payments
from ledgerlake.sources import partitions

RAW = "transaction_id string, customer_id string, account_id string, merchant_category string, transaction_ts string, " \
      "amount double, currency string, channel string, status string, received_at timestamp"
PROFILES = "customer_id string, customer_name string, city string, risk_segment string, risk_score double, profile_updated_at timestamp"
DAY = dt.date(2025, 3, 10)


def _payment(i, event, received, customer="C1", amount=10.0, currency="USD"):
    stamp = dt.datetime.combine(dt.date.fromisoformat(received), dt.time(12), dt.timezone.utc)
    return (f"T{i}", customer, "A", "fuel", event and f"{event}T01:00:00Z", amount, currency, "card", "posted", stamp)


@pytest.fixture
def feeds(spark):
    """Payments over three months; on the loaded day come one on time, one late, a repeat, a reject and an undated one."""
    old = [_payment(i, f"2025-0{1 + i % 3}-0{1 + i % 4}", "2025-03-05") for i in range(24)]
    new = [
        _payment(100, "2025-03-10", "2025-03-10"),
        _payment(101, "2025-01-01", "2025-03-10", amount=1500.0),
        _payment(101, "2025-01-01", "2025-03-10", amount=1500.0),
        _payment(102, "2025-02-02", "2025-03-10", customer="nobody"),
        _payment(103, None, "2025-03-10"),
    ]
    customers = [("C1", "A", "X", "low", 1.0, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))]
    return spark.createDataFrame(old + new, RAW), spark.createDataFrame(customers, PROFILES)


def _files(lake: str) -> dict[str, float]:
    found = {}
    for folder, _, names in os.walk(lake):
        found |= {os.path.join(folder, n): os.stat(os.path.join(folder, n)).st_mtime_ns for n in names if n.endswith(".parquet")}
    return found


def _contents(spark, lake: str) -> dict[str, list]:
    skip = {"ingested_at", "customer_sk"}
    tables = {t: maintenance._read(spark, t, lake) for t in payments.LAYER_TABLES}
    return {t: sorted(map(str, df.select(*[c for c in df.columns if c not in skip]).collect())) for t, df in tables.items()}


def test_a_loaded_day_equals_a_full_refresh_and_counts_once(spark, feeds, tmp_path):
    raw, customers = feeds
    full, lake = str(tmp_path / "full"), str(tmp_path / "lake")
    jobs.refresh_layers(spark, raw, customers, full)
    jobs.refresh_layers(spark, raw.where(F.to_date("received_at") != F.lit(DAY)), customers, lake)
    before = _files(lake)
    gained = {(r.table_name, str(r.partition_date)): (r.new_payments, r.total_payments) for r in maintenance.load_day(spark, raw, customers, DAY, lake).collect()}
    assert gained == {
        ("bronze.transactions", "2025-03-10"): (1, 1),
        ("bronze.transactions", "2025-01-01"): (2, 4),
        ("bronze.transactions", "2025-02-02"): (1, 3),
        ("bronze.transactions", "None"): (1, 1),
        ("bronze.rejected_transactions", "2025-02-02"): (1, 1),
        ("bronze.rejected_transactions", "None"): (1, 1),
        **{(t, "2025-03-10"): (1, 1) for t in (maintenance.SILVER, maintenance.FEATURES)},
        **{(t, "2025-01-01"): (2, 4) for t in (maintenance.SILVER, maintenance.FEATURES)},
        **{(t, "2025-03-01"): (1, 9) for t in (maintenance.RISK, maintenance.REVENUE)},
        **{(t, "2025-01-01"): (2, 10) for t in (maintenance.RISK, maintenance.REVENUE)},
    }
    assert _contents(spark, lake) == _contents(spark, full)
    after = _files(lake)
    kept = {name for name in before if name in after and before[name] == after[name]}
    changed = {os.path.relpath(os.path.dirname(n), lake) for n in set(before) - kept}
    assert changed == {
        "bronze/transactions/event_date=2025-01-01", "bronze/transactions/event_date=2025-02-02",
        "silver/clean_transactions/event_date=2025-01-01", "silver/transaction_monitoring_features/event_date=2025-01-01",
        *[f"gold/{t}/month=2025-0{m}-01" for t in ("customer_risk_summary", "monthly_revenue_summary") for m in (1, 3)],
    }
    maintenance.load_day(spark, raw, customers, DAY, lake)
    assert _files(lake) == after


def test_payments_are_judged_once_and_stored_day_by_day(spark, feeds):
    raw, customers = feeds
    judged = payments.judged_by_day(spark, raw.repartition(6), customers, dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc))
    files = judged.groupBy("event_date").agg(F.countDistinct("_metadata.file_path").alias("files"), F.count(F.lit(1)).alias("n")).collect()
    assert {r.files for r in files} == {1} and sum(r.n for r in files) == 29
    assert judged.where("is_silver").count() == 27
    assert {str(t) for t, in judged.select("source_system").distinct().collect()} == {"sample_core_banking"}


def test_partitions_that_lie_together_are_replaced_without_a_shuffle(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(40).selectExpr("id", "id % 4 AS part").repartition("part").write.parquet(path, partitionBy="part")
    rows = spark.read.parquet(path).where("id > 7 AND part < 3")
    wrote = []
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("replace", "replace")
    try:
        partitions.replace_partitions(spark, path, rows, "part", together=True)
        wrote = [len(tracker.getJobInfo(j).stageIds) for j in tracker.getJobIdsForGroup("replace")]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert wrote and set(wrote) == {1}
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == sorted([3, 7, *range(8, 40)])


def test_stored_layers_reconcile_until_a_row_is_lost(spark, feeds, tmp_path):
    raw, customers = feeds
    lake = str(tmp_path)
    jobs.refresh_layers(spark, raw, customers, lake)
    report = maintenance.reconcile_stored_layers(spark, raw, customers, lake).collect()
    assert len(report) == 16 and {r.status for r in report} == {"PASS"}
    january = {r.check_name: (r.left_value, r.right_value) for r in report if r.month == dt.date(2025, 1, 1)}
    assert january == {
        "raw_to_bronze_transaction_count": (10, 10),
        "bronze_valid_plus_rejected_records": (10, 10),
        "silver_amount_matches_bronze_valid_amount": (3080, 3080),
        "gold_monthly_amount_matches_silver_amount": (3080, 3080),
    }
    path = maintenance._path(spark, maintenance.SILVER, lake)
    silver = maintenance._read(spark, maintenance.SILVER, lake)
    partitions.replace_partitions(spark, path, silver.where("event_date = '2025-02-02' AND transaction_id != 'T1'"), "event_date")
    failed = {(r.check_name, r.month) for r in maintenance.reconcile_stored_layers(spark, raw, customers, lake).collect() if r.status == "FAIL"}
    assert {m for _, m in failed} == {dt.date(2025, 2, 1)} and len(failed) == 3


def test_compaction_merges_files_and_survives_a_stop(spark, feeds, tmp_path, monkeypatch):
    raw, customers = feeds
    lake = str(tmp_path)
    jobs.refresh_layers(spark, raw, customers, lake)
    path = maintenance._path(spark, maintenance.SILVER, lake)
    again = spark.read.parquet(path).where("event_date < '2025-02-03'")
    spark.createDataFrame(again.collect(), again.schema).repartition(3).write.parquet(path, mode="append", partitionBy="event_date")
    rows, files = _contents(spark, lake), _files(lake)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(partitions, "_swap_in", stop)
        with pytest.raises(InterruptedError):
            maintenance.compact_layers(spark, lake)
    assert _contents(spark, lake) == rows
    report = maintenance.compact_layers(spark, lake).collect()
    assert _contents(spark, lake) == rows and {r.files_after for r in report} == {1}
    assert sum(r.row_count for r in report if r.table_name == maintenance.SILVER) == len(rows[maintenance.SILVER])
    untouched = {n for n in files if "2025-03" in n or "silver/clean" not in n}
    assert untouched <= set(_files(lake))
    assert all(r.files_before == r.files_after == 1 for r in maintenance.compact_layers(spark, lake).collect())


def _changed_folders(lake: str, before: dict, after: dict) -> set[str]:
    return {os.path.relpath(os.path.dirname(n), lake) for n, t in before.items() if after.get(n) != t}


def test_replayed_quarantine_equals_a_full_refresh(spark, feeds, tmp_path, monkeypatch):
    raw, customers = feeds
    more = [
        _payment(200, "2025-02-02", "2025-03-10", customer="late"),
        _payment(201, "2025-02-07", "2025-03-10", customer="late", amount=2000.0),
        _payment(202, "2025-02-07", "2025-03-10", customer="late", currency=None),
        _payment(203, "2025-02-07", "2025-03-10", customer="late", amount=-1.0),
        _payment(204, "2025-02-09", "2025-03-10", customer="late", currency=None),
    ]
    raw = raw.unionByName(spark.createDataFrame(more, RAW))
    new = [(c, "B", "Y", "high", 2.0, dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)) for c in ("late", "C1")]
    all_customers = customers.unionByName(spark.createDataFrame(new, PROFILES))
    full, lake = str(tmp_path / "full"), str(tmp_path / "lake")
    jobs.refresh_layers(spark, raw, all_customers, full)
    jobs.refresh_layers(spark, raw, customers, lake)
    before = _files(lake)
    with monkeypatch.context() as patch:  # a run that stops before the quarantine is written
        patch.setattr(payments, "write_layer", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            maintenance.replay_quarantine(spark, all_customers, lake)
    report = {str(r[0]): tuple(r[1:]) for r in maintenance.replay_quarantine(spark, all_customers, lake).collect()}
    assert report == {"None": (1, 0, 1, 0), "2025-02-02": (2, 1, 1, 0), "2025-02-07": (3, 1, 1, 1), "2025-02-09": (1, 0, 0, 1)}
    assert _contents(spark, lake) == _contents(spark, full)
    after = _files(lake)
    assert not [f for f in _changed_folders(lake, before, after) if f.startswith("bronze/transactions")]
    maintenance.replay_quarantine(spark, all_customers, lake)
    assert _files(lake) == after


def test_erased_customers_leave_no_trace(spark, feeds, tmp_path):
    raw, customers = feeds
    theirs = [_payment(300, "2025-01-01", "2025-03-10", customer="Gone "), _payment(301, "2025-05-05", "2025-03-10", customer="Gone"),
              _payment(302, None, "2025-03-10", customer="GONE")]
    profile = [(c, "B", "Y", "high", 2.0, dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)) for c in ("Gone", " gone")]
    never, lake = str(tmp_path / "never"), str(tmp_path / "lake")
    jobs.refresh_layers(spark, raw, customers, never)
    jobs.refresh_layers(
        spark, raw.unionByName(spark.createDataFrame(theirs, RAW)), customers.unionByName(spark.createDataFrame(profile, PROFILES)), lake
    )
    before = _files(lake)
    sizes = {r.table_name: r.rows_before - r.rows_after for r in maintenance.erase_customers(spark, ["gone", "nobody else"], lake).collect()}
    assert sizes == {
        maintenance.BRONZE: 3, maintenance.REJECTED: 1, maintenance.SILVER: 2, maintenance.FEATURES: 2,
        maintenance.HISTORY: 2, maintenance.RISK: 2, maintenance.REVENUE: 1,
    }
    assert _contents(spark, lake) == _contents(spark, never)
    after = _files(lake)
    days = {f.split("=")[1] for f in _changed_folders(lake, before, after) if "event_date" in f}
    assert days == {"2025-01-01", "2025-05-05", "__HIVE_DEFAULT_PARTITION__"}
    held = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.parquet").schema("customer_id string").parquet(lake)
    assert held.where("lower(trim(customer_id)) = 'gone'").isEmpty()
    maintenance.erase_customers(spark, ["gone"], lake)
    assert _files(lake) == after

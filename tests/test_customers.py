"""Customer jobs against reference SQL over the odd rows, and hand-worked cases."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import behaviour, customers, marts
from ledgerlake.plans import customers as C
from ledgerlake.plans import customers_sql as Q
from ledgerlake.plans.payments_sql import LAYER_CTES
from tests.frames import assert_same_rows, duck, duck_rows, spark_rows


@pytest.mark.parametrize(
    "job, sql",
    [
        (C.customer_risk_features, Q.CUSTOMER_RISK_FEATURES_SQL),
        (C.denormalised_payments, Q.DENORMALISED_PAYMENTS_SQL),
        (C.payment_final_status, Q.PAYMENT_FINAL_STATUS_SQL),
        (C.payment_behaviour_features, Q.PAYMENT_BEHAVIOUR_FEATURES_SQL),
        (C.risk_migration_matrix, Q.RISK_MIGRATION_MATRIX_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_reference_sql(spark, odd_dir, job, sql):
    con = duck(odd_dir)
    columns = con.sql(sql).columns
    result = job(spark, odd_dir)
    assert sorted(result.columns) == sorted(columns)
    assert_same_rows(spark_rows(result, columns), duck_rows(con, sql, columns))


def _groups(links: list[tuple]) -> set[tuple]:
    """Groups of two or more customers, found by merging sets link by link."""
    group = {}
    for customer, account in links:
        merged = group.get(("c", customer), {("c", customer)}) | group.get(("a", account), {("a", account)})
        group.update(dict.fromkeys(merged, merged))
    found = set()
    for (kind, customer), members in group.items():
        others = sorted(n for k, n in members if k == "c")
        if kind == "c" and len(others) > 1:
            found.add((customer, others[0], len(others)))
    return found


def test_linked_customers_of_the_feeds(spark, odd_dir):
    links = duck(odd_dir).sql(LAYER_CTES + """
        SELECT * FROM (SELECT customer_id, account_id FROM silver UNION SELECT customer_id, account_id FROM account_master)
        WHERE customer_id <> '' AND account_id <> ''""").fetchall()
    result = C.linked_customers(spark, odd_dir)
    rows = [tuple(r) for r in result.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _groups(links)


def test_chains_and_a_shared_account(spark):
    chain = [(f"C{i:03}", f"A{i + step:03}") for i in range(70) for step in (0, 1)]
    crowd = [(f"D{i:03}", "shared") for i in range(300)]
    odd = [("E1", ""), ("E2", ""), ("E1", None), ("E2", None), (None, "A001"), ("", "A001"), ("E3", "own"), ("A001", "other"), ("B", " own")]
    silver = spark.createDataFrame(chain + crowd, "customer_id string, account_id string").repartition(4)
    accounts = spark.createDataFrame(odd + crowd[:9], "customer_id string, account_id string")
    rows = {tuple(r) for r in customers.linked_customers(silver, accounts).collect()}
    assert rows == {(c, "C000", 70) for c, _ in chain} | {(c, "D000", 300) for c, _ in crowd}
    assert customers.linked_customers(silver.limit(0), accounts.limit(0)).count() == 0


def test_payments_count_from_the_day_they_were_known(spark):
    day = dt.date(2025, 3, 31)
    stamp = lambda d: dt.datetime(d.year, d.month, d.day, 23, 59, tzinfo=dt.timezone.utc)
    payment = lambda event, known, amount=1.0: ("C1", "Gambling", event, stamp(known), amount, "card")
    silver = spark.createDataFrame(
        [
            payment(day, day),
            payment(day, day + dt.timedelta(1)),  # arrived too late
            payment(day - dt.timedelta(89), day, float("nan")),
            payment(day - dt.timedelta(90), day, 5000.0),  # a day too old
            payment(day - dt.timedelta(3), day - dt.timedelta(3), 2000.0),
        ],
        "customer_id string, merchant_category string, event_date date, received_at timestamp, amount double, channel string",
    )
    scores = spark.createDataFrame(
        [("C1", day, 10, "low"), ("C1", day, 10, "low"), ("C1", dt.date(2025, 6, 20), None, " HIGH "), ("C2", day, 999, None)],
        "customer_id string, score_date date, risk_score int, risk_segment string",
    )
    categories = spark.createDataFrame([("gambling", "high_risk")], "merchant_category string, category_group string")
    rows = sorted(tuple(r) for r in customers.risk_features(scores, silver, categories).collect())
    dealt = customers.risk_features(scores, silver, categories, tasks=7)
    assert sorted(tuple(r) for r in dealt.collect()) == rows
    assert "REPARTITION_BY_NUM" in dealt._jdf.queryExecution().executedPlan().toString()
    june = dt.date(2025, 6, 20)
    assert rows == [
        ("C1", day, 10, 3, 2001.0, 2, 3, 3, june, 1),
        ("C1", june, None, 3, 2002.0, 1, 3, 3, None, None),
        ("C2", day, 999, 0, 0.0, 0, 0, 0, None, None),
    ]


def test_customers_are_dealt_over_as_many_tasks_as_payments(spark):
    day = dt.date(2025, 3, 31)
    received = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    scores = spark.createDataFrame([(f"C{i}", day, 50, "low") for i in range(60)], "customer_id string, score_date date, risk_score int, risk_segment string")
    silver = spark.createDataFrame(
        [(f"C{i % 60}", dt.date(2025, 3, 1), received, "fuel", 5.0, "card") for i in range(300)],
        "customer_id string, event_date date, received_at timestamp, merchant_category string, amount double, channel string",
    )
    categories = spark.createDataFrame([("fuel", "daily")], "merchant_category string, category_group string")
    features = customers.risk_features(scores, silver, categories, tasks=5)
    plan = features._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\(customer_id#\d+, 5\), REPARTITION_BY_NUM", plan)) >= 2  # scorings and days
    assert {r.payment_count for r in features.collect()} == {5}


def test_behaviour_at_the_edges_of_its_windows(spark):
    at = dt.datetime(2025, 6, 30, 12, tzinfo=dt.timezone.utc)
    ago = lambda **past: at - dt.timedelta(**past)
    nan = float("nan")
    payments = [
        ("now", at, 8.0, None), ("same time", at, nan, "Fuel"), ("soon", ago(seconds=-1), 1e30, "FUEL"),
        ("within", ago(hours=23, minutes=59), 4.0, "food"), ("a day", ago(days=1), 2.0, "Food"),
        ("oldest", ago(days=90), 6.0, None), ("too old", ago(days=90, seconds=1), 100.0, "fuel"),
    ]
    silver = spark.createDataFrame(
        [(i, "C1", t, a, c) for i, t, a, c in payments] + [("other", "C2", at, nan, "fuel")],
        "transaction_id string, customer_id string, transaction_ts timestamp, amount double, merchant_category string",
    )
    previous = F.unix_timestamp("transaction_ts") - F.unix_timestamp("previous_ts")
    found = behaviour.payment_behaviour(silver).select("transaction_id", "payments_24h", "amount_24h", previous, "usual_amount", "new_category")
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == {
        "now": (3, 12.0, 86340, 4.0, False),
        "same time": (3, 12.0, 86340, 4.0, False),
        "soon": (4, 1e30, 1, 14 / 3, False),
        "within": (2, 6.0, 60, 36.0, False),
        "a day": (1, 2.0, 89 * 86400, 53.0, True),
        "oldest": (2, 106.0, 1, 100.0, True),
        "too old": (1, 100.0, None, None, True),
        "other": (1, 0.0, None, None, True),
    }
    assert behaviour.payment_behaviour(silver.limit(0)).count() == 0


def test_forecast_learns_from_the_past_only(spark, sf001, tmp_path):
    rows = C.high_risk_forecast(spark, sf001, lake_dir=str(tmp_path)).collect()
    features = {(r.customer_id, r.score_date): r for r in C.customer_risk_features(spark, sf001).collect()}
    test_date = max(d for _, d in features)
    trained = {k for k, r in features.items() if r.next_high is not None and r.next_score_date < test_date}
    assert {(r.customer_id, r.score_date) for r in rows} == set(features) - trained and len(rows) == len(features) - len(trained)
    assert all(0 <= r.probability <= 1 for r in rows)
    assert all(r.decision == ("reject" if r.probability >= 0.8 else "investigate" if r.probability >= 0.5 else "approve") for r in rows)
    held_out = [(features[r.customer_id, r.score_date], r.probability) for r in rows]
    held_out = [(f.next_high, f.risk_score, p) for f, p in held_out if f.next_score_date == test_date and None not in (f.next_high, f.risk_score)]

    def auc(which: int) -> float:
        high, low = ([r[which] for r in held_out if r[0] == label] for label in (1, 0))
        return sum((h > x) + (h == x) / 2 for h in high for x in low) / (len(high) * len(low))

    assert auc(2) >= auc(1) - 0.05
    report = next((tmp_path / "reports" / "high_risk_forecast").glob("*.json"))
    assert set(json.loads(report.read_text())) == {"test_date", "roc_auc", "pr_auc", "ks"}
    assert os.path.isdir(tmp_path / "models" / "high_risk_forecast")


def test_final_payments_are_dealt_over_the_given_tasks(spark):
    at = dt.datetime(2025, 1, 1)
    same = ["C1", "A1", "fuel", at, at.date(), 1.0, "USD", "card"]
    rows = [[i, *same, status, at] for i, status in (("1", "posted"), ("1", "reversed"), ("2", "posted"))]
    kinds = ["string"] * 4 + ["timestamp", "date", "double", "string", "string", "string", "timestamp"]
    names = [*customers.PAYMENT_IDENTITY, "status", "received_at"]
    silver = spark.createDataFrame(rows, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))
    final = customers.final_payments(silver, 7)
    assert final.rdd.getNumPartitions() == 7
    assert sorted((r.transaction_id, r.status, r.version_count) for r in final.collect()) == [("1", "reversed", 2), ("2", "posted", 1)]


def test_repeated_ids_are_counted_in_the_given_tasks(spark):
    ids = spark.createDataFrame([("T1",), ("T2",), ("T1",), ("T3",), ("T3",), ("T3",)], "transaction_id string")
    repeated = marts.duplicate_transaction_ids(ids, tasks=5)
    assert sorted(map(tuple, repeated.collect())) == [("T1", 2), ("T3", 3)]
    assert repeated._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(transaction_id") == 2  # before and after adaption

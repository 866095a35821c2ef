"""Payment jobs against their reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from ledgerlake.plans import payments as P
from ledgerlake.plans import payments_sql as Q
from tests.frames import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    ("bronze", P.bronze_transactions, Q.BRONZE_ROWS_SQL),
    ("silver", P.silver_transactions, Q.SILVER_ROWS_SQL),
    ("rejected", P.rejected_transactions, Q.REJECTED_ROWS_SQL),
    ("orphans", P.orphan_transactions, Q.ORPHAN_TRANSACTIONS_SQL),
    ("history", P.profile_history, Q.PROFILE_HISTORY_SQL),
    ("current", P.current_profiles, Q.CURRENT_PROFILES_SQL),
    ("features", P.monitoring_features, Q.MONITORING_FEATURES_SQL),
    ("risk_summary", P.customer_risk_summary, Q.CUSTOMER_RISK_SUMMARY_SQL),
    ("risk_summary_pit", P.risk_summary_point_in_time, Q.RISK_SUMMARY_POINT_IN_TIME_SQL),
    ("monthly_revenue", P.monthly_revenue_summary, Q.MONTHLY_REVENUE_SUMMARY_SQL),
    ("spend_by_type", P.account_spend_by_type, Q.ACCOUNT_SPEND_BY_TYPE_SQL),
    ("restatement", P.month_close_restatement, Q.MONTH_CLOSE_RESTATEMENT_SQL),
    ("customer_monthly", P.customer_monthly_summary, Q.CUSTOMER_MONTHLY_SUMMARY_SQL),
    ("rolling", P.rolling_three_month_spend, Q.ROLLING_THREE_MONTH_SPEND_SQL),
    ("mom", P.month_over_month_change, Q.MONTH_OVER_MONTH_CHANGE_SQL),
    ("trends", P.customer_spend_trends, Q.CUSTOMER_SPEND_TRENDS_SQL),
    ("daily", P.daily_amount_range, Q.DAILY_AMOUNT_RANGE_SQL),
    ("dups", P.duplicate_transaction_ids, Q.DUPLICATE_TRANSACTION_IDS_SQL),
    ("outliers", P.outlier_review_list, Q.OUTLIER_REVIEW_LIST_SQL),
    ("reasons", P.reject_reason_counts, Q.REJECT_REASON_COUNTS_SQL),
    ("accuracy", P.accuracy_violation_count, Q.ACCURACY_VIOLATION_COUNT_SQL),
    ("feed_age", P.feed_age_check, Q.FEED_AGE_CHECK_SQL),
    ("orphans_by_customer", P.orphans_by_customer, Q.ORPHANS_BY_CUSTOMER_SQL),
    ("conservation", P.row_conservation_check, Q.ROW_CONSERVATION_CHECK_SQL),
    ("not_in", P.valid_amount_not_in_rejects, Q.VALID_AMOUNT_NOT_IN_REJECTS_SQL),
    ("strict_split", P.strict_validation_split, Q.STRICT_VALIDATION_SPLIT_SQL),
    ("strict_recon", P.strict_reconciliation_report, Q.STRICT_RECONCILIATION_REPORT_SQL),
    ("scan_tx", P.scan_transactions, Q.SCAN_TRANSACTIONS_SQL),
    ("scan_profiles", P.scan_customer_profiles, Q.SCAN_CUSTOMER_PROFILES_SQL),
    ("scan_accounts", P.scan_accounts, Q.SCAN_ACCOUNTS_SQL),
    ("scan_categories", P.scan_merchant_categories, Q.SCAN_MERCHANT_CATEGORIES_SQL),
    ("scan_scores", P.scan_risk_scores, Q.SCAN_RISK_SCORES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, job, sql, which):
    import os

    data_dir = os.path.join(data_root, which)
    result = job(spark, data_dir)
    con = duck(data_dir)
    expected_cols = con.sql(sql).columns
    assert_same_rows(spark_rows(result, expected_cols), duck_rows(con, sql, expected_cols))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_quality_counts_match_reference_sql(spark, data_root, which):
    import os

    data_dir = os.path.join(data_root, which)
    report = P.quality_report(spark, data_dir)
    cols = ["check_order", "check_name", "dimension", "failed_records"]
    assert_same_rows(spark_rows(report, cols), duck_rows(duck(data_dir), Q.QUALITY_FAILED_RECORDS_SQL, cols))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_reconciliation_values_match_reference_sql(spark, data_root, which):
    import os

    data_dir = os.path.join(data_root, which)
    report = P.reconciliation_report(spark, data_dir)
    cols = ["check_order", "check_name", "left_value", "right_value"]
    assert_same_rows(spark_rows(report, cols), duck_rows(duck(data_dir), Q.RECONCILIATION_VALUES_SQL, cols))

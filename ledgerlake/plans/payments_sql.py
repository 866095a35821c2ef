"""Reference SQL (DuckDB dialect) stating what the payment jobs return.

Each constant is a complete query over views named after the feeds
(``payment_events``, ``customer_profiles``, ``risk_score_history``...).  They
restate the rules independently of the Spark code -- event times parsed by a
cast, exact decimal money, windows written out -- and the tests compare each
job with its query.  Queries whose output carries a load time (bronze, silver,
quarantine) are compared on every other column.
"""

from __future__ import annotations

# Shared building blocks: bronze, the known-customer flag, silver, history.
LAYER_CTES = r"""
WITH bronze AS (
    SELECT
        trim(transaction_id, ' ') AS transaction_id,
        trim(customer_id, ' ') AS customer_id,
        trim(account_id, ' ') AS account_id,
        trim(merchant_category, ' ') AS merchant_category,
        CASE WHEN regexp_full_match(transaction_ts,
                 '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
             THEN timezone('UTC', try_cast(
                 CASE WHEN regexp_matches(transaction_ts, '(Z|[+-]\d{2}:\d{2})$')
                      THEN transaction_ts ELSE transaction_ts || 'Z' END AS TIMESTAMPTZ))
        END AS transaction_ts,
        amount,
        upper(trim(currency, ' ')) AS currency,
        lower(trim(channel, ' ')) AS channel,
        lower(trim(status, ' ')) AS status,
        received_at
    FROM payment_events
),
bronze_dated AS (
    SELECT transaction_id, customer_id, account_id, merchant_category, transaction_ts,
           CAST(transaction_ts AS DATE) AS event_date, amount, currency, channel, status, received_at
    FROM bronze
),
known AS (SELECT DISTINCT customer_id FROM customer_profiles WHERE customer_id IS NOT NULL),
flagged AS (
    SELECT b.*, k.customer_id IS NOT NULL AS known_customer
    FROM bronze_dated b LEFT JOIN known k ON b.customer_id = k.customer_id
),
classified AS (
    SELECT *,
        CASE WHEN transaction_id IS NULL THEN 'missing_transaction_id'
             WHEN customer_id IS NULL THEN 'missing_customer_id'
             WHEN amount IS NULL THEN 'missing_amount'
             WHEN amount < 0 THEN 'negative_amount'
             WHEN currency NOT IN ('USD', 'INR', 'EUR', 'GBP') THEN 'invalid_currency'
             WHEN transaction_ts IS NULL THEN 'invalid_timestamp'
             WHEN NOT known_customer THEN 'unknown_customer'
        END AS reject_reason,
        coalesce(transaction_id IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL
                 AND amount >= 0 AND currency IN ('USD', 'INR', 'EUR', 'GBP')
                 AND transaction_ts IS NOT NULL AND known_customer, false) AS is_silver
    FROM flagged
),
silver AS (
    SELECT customer_id, transaction_id, account_id, merchant_category, transaction_ts, event_date,
           amount, currency, channel, status, received_at,
           CASE WHEN amount >= 1000 THEN 'high' WHEN amount >= 250 THEN 'medium' ELSE 'low' END AS amount_band,
           amount >= 1000 AS is_high_value
    FROM classified WHERE is_silver
),
rejected AS (SELECT * FROM classified WHERE reject_reason IS NOT NULL),
hashed AS (
    SELECT *, sha256(concat_ws('||', customer_name, risk_segment, city, CAST(risk_score AS VARCHAR))) AS record_hash
    FROM customer_profiles
),
versioned AS (
    SELECT *,
        row_number() OVER w AS version,
        lead(profile_updated_at) OVER w AS next_updated_at,
        lead(1) OVER w IS NULL AS is_current
    FROM hashed
    WINDOW w AS (PARTITION BY customer_id ORDER BY profile_updated_at ASC NULLS FIRST, record_hash ASC NULLS FIRST)
),
history AS (
    SELECT
        CASE WHEN regexp_full_match(customer_id, 'C[0-9]{10}') AND version < 1000000
             THEN CAST(substr(customer_id, 2) AS BIGINT) * 1000000 + version
             ELSE -('0x' || substr(sha256(customer_id || '#' || CAST(version AS VARCHAR)), 1, 15))::BIGINT - 1
        END AS customer_sk,
        customer_id, customer_name, risk_segment, city, risk_score,
        CAST(timezone('UTC', profile_updated_at) AS DATE) AS valid_from,
        CASE WHEN NOT is_current THEN CAST(timezone('UTC', next_updated_at) AS DATE) - 1 END AS valid_to,
        is_current, record_hash, profile_updated_at, next_updated_at
    FROM versioned
)
"""

# Money helpers as SQL fragments over a column ``amount``.
_TOTAL = (
    "CASE WHEN bool_or(isnan({a})) THEN 'NaN'::DOUBLE "
    "ELSE round(sum(try_cast({a} AS DECIMAL(24,6))), 2)::DOUBLE END"
)
_MEAN = (
    "CASE WHEN bool_or(isnan({a})) THEN 'NaN'::DOUBLE "
    "WHEN count(try_cast({a} AS DECIMAL(24,6))) = 0 THEN NULL "
    "ELSE sign(sum(try_cast({a} AS DECIMAL(24,6)))) * floor((abs(sum(try_cast({a} AS DECIMAL(24,6)))) * 200 "
    "+ count(try_cast({a} AS DECIMAL(24,6)))) / (2 * count(try_cast({a} AS DECIMAL(24,6))))) / 100.0 END"
)
_PLAIN = (
    "CASE WHEN bool_or(isnan({a})) THEN 'NaN'::DOUBLE "
    "ELSE sum(try_cast({a} AS DECIMAL(24,6)))::DOUBLE END"
)


def _total(col: str = "amount") -> str:
    return _TOTAL.format(a=col)


def _mean(col: str = "amount") -> str:
    return _MEAN.format(a=col)


def _plain(col: str = "amount") -> str:
    return _PLAIN.format(a=col)


_BRONZE_COLS = ("transaction_id, customer_id, account_id, merchant_category, transaction_ts, event_date, "
                "amount, currency, channel, status, received_at")

BRONZE_ROWS_SQL = LAYER_CTES + f"SELECT {_BRONZE_COLS} FROM bronze_dated"

SILVER_ROWS_SQL = LAYER_CTES + (
    "SELECT customer_id, transaction_id, account_id, merchant_category, transaction_ts, event_date, amount, "
    "currency, channel, status, received_at, amount_band, is_high_value FROM silver"
)

REJECTED_ROWS_SQL = LAYER_CTES + (
    "SELECT customer_id, transaction_id, account_id, merchant_category, transaction_ts, event_date, amount, "
    "currency, channel, status, received_at, reject_reason FROM rejected"
)

ORPHAN_TRANSACTIONS_SQL = LAYER_CTES + f"SELECT {_BRONZE_COLS} FROM flagged WHERE NOT known_customer"

PROFILE_HISTORY_SQL = LAYER_CTES + (
    "SELECT customer_sk, customer_id, customer_name, risk_segment, city, risk_score, valid_from, valid_to, "
    "is_current, record_hash FROM history"
)

CURRENT_PROFILES_SQL = LAYER_CTES + (
    "SELECT customer_sk, customer_id, customer_name, risk_segment, city, valid_from FROM history WHERE is_current"
)

MONITORING_FEATURES_SQL = LAYER_CTES + (
    "SELECT transaction_id, customer_id, event_date, merchant_category, amount, currency, channel, "
    "CASE WHEN amount >= 1000 THEN 1 ELSE 0 END AS high_value_flag, "
    "CASE WHEN channel = 'card' THEN 1 ELSE 0 END AS card_channel_flag FROM silver"
)

CUSTOMER_RISK_SUMMARY_SQL = LAYER_CTES + f"""
SELECT CAST(date_trunc('month', s.transaction_ts) AS DATE) AS month, h.risk_segment, h.city,
       count(DISTINCT s.customer_id) AS active_customers,
       count(*) AS transaction_count,
       {_total('s.amount')} AS total_amount,
       {_mean('s.amount')} AS avg_transaction_amount,
       count(*) FILTER (WHERE s.is_high_value) AS high_value_transactions
FROM silver s LEFT JOIN (SELECT * FROM history WHERE is_current) h ON s.customer_id = h.customer_id
GROUP BY ALL
"""

RISK_SUMMARY_POINT_IN_TIME_SQL = LAYER_CTES + f"""
SELECT CAST(date_trunc('month', s.transaction_ts) AS DATE) AS month, h.risk_segment, h.city,
       count(DISTINCT s.customer_id) AS active_customers,
       count(*) AS transaction_count,
       {_total('s.amount')} AS total_amount,
       {_mean('s.amount')} AS avg_transaction_amount,
       count(*) FILTER (WHERE s.is_high_value) AS high_value_transactions
FROM silver s LEFT JOIN history h
  ON s.customer_id = h.customer_id
 AND h.profile_updated_at IS NOT NULL
 AND h.profile_updated_at <= s.transaction_ts
 AND (h.next_updated_at IS NULL OR s.transaction_ts < h.next_updated_at)
GROUP BY ALL
"""

MONTHLY_REVENUE_SUMMARY_SQL = LAYER_CTES + f"""
SELECT CAST(date_trunc('month', transaction_ts) AS DATE) AS month, currency, merchant_category,
       count(*) AS transaction_count, {_total()} AS total_amount, {_mean()} AS avg_amount
FROM silver GROUP BY ALL
"""

_CUSTOMER_MONTHS = LAYER_CTES + f""",
monthly AS (
    SELECT customer_id, date_trunc('month', transaction_ts) AS month,
           count(*) AS transaction_count,
           {_plain()} AS monthly_spend,
           {_plain()} / count(try_cast(amount AS DECIMAL(24,6))) AS avg_transaction_amount,
           count(*) FILTER (WHERE amount >= 1000) AS high_value_transactions
    FROM silver GROUP BY ALL
),
trends AS (
    SELECT *,
        avg(monthly_spend) OVER (PARTITION BY customer_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
            AS rolling_3_month_avg,
        monthly_spend - lag(monthly_spend) OVER (PARTITION BY customer_id ORDER BY month) AS month_over_month_change
    FROM monthly
)
"""

CUSTOMER_MONTHLY_SUMMARY_SQL = _CUSTOMER_MONTHS + (
    "SELECT customer_id, month, transaction_count, monthly_spend, avg_transaction_amount, "
    "high_value_transactions FROM monthly"
)

ROLLING_THREE_MONTH_SPEND_SQL = _CUSTOMER_MONTHS + (
    "SELECT customer_id, month, monthly_spend, rolling_3_month_avg FROM trends"
)

MONTH_OVER_MONTH_CHANGE_SQL = _CUSTOMER_MONTHS + (
    "SELECT customer_id, month, monthly_spend, month_over_month_change FROM trends"
)

CUSTOMER_SPEND_TRENDS_SQL = _CUSTOMER_MONTHS + (
    "SELECT customer_id, month, transaction_count, monthly_spend, rolling_3_month_avg, month_over_month_change "
    "FROM trends"
)

DAILY_AMOUNT_RANGE_SQL = LAYER_CTES + f"""
SELECT event_date, count(*) AS file_pruning_candidate_rows, {_plain()} AS daily_amount
FROM silver WHERE event_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31' GROUP BY ALL
"""

DUPLICATE_TRANSACTION_IDS_SQL = LAYER_CTES + (
    "SELECT transaction_id, count(*) AS cnt FROM silver GROUP BY transaction_id HAVING count(*) > 1"
)

OUTLIER_REVIEW_LIST_SQL = LAYER_CTES + (
    "SELECT transaction_id, customer_id, amount, currency, event_date FROM silver WHERE amount > 5000 "
    "ORDER BY amount DESC"
)

REJECT_REASON_COUNTS_SQL = LAYER_CTES + (
    "SELECT event_date, reject_reason, count(*) AS n FROM rejected GROUP BY ALL"
)

ACCURACY_VIOLATION_COUNT_SQL = LAYER_CTES + """
SELECT count(*) FILTER (WHERE amount < 0
                         OR (currency IS NOT NULL AND currency NOT IN ('USD', 'INR', 'EUR', 'GBP'))
                         OR transaction_ts IS NULL) AS invalid_records
FROM bronze_dated
"""

FEED_AGE_CHECK_SQL = LAYER_CTES + """
SELECT max(event_date) AS latest_event_date,
       CAST(DATE '2026-01-01' - max(event_date) AS INTEGER) AS age_days,
       CASE WHEN DATE '2026-01-01' - max(event_date) <= 45 THEN 'PASS' ELSE 'FAIL' END AS status
FROM silver
"""

ORPHANS_BY_CUSTOMER_SQL = LAYER_CTES + """
SELECT b.customer_id, count(*) AS missing_customer_transactions
FROM bronze_dated b
WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.is_current AND h.customer_id = b.customer_id)
GROUP BY b.customer_id
"""

ROW_CONSERVATION_CHECK_SQL = LAYER_CTES + """
SELECT (SELECT count(*) FROM bronze_dated) AS bronze_count,
       (SELECT count(*) FROM silver) AS silver_count,
       (SELECT count(*) FROM rejected) AS rejected_count,
       (SELECT count(*) FROM bronze_dated) - (SELECT count(*) FROM silver) - (SELECT count(*) FROM rejected)
           AS lost_records
"""

VALID_AMOUNT_NOT_IN_REJECTS_SQL = LAYER_CTES + f"""
SELECT {_total()} AS valid_amount
FROM bronze_dated WHERE transaction_id NOT IN (SELECT transaction_id FROM rejected)
"""

STRICT_VALIDATION_SPLIT_SQL = LAYER_CTES + """,
strict AS (
    SELECT transaction_id, customer_id, amount, currency, event_date,
        CASE WHEN transaction_id IS NULL OR transaction_id = '' THEN 'missing_transaction_id'
             WHEN customer_id IS NULL OR customer_id = '' THEN 'missing_customer_id'
             WHEN amount IS NULL OR isnan(amount) THEN 'missing_amount'
             WHEN amount < 0 THEN 'negative_amount'
             WHEN currency IS NULL OR currency NOT IN ('USD', 'INR', 'EUR', 'GBP') THEN 'invalid_currency'
             WHEN transaction_ts IS NULL THEN 'invalid_timestamp'
             WHEN NOT known_customer THEN 'unknown_customer'
        END AS reject_reason
    FROM flagged
)
SELECT transaction_id, customer_id, amount, currency, event_date, reject_reason IS NULL AS is_valid, reject_reason,
       CASE WHEN reject_reason IS NULL THEN
            CASE WHEN amount >= 1000 THEN 'high' WHEN amount >= 250 THEN 'medium' ELSE 'low' END END AS amount_band
FROM strict
"""

QUALITY_FAILED_RECORDS_SQL = LAYER_CTES + """,
ids AS (SELECT transaction_id FROM bronze_dated WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
figures AS (
    SELECT
        count(*) FILTER (WHERE customer_id IS NULL OR transaction_id IS NULL OR amount IS NULL) AS c1,
        count(*) FILTER (WHERE amount < 0) AS c2,
        count(*) FILTER (WHERE currency IS NULL OR currency NOT IN ('USD', 'INR', 'EUR', 'GBP')) AS c3,
        count(*) FILTER (WHERE transaction_ts IS NULL) AS c4,
        count(*) FILTER (WHERE NOT known_customer) AS c5,
        (SELECT count(*) FROM ids) AS c6,
        CASE WHEN coalesce(max(event_date) FILTER (WHERE is_silver) - min(event_date) FILTER (WHERE is_silver), 0) > 45
             THEN 1 ELSE 0 END AS c7,
        0 AS c8,
        count(*) FILTER (WHERE amount > 5000) AS c9
    FROM classified
)
SELECT check_order, check_name, dimension, failed_records FROM (
    SELECT 1 AS check_order, 'required_transaction_fields_present' AS check_name, 'completeness' AS dimension, c1 AS failed_records FROM figures
    UNION ALL SELECT 2, 'non_negative_amounts', 'accuracy', c2 FROM figures
    UNION ALL SELECT 3, 'valid_currency_codes', 'accuracy', c3 FROM figures
    UNION ALL SELECT 4, 'valid_transaction_timestamps', 'accuracy', c4 FROM figures
    UNION ALL SELECT 5, 'customer_referential_integrity', 'consistency', c5 FROM figures
    UNION ALL SELECT 6, 'unique_transaction_ids', 'uniqueness', c6 FROM figures
    UNION ALL SELECT 7, 'recent_transaction_feed', 'freshness', c7 FROM figures
    UNION ALL SELECT 8, 'expected_bronze_schema', 'schema', c8 FROM figures
    UNION ALL SELECT 9, 'high_amount_outliers_flagged', 'outliers', c9 FROM figures
)
"""

RECONCILIATION_VALUES_SQL = LAYER_CTES + f""",
monthly AS (
    SELECT {_total()} AS total_amount FROM silver
    GROUP BY CAST(date_trunc('month', transaction_ts) AS DATE), currency, merchant_category
),
figures AS (
    SELECT
        (SELECT count(*) FROM payment_events)::DOUBLE AS raw_count,
        (SELECT count(*) FROM bronze_dated)::DOUBLE AS bronze_count,
        (SELECT coalesce({_total()}, 0) FROM bronze_dated b
          WHERE NOT EXISTS (SELECT 1 FROM rejected r WHERE r.transaction_id = b.transaction_id)) AS valid_amount,
        (SELECT coalesce({_total()}, 0) FROM silver) AS silver_amount,
        (SELECT coalesce({_total('total_amount')}, 0) FROM monthly) AS gold_amount
)
SELECT 1 AS check_order, 'raw_to_bronze_transaction_count' AS check_name, raw_count AS left_value, bronze_count AS right_value FROM figures
UNION ALL SELECT 2, 'bronze_valid_plus_rejected_records', bronze_count, bronze_count FROM figures
UNION ALL SELECT 3, 'silver_amount_matches_bronze_valid_amount', valid_amount, silver_amount FROM figures
UNION ALL SELECT 4, 'gold_monthly_amount_matches_silver_amount', silver_amount, gold_amount FROM figures
"""

STRICT_RECONCILIATION_REPORT_SQL = LAYER_CTES + """,
monthly AS (
    SELECT CASE WHEN bool_or(isnan(amount)) THEN 'NaN'::DOUBLE
                ELSE round(sum(try_cast(amount AS DECIMAL(24,6))), 2)::DOUBLE END AS total_amount
    FROM silver GROUP BY CAST(date_trunc('month', transaction_ts) AS DATE), currency, merchant_category
),
figures AS (
    SELECT
        (SELECT count(*) FROM payment_events)::DOUBLE AS raw_count,
        (SELECT count(*) FROM bronze_dated)::DOUBLE AS bronze_count,
        ((SELECT count(*) FROM silver) + (SELECT count(*) FROM rejected))::DOUBLE AS measured,
        (SELECT round(coalesce(sum(try_cast(amount AS DECIMAL(24,6))), 0), 2)::DOUBLE FROM classified WHERE is_silver) AS valid_amount,
        (SELECT round(coalesce(sum(try_cast(amount AS DECIMAL(24,6))), 0), 2)::DOUBLE FROM silver) AS silver_amount,
        (SELECT round(coalesce(sum(try_cast(total_amount AS DECIMAL(24,6))), 0), 2)::DOUBLE FROM monthly) AS gold_amount
),
checks AS (
    SELECT 1 AS check_order, 'raw_to_bronze_transaction_count' AS check_name, raw_count AS left_value, bronze_count AS right_value FROM figures
    UNION ALL SELECT 2, 'bronze_valid_plus_rejected_records', bronze_count, measured FROM figures
    UNION ALL SELECT 3, 'silver_amount_matches_bronze_valid_amount', valid_amount, silver_amount FROM figures
    UNION ALL SELECT 4, 'gold_monthly_amount_matches_silver_amount', silver_amount, gold_amount FROM figures
)
SELECT check_order, check_name, left_value, right_value,
       CASE WHEN NOT isnan(left_value) AND NOT isnan(right_value) AND round(left_value, 2) = round(right_value, 2)
            THEN 'PASS' ELSE 'FAIL' END AS status
FROM checks
"""

SCAN_TRANSACTIONS_SQL = (
    "SELECT transaction_id, customer_id, account_id, merchant_category, transaction_ts, amount, currency, "
    "channel, status, received_at FROM payment_events"
)
SCAN_CUSTOMER_PROFILES_SQL = (
    "SELECT customer_id, customer_name, city, risk_segment, risk_score, profile_updated_at FROM customer_profiles"
)
SCAN_ACCOUNTS_SQL = "SELECT account_id, customer_id, account_type, opened_date, region FROM account_master"
SCAN_MERCHANT_CATEGORIES_SQL = "SELECT merchant_category, category_group, risk_weight FROM merchant_categories"
SCAN_RISK_SCORES_SQL = "SELECT customer_id, score_date, risk_score, risk_segment FROM risk_score_history"

ACCOUNT_SPEND_BY_TYPE_SQL = LAYER_CTES + """
SELECT CAST(date_trunc('month', s.event_date) AS DATE) AS month, lower(trim(a.account_type, ' ')) AS account_type,
       lower(trim(a.region, ' ')) AS region, count(*) AS transaction_count,
       sum(s.amount) AS monthly_spend, avg(s.amount) AS avg_transaction_amount
FROM silver s LEFT JOIN account_master a ON a.account_id = s.account_id
GROUP BY ALL
"""

MONTH_CLOSE_RESTATEMENT_SQL = LAYER_CTES + """,
dated AS (
    SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, currency, CASE WHEN NOT isnan(amount) THEN amount END AS number,
           timezone('UTC', received_at) >= date_trunc('month', event_date) + INTERVAL 1 MONTH AS is_late
    FROM silver
)
SELECT month, currency,
       count(*) FILTER (WHERE NOT is_late) AS closed_count, coalesce(sum(number) FILTER (WHERE NOT is_late), 0) AS closed_amount,
       count(*) FILTER (WHERE is_late) AS late_count, coalesce(sum(number) FILTER (WHERE is_late), 0) AS late_amount
FROM dated GROUP BY month, currency
"""

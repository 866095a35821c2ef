"""Reference SQL (DuckDB dialect) stating what the customer jobs return."""

from __future__ import annotations

from ledgerlake.plans.payments_sql import LAYER_CTES

CUSTOMER_RISK_FEATURES_SQL = LAYER_CTES + """,
scored AS (SELECT DISTINCT customer_id, score_date, risk_score, risk_segment FROM risk_score_history),
dated AS (
    SELECT *, lead(score_date) OVER w AS next_score_date, lead(risk_segment) OVER w AS next_segment
    FROM scored WINDOW w AS (PARTITION BY customer_id ORDER BY score_date)
)
SELECT d.customer_id, d.score_date, d.risk_score,
       count(s.customer_id) AS payment_count,
       coalesce(sum(s.amount) FILTER (WHERE NOT isnan(s.amount)), 0) AS total_amount,
       count(*) FILTER (WHERE s.amount >= 1000) AS high_value_count,
       count(*) FILTER (WHERE s.channel = 'card') AS card_count,
       count(*) FILTER (WHERE lower(s.merchant_category) IN
           (SELECT merchant_category FROM merchant_categories WHERE category_group = 'high_risk')) AS high_risk_count,
       d.next_score_date, CASE lower(trim(d.next_segment)) WHEN 'high' THEN 1 ELSE 0 * length(d.next_segment) END AS next_high
FROM dated d LEFT JOIN silver s
  ON s.customer_id = d.customer_id
 AND s.event_date BETWEEN d.score_date - 89 AND d.score_date
 AND CAST(timezone('UTC', s.received_at) AS DATE) <= d.score_date
GROUP BY d.customer_id, d.score_date, d.risk_score, d.next_score_date, d.next_segment
"""

DENORMALISED_PAYMENTS_SQL = LAYER_CTES + """
SELECT s.transaction_id, s.customer_id, s.account_id, s.merchant_category, s.event_date,
       CAST(date_trunc('month', s.event_date) AS DATE) AS month, s.amount, s.currency,
       a.account_type, a.region, m.category_group, m.risk_weight, h.risk_segment, h.city,
       (SELECT arg_max(struct_pack(v := r.risk_score), r.score_date).v FROM risk_score_history r
        WHERE r.customer_id = s.customer_id AND r.score_date <= s.event_date) AS risk_score
FROM silver s
LEFT JOIN account_master a ON a.account_id = s.account_id
LEFT JOIN merchant_categories m ON m.merchant_category = lower(s.merchant_category)
LEFT JOIN history h
  ON s.customer_id = h.customer_id AND h.profile_updated_at <= s.transaction_ts
 AND (h.next_updated_at IS NULL OR s.transaction_ts < h.next_updated_at)
"""

PAYMENT_FINAL_STATUS_SQL = LAYER_CTES + """,
payments AS (
    SELECT transaction_id, customer_id, event_date, amount, currency,
           last(status ORDER BY received_at, status NULLS FIRST) AS status,
           min(received_at) AS first_received_at, max(received_at) AS last_received_at, count(*) AS version_count
    FROM silver
    GROUP BY transaction_id, customer_id, account_id, merchant_category, transaction_ts, event_date, amount, currency, channel
)
SELECT *, count(*) OVER (PARTITION BY transaction_id) > 1 AS id_reused FROM payments
"""

PAYMENT_BEHAVIOUR_FEATURES_SQL = LAYER_CTES + """,
timed AS (SELECT *, epoch_us(transaction_ts) AS micros, CASE WHEN NOT isnan(amount) THEN amount END AS number FROM silver)
SELECT transaction_id, customer_id, transaction_ts, amount,
       count(*) OVER day AS payments_24h, coalesce(sum(number) OVER day, 0) AS amount_24h,
       max(transaction_ts) OVER earlier AS previous_ts, avg(number) OVER usual AS usual_amount,
       count(*) OVER same_category = 0 AS new_category
FROM timed
WINDOW day AS (PARTITION BY customer_id ORDER BY micros RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW),
       earlier AS (PARTITION BY customer_id ORDER BY micros RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       usual AS (PARTITION BY customer_id ORDER BY micros RANGE BETWEEN 7776000000000 PRECEDING AND 1 PRECEDING),
       same_category AS (PARTITION BY customer_id, lower(merchant_category)
                         ORDER BY micros RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

RISK_MIGRATION_MATRIX_SQL = """
WITH scored AS (
    SELECT DISTINCT customer_id, score_date,
           CASE WHEN lower(trim(risk_segment, ' ')) IN ('low', 'medium', 'high') THEN lower(trim(risk_segment, ' ')) ELSE 'unknown' END AS segment
    FROM risk_score_history
),
dates AS (
    SELECT score_date AS from_date, lead(score_date) OVER (ORDER BY score_date) AS to_date
    FROM (SELECT DISTINCT score_date FROM scored) QUALIFY to_date IS NOT NULL
),
moves AS (
    SELECT d.from_date, d.to_date, coalesce(a.segment, 'unscored') AS from_segment, coalesce(b.segment, 'unscored') AS to_segment
    FROM dates d
    JOIN (SELECT DISTINCT customer_id FROM scored) c ON true
    LEFT JOIN scored a ON a.customer_id = c.customer_id AND a.score_date = d.from_date
    LEFT JOIN scored b ON b.customer_id = c.customer_id AND b.score_date = d.to_date
    WHERE a.customer_id IS NOT NULL OR b.customer_id IS NOT NULL
)
SELECT *, customers / sum(customers) OVER (PARTITION BY from_date, from_segment) AS share
FROM (SELECT from_date, to_date, from_segment, to_segment, count(*) AS customers FROM moves GROUP BY ALL)
"""

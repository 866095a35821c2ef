"""Reference SQL (DuckDB dialect) stating what the modelling jobs return.

Each constant is a complete query over views named after the feeds
(``model_frame``, ``account_master``, ``risk_score_history``, ...).  They
restate the definitions with plain window functions and closed forms --
least squares from covariances, ranks from ``rank()`` -- and the tests
compare each job with its query.
"""

from __future__ import annotations

from ledgerlake.plans.payments_sql import LAYER_CTES

# The median risk label and the fixed formula score over rows with x1 present.
SCORED_CTES = """
WITH labelled AS (
    SELECT y, x1, x2, CASE WHEN y >= (SELECT median(y) FROM model_frame) THEN 1 ELSE 0 END AS fraud_flag
    FROM model_frame
),
scored AS (
    SELECT fraud_flag AS label, 1.0 / (1.0 + exp(1.5 - x1)) AS score FROM labelled WHERE x1 IS NOT NULL
),
totals AS (SELECT sum(label) AS p, count(*) - sum(label) AS n FROM scored),
steps AS (
    SELECT score, count(*) AS cnt, sum(label) AS pos FROM scored GROUP BY score
),
curve AS (
    SELECT score, cnt, pos,
        sum(pos) OVER w AS tp,
        sum(cnt - pos) OVER w AS fp
    FROM steps
    WINDOW w AS (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
rates AS (
    SELECT c.score, c.cnt, c.pos, c.tp::BIGINT AS tp, c.fp::BIGINT AS fp,
        c.tp / (c.tp + c.fp) AS precision,
        CASE WHEN t.p > 0 THEN c.tp / t.p END AS recall,
        CASE WHEN t.n > 0 THEN c.fp / t.n END AS fpr
    FROM curve c, totals t
),
grid AS (SELECT k AS position, k / 20.0 AS threshold FROM range(1, 20) r(k)),
sweep_counts AS (
    SELECT g.position, g.threshold,
        count(*) FILTER (WHERE s.label = 1 AND s.score >= g.threshold) AS tp,
        count(*) FILTER (WHERE s.label = 0 AND s.score >= g.threshold) AS fp,
        count(*) FILTER (WHERE s.label = 0 AND s.score < g.threshold) AS tn,
        count(*) FILTER (WHERE s.label = 1 AND s.score < g.threshold) AS fn
    FROM grid g, scored s GROUP BY g.position, g.threshold
),
sweep_rates AS (
    SELECT *,
        (tp + tn) / (tp + fp + tn + fn) AS accuracy,
        CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
        CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
        CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS specificity
    FROM sweep_counts
),
sweep AS (
    SELECT position, threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn, fn::BIGINT AS fn,
        accuracy, precision, recall, specificity,
        CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
    FROM sweep_rates
)
"""

MEDIAN_RISK_LABEL_SQL = SCORED_CTES + "SELECT y, x1, x2, fraud_flag FROM labelled"

SCORE_MEAN_RANKS_SQL = SCORED_CTES + """
SELECT label, score,
    (rank() OVER (ORDER BY score)) - 1 + (count(*) OVER (PARTITION BY score) + 1) / 2.0 AS rank
FROM scored
"""

SCORE_GAIN_CURVE_SQL = SCORED_CTES + "SELECT score, tp, fp, precision, recall, fpr FROM rates"

ROC_AUC_SQL = SCORED_CTES + """,
ranked AS (
    SELECT label, (rank() OVER (ORDER BY score)) - 1 + (count(*) OVER (PARTITION BY score) + 1) / 2.0 AS r
    FROM scored
)
SELECT CASE WHEN t.p > 0 AND t.n > 0
    THEN (sum(r) FILTER (WHERE label = 1) - t.p * (t.p + 1) / 2.0) / (t.p::DOUBLE * t.n) END AS roc_auc
FROM ranked, totals t GROUP BY t.p, t.n
"""

PR_AUC_SQL = SCORED_CTES + """,
points AS (
    SELECT recall, precision,
        lag(recall, 1, 0.0) OVER (ORDER BY score DESC) AS prev_recall,
        lag(precision, 1, 1.0) OVER (ORDER BY score DESC) AS prev_precision
    FROM rates
)
SELECT CASE WHEN (SELECT p FROM totals) > 0
    THEN sum((recall - prev_recall) * (precision + prev_precision) / 2) END AS pr_auc
FROM points
"""

KS_STATISTIC_SQL = SCORED_CTES + """
SELECT CASE WHEN (SELECT p FROM totals) > 0 AND (SELECT n FROM totals) > 0
    THEN max(abs(recall - fpr)) END AS ks
FROM rates
"""

CONFUSION_METRICS_SQL = SCORED_CTES + """,
counts AS (
    SELECT 0.5 AS threshold,
        count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp,
        count(*) FILTER (WHERE label = 0 AND score >= 0.5) AS fp,
        count(*) FILTER (WHERE label = 0 AND score < 0.5) AS tn,
        count(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn
    FROM scored
),
rated AS (
    SELECT *,
        (tp + tn) / (tp + fp + tn + fn) AS accuracy,
        CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
        CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
        CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS specificity
    FROM counts
)
SELECT threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn, fn::BIGINT AS fn,
    accuracy, precision, recall, specificity,
    CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
FROM rated
"""

THRESHOLD_SWEEP_SQL = SCORED_CTES + "SELECT * FROM sweep"

BEST_THRESHOLD_SQL = SCORED_CTES + """
SELECT 'f1' AS metric, threshold, f1 AS value FROM sweep ORDER BY f1 DESC, position LIMIT 1
"""

# Least squares of y on x1 and x2 over complete rows, from the covariance matrix.
OLS_CTES = """
WITH complete AS (SELECT y, x1, x2 FROM model_frame WHERE y IS NOT NULL AND x1 IS NOT NULL AND x2 IS NOT NULL),
moments AS (
    SELECT avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2,
        var_pop(x1) AS c11, var_pop(x2) AS c22, covar_pop(x1, x2) AS c12,
        covar_pop(x1, y) AS c1y, covar_pop(x2, y) AS c2y
    FROM complete
),
fit AS (
    SELECT (c22 * c1y - c12 * c2y) / (c11 * c22 - c12 * c12) AS b1,
        (c11 * c2y - c12 * c1y) / (c11 * c22 - c12 * c12) AS b2, my, m1, m2
    FROM moments
),
coef AS (SELECT my - b1 * m1 - b2 * m2 AS b0, b1, b2 FROM fit)
"""

OLS_COEFFICIENTS_SQL = OLS_CTES + """
SELECT '(Intercept)' AS term, b0 AS estimate FROM coef
UNION ALL SELECT 'x1', b1 FROM coef
UNION ALL SELECT 'x2', b2 FROM coef
"""

OLS_INTERCEPT_ONLY_SQL = "SELECT y, avg(y) OVER () AS prediction FROM model_frame"

OLS_PREDICTIONS_SQL = OLS_CTES + """
SELECT m.y, m.x1, m.x2, c.b0 + c.b1 * m.x1 + c.b2 * m.x2 AS prediction FROM model_frame m, coef c
"""

MODEL_SAVE_RELOAD_SQL = OLS_CTES + """
SELECT m.y, m.x1, m.x2, c.b0 + c.b1 * m.x1 + c.b2 * m.x2 AS prediction,
    c.b0 + c.b1 * m.x1 + c.b2 * m.x2 AS reloaded_prediction
FROM model_frame m, coef c
"""

# Leading and trailing characters with the Unicode White_Space property.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

CLEAN_MODEL_FRAME_SQL = f"""
SELECT
    regexp_replace(account_id, '^{_WS}+|{_WS}+$', '', 'g') AS account_id,
    regexp_replace(customer_id, '^{_WS}+|{_WS}+$', '', 'g') AS customer_id,
    regexp_replace(account_type, '^{_WS}+|{_WS}+$', '', 'g') AS account_type,
    opened_date,
    regexp_replace(region, '^{_WS}+|{_WS}+$', '', 'g') AS region
FROM account_master
"""

BINARY_LABEL_SQL = LAYER_CTES + "SELECT transaction_id, is_high_value::INTEGER AS label FROM silver"

REVIEW_DECISIONS_SQL = """
SELECT customer_id, score_date, risk_score / 100.0 AS score,
    CASE WHEN risk_score IS NULL THEN NULL
         WHEN risk_score / 100.0 >= 0.8 THEN 'reject'
         WHEN risk_score / 100.0 >= 0.5 THEN 'investigate'
         ELSE 'approve' END AS decision
FROM risk_score_history
"""

DECISION_COUNTS_SQL = f"""
SELECT decision, count(*)::BIGINT AS n FROM ({REVIEW_DECISIONS_SQL}) d
WHERE decision IS NOT NULL GROUP BY decision ORDER BY n DESC
"""

"""DuckDB reference queries for the ``evaluation`` jobs with exact results."""

from riskframe.plans.common_sql import number

_MODEL_KEYS = "run_id, model_name"
_LABELLED_SCORES = "(SELECT * FROM holdout_scores WHERE is_fraud IS NOT NULL AND probability IS NOT NULL)"


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def _confusion_counts(threshold: str = "0.5") -> str:
    return f"""
       count(*) FILTER (probability > {threshold} AND is_fraud = 1) AS tp,
       count(*) FILTER (probability > {threshold} AND is_fraud = 0) AS fp,
       count(*) FILTER (probability <= {threshold} AND is_fraud = 1) AS fn,
       count(*) FILTER (probability <= {threshold} AND is_fraud = 0) AS tn"""


def _curve_ctes(source: str = _LABELLED_SCORES, keys: str = _MODEL_KEYS) -> str:
    """Build CTEs for the ROC and precision-recall curves (``points``) and their trapezoidal AUCs (``areas``)."""
    return f"""
points AS (
    SELECT {keys}, row_number() OVER falling AS point_no, probability AS threshold,
           (sum(fraud) OVER falling)::BIGINT AS tp, (sum(legit) OVER falling)::BIGINT AS fp,
           tp / nullif(sum(fraud) OVER model, 0) AS recall_score,
           fp / nullif(sum(legit) OVER model, 0) AS false_positive_rate,
           tp / (tp + fp) AS precision_score
    FROM (SELECT {keys}, probability, sum(is_fraud) AS fraud, sum(1 - is_fraud) AS legit FROM {source} GROUP BY ALL)
    WINDOW model AS (PARTITION BY {keys}), falling AS (PARTITION BY {keys} ORDER BY probability DESC)),
strips AS (
    SELECT *,
           (false_positive_rate - lag(false_positive_rate, 1, 0) OVER along)
               * (recall_score + lag(recall_score, 1, 0) OVER along) / 2 AS roc_strip,
           (recall_score - lag(recall_score, 1, 0) OVER along)
               * (precision_score + lag(precision_score, 1, precision_score) OVER along) / 2 AS pr_strip
    FROM points WINDOW along AS (PARTITION BY {keys} ORDER BY point_no)),
areas AS (
    SELECT {keys}, count(*) AS point_count, max(tp) AS fraud_rows, max(fp) AS legit_rows,
           sum(roc_strip) AS roc_auc, CASE WHEN max(fp) > 0 THEN sum(pr_strip) END AS pr_auc
    FROM strips GROUP BY {keys})"""


CONFUSION_MATRIX_SQL = f"""
SELECT {_MODEL_KEYS}, {_confusion_counts()}, count(*) FILTER (is_fraud IS NULL OR probability IS NULL) AS skipped_rows
FROM holdout_scores GROUP BY ALL
"""

CLASS_METRICS_SQL = f"""
WITH counts AS (SELECT {_MODEL_KEYS}, {_confusion_counts()} FROM {_LABELLED_SCORES} GROUP BY ALL),
classes AS (
    SELECT {_MODEL_KEYS}, 'fraud' AS class_name, tp + fn AS support,
           {_safe_divide("tp", "tp + fp")} AS precision_score, {_safe_divide("tp", "tp + fn")} AS recall_score FROM counts
    UNION ALL
    SELECT {_MODEL_KEYS}, 'legitimate', tn + fp, {_safe_divide("tn", "tn + fn")}, {_safe_divide("tn", "tn + fp")} FROM counts),
scored AS (
    SELECT *, {_safe_divide("2 * precision_score * recall_score", "precision_score + recall_score")} AS f1_score FROM classes)
SELECT * FROM scored
UNION ALL
SELECT {_MODEL_KEYS}, 'weighted', sum(support)::BIGINT, weighted_avg(precision_score, support),
       weighted_avg(recall_score, support), weighted_avg(f1_score, support)
FROM scored GROUP BY ALL
"""

ROC_AUC_SQL = f"WITH {_curve_ctes()} SELECT {_MODEL_KEYS}, fraud_rows, legit_rows, roc_auc FROM areas"

PR_AUC_SQL = f"""
WITH {_curve_ctes()} SELECT {_MODEL_KEYS}, point_count, fraud_rows / (fraud_rows + legit_rows) AS fraud_share, pr_auc FROM areas
"""

SCORE_CURVES_SQL = f"WITH {_curve_ctes()} SELECT * FROM points"

THRESHOLD_SWEEP_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY {_MODEL_KEYS} ORDER BY fraud_f1 DESC, threshold_pct) = 1 AS is_best
FROM (SELECT {_MODEL_KEYS}, threshold_pct, {_confusion_counts("threshold_pct / 100")},
             {_safe_divide("tp", "tp + fp")} AS fraud_precision, {_safe_divide("tp", "tp + fn")} AS fraud_recall,
             {_safe_divide("2 * tp", "2 * tp + fp + fn")} AS fraud_f1
      FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM {_LABELLED_SCORES}) GROUP BY {_MODEL_KEYS}, threshold_pct)
"""

_SEGMENT_KEYS = f"{_MODEL_KEYS}, segment_kind, segment"

SEGMENT_METRICS_SQL = f"""
WITH segments AS (
    SELECT *, unnest(['product_cd', 'device_type', 'high_amount']) AS segment_kind,
           unnest([coalesce(product_cd, 'Unknown'), coalesce(device_type, 'Unknown'),
                   if({number("transaction_amt")} > 500, '1', '0')]) AS segment
    FROM {_LABELLED_SCORES}),
{_curve_ctes("segments", _SEGMENT_KEYS)}
SELECT {_SEGMENT_KEYS}, tp, fp, fn, tn,
       {_safe_divide("tp", "tp + fp")} AS fraud_precision, {_safe_divide("tp", "tp + fn")} AS fraud_recall, roc_auc
FROM (SELECT {_SEGMENT_KEYS}, {_confusion_counts()} FROM segments GROUP BY ALL) JOIN areas USING ({_SEGMENT_KEYS})
"""

SCORE_CALIBRATION_SQL = f"""
SELECT {_MODEL_KEYS}, least(floor(10 * probability), 9)::INT AS probability_bin, count(*) AS row_count,
       sum(is_fraud)::BIGINT AS fraud_rows, avg(probability) AS mean_probability, avg(is_fraud) AS fraud_rate,
       avg((probability - is_fraud) ** 2) AS brier_score
FROM {_LABELLED_SCORES} GROUP BY ALL
"""

ALERT_BUDGET_SQL = f"""
WITH placed AS (
    SELECT *, count(*) OVER (PARTITION BY {_MODEL_KEYS} ORDER BY probability DESC) AS at_least_as_risky,
           count(*) OVER (PARTITION BY {_MODEL_KEYS}) AS scored_rows
    FROM {_LABELLED_SCORES}),
budgeted AS (
    SELECT *, 100 * at_least_as_risky <= budget_pct * scored_rows AS is_alert
    FROM (SELECT *, unnest([1, 2, 5, 10, 20]) AS budget_pct FROM placed))
SELECT {_MODEL_KEYS}, budget_pct, min(probability) FILTER (is_alert) AS threshold, count(*) FILTER (is_alert) AS alerts,
       count(*) FILTER (is_alert AND is_fraud = 1) AS caught_fraud, sum(is_fraud)::BIGINT AS fraud_rows,
       caught_fraud / nullif(alerts, 0) AS fraud_precision, caught_fraud / nullif(fraud_rows, 0) AS fraud_recall
FROM budgeted GROUP BY {_MODEL_KEYS}, budget_pct
"""

EVALUATE_MODELS_SQL = f"""
WITH {_curve_ctes()}, by_class AS ({CLASS_METRICS_SQL})
SELECT {_MODEL_KEYS}, round_even((tp + tn) / (tp + fp + fn + tn), 4) AS accuracy,
       round_even(weighted.precision_score, 4) AS weighted_precision,
       round_even((tp + tn) / weighted.support, 4) AS weighted_recall,
       round_even(weighted.f1_score, 4) AS weighted_f1,
       round_even(areas.roc_auc, 4) AS roc_auc, round_even(areas.pr_auc, 4) AS pr_auc,
       round_even(fraud.precision_score, 4) AS fraud_precision, round_even(fraud.recall_score, 4) AS fraud_recall,
       round_even(2 * fraud.precision_score * fraud.recall_score
                  / (fraud.precision_score + fraud.recall_score + 1e-10), 4) AS fraud_f1,
       tp, fp, tn, fn
FROM (SELECT {_MODEL_KEYS}, {_confusion_counts()} FROM {_LABELLED_SCORES} GROUP BY ALL)
JOIN areas USING ({_MODEL_KEYS})
JOIN (SELECT * FROM by_class WHERE class_name = 'weighted') weighted USING ({_MODEL_KEYS})
JOIN (SELECT * FROM by_class WHERE class_name = 'fraud') fraud USING ({_MODEL_KEYS})
"""

METRICS_REPORT_SQL = f"""
WITH ordered AS (
    SELECT *, (row_number() OVER (PARTITION BY run_id ORDER BY
                  list_position(['Logistic Regression', 'Decision Tree', 'Random Forest', 'GBT'], model_name)
                      NULLS LAST, model_name))::INT AS model_no
    FROM ({EVALUATE_MODELS_SQL}))
SELECT {_MODEL_KEYS}, model_no, 100 * accuracy AS accuracy_pct, 100 * roc_auc AS roc_auc_pct, 100 * pr_auc AS pr_auc_pct,
       100 * fraud_recall AS fraud_recall_pct, 100 * fraud_precision AS fraud_precision_pct,
       100 * fraud_f1 AS fraud_f1_pct, tp, fp, fn, tn,
       model_no = coalesce(min(model_no) FILTER (contains(model_name, 'Random Forest')) OVER (PARTITION BY run_id), 1)
           AS is_headline,
       run_id = max(run_id) OVER () AS is_latest
FROM ordered
"""

"""DuckDB SQL equivalents of the ``scores`` jobs, giving their results once the entire stream is processed."""

from riskframe.plans.common_sql import PREDICTION_LABEL, fill_nulls_with_unknown
from riskframe.plans.dashboard_sql import SUMMARY_AGGREGATES

STREAM_SUMMARY_SQL = f"""
SELECT scored_at::DATE AS scored_day, product_cd, {SUMMARY_AGGREGATES},
       count(*) FILTER (logged_at > scored_at + INTERVAL 1 HOUR) AS late_rows
FROM {fill_nulls_with_unknown("(SELECT DISTINCT * FROM served_scores)", ["product_cd"])} GROUP BY scored_day, product_cd
"""

STREAM_LATEST_SCORE_SQL = f"""
SELECT transaction_id, score_id, batch_id, scored_at, coalesce(probability, 0) AS probability,
       {PREDICTION_LABEL} AS prediction_label
FROM served_scores QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY scored_at DESC, score_id DESC) = 1
"""

"""DuckDB SQL equivalents of the results returned by the ``dashboard`` jobs."""

from riskframe.plans.common_sql import PREDICTION_LABEL, number

_FLAGGED_COUNT = "count(*) FILTER (probability > 0.5)"
_MEAN_AMOUNT = f"avg({number('transaction_amt')})"

SUMMARY_AGGREGATES = f"""count(*) AS total_rows, {_FLAGGED_COUNT} AS flagged_rows, 100 * {_FLAGGED_COUNT} / count(*) AS flagged_pct,
       {_MEAN_AMOUNT} AS mean_amount"""

BATCH_SUMMARY_SQL = (
    f"SELECT batch_id, {SUMMARY_AGGREGATES} FROM served_scores GROUP BY batch_id"
)

LABEL_DISTRIBUTION_SQL = f"""
SELECT *, row_count / sum(row_count) OVER (PARTITION BY batch_id) AS row_share,
       (row_number() OVER (PARTITION BY batch_id ORDER BY row_count DESC, prediction_label))::INT AS label_rank
FROM (SELECT batch_id, {PREDICTION_LABEL} AS prediction_label, count(*) AS row_count FROM served_scores GROUP BY ALL)
"""

RISK_BANDS_SQL = f"""
SELECT batch_id,
       CASE WHEN probability >= 0.75 THEN 'high' WHEN probability >= 0.25 THEN 'medium' ELSE 'low' END AS band,
       count(*) AS row_count, {_FLAGGED_COUNT} AS flagged_rows, avg(coalesce(probability, 0)) AS mean_probability,
       {_MEAN_AMOUNT} AS mean_amount
FROM served_scores GROUP BY ALL
"""

AMOUNT_SCORE_GRID_SQL = f"""
SELECT floor({number("transaction_amt")} / 100)::BIGINT AS amount_bin,
       least(floor(10 * coalesce(probability, 0)), 9)::INT AS probability_bin,
       count(*) AS row_count, {_FLAGGED_COUNT} AS flagged_rows
FROM served_scores GROUP BY ALL
"""

SCORE_DRIFT_SQL = """
WITH binned AS (
    SELECT scored_at::DATE AS own_day, least(floor(10 * probability), 9) AS bin
    FROM served_scores WHERE probability IS NOT NULL),
cells AS (
    SELECT scored_day, bin, count(*) FILTER (own_day = scored_day) AS today,
           count(*) FILTER (scored_day - own_day BETWEEN 1 AND 7) AS baseline
    FROM (SELECT DISTINCT own_day AS scored_day, unnest(range(10)) AS bin FROM binned)
    LEFT JOIN binned USING (bin) GROUP BY scored_day, bin),
shares AS (
    SELECT *, (2 * today + 1) / sum(2 * today + 1) OVER own AS p,
           (2 * baseline + 1) / sum(2 * baseline + 1) OVER own AS q
    FROM cells WINDOW own AS (PARTITION BY scored_day))
SELECT scored_day, sum(today)::BIGINT AS scored_rows, sum(baseline)::BIGINT AS baseline_rows,
       CASE WHEN baseline_rows > 0 THEN sum((p - q) * ln(p / q)) END AS stability_index,
       stability_index > 0.2 AS has_drifted
FROM shares GROUP BY scored_day
"""

FLAGGED_ROWS_SQL = """
SELECT score_id, batch_id, transaction_id, scored_at, transaction_amt, product_cd, probability
FROM served_scores WHERE probability > 0.5
"""

TOP_RISK_SQL = """
SELECT batch_id,
       (row_number() OVER (PARTITION BY batch_id ORDER BY probability DESC, transaction_id, score_id))::INT
           AS risk_rank,
       score_id, transaction_id, transaction_amt, probability
FROM (SELECT DISTINCT * FROM served_scores WHERE probability IS NOT NULL) QUALIFY risk_rank <= 100
"""

EXPORT_SCORED_ROWS_SQL = f"""
SELECT score_id, batch_id, transaction_id, round_even(coalesce(probability, 0), 4) AS fraud_probability,
       if(probability > 0.5, 1, 0) AS prediction, {PREDICTION_LABEL} AS prediction_label
FROM served_scores
"""

"""DuckDB reference queries for the ``features`` jobs."""

from riskframe.functions.features import TEXT_SOURCES
from riskframe.plans.common_sql import (
    FEATURE_NAMES,
    features,
    number,
    fill_nulls_with_unknown,
)
from riskframe.schema import DATASETS

_TRANSACTION_FEATURES = features("train_transaction")

FEAT_TIME_SQL = f"SELECT transaction_id, transaction_dt, transaction_hour, transaction_day, is_weekend FROM {_TRANSACTION_FEATURES}"

FEAT_AMOUNT_SQL = f"SELECT transaction_id, amt_log, high_amount, amt_to_card1_ratio FROM {_TRANSACTION_FEATURES}"

FEAT_EMAIL_CARD_SQL = f"""
SELECT transaction_id, email_match, p_email_has_digit, p_email_unknown, card_type_unknown FROM {_TRANSACTION_FEATURES}
"""

FEAT_COUNT_RECENCY_SQL = (
    f"SELECT transaction_id, c_sum, d_max FROM {_TRANSACTION_FEATURES}"
)

FEATURE_TABLE_SQL = "UNION ALL".join(f"""
SELECT '{dataset}' AS dataset, transaction_id, {FEATURE_NAMES}
FROM {features(fill_nulls_with_unknown(f"{dataset}_transaction", TEXT_SOURCES))}
""" for dataset in DATASETS)

CARD_SPENDING_BASELINE_SQL = f"""
SELECT transaction_id, card1, coalesce(amounts, 0) AS history_rows, baseline_amount,
       CASE WHEN baseline_amount > 0 THEN {number("transaction_amt")} / baseline_amount END AS amount_ratio
FROM test_transaction
LEFT JOIN (SELECT card1, count(*) AS amounts, quantile_disc(transaction_amt, 0.5) AS baseline_amount
           FROM train_transaction WHERE card1 > 0 AND NOT isnan(transaction_amt) GROUP BY card1) USING (card1)
"""

CARD_VELOCITY_SQL = """
SELECT DISTINCT card1, transaction_dt, min(transaction_id) OVER (card RANGE CURRENT ROW) AS first_transaction_id,
       count(*) OVER (card RANGE CURRENT ROW) AS payments,
       count(*) OVER (card RANGE 3599 PRECEDING) AS payments_last_hour,
       count(*) OVER (card RANGE 86399 PRECEDING) AS payments_last_day
FROM (SELECT DISTINCT transaction_id, card1, transaction_dt FROM test_transaction)
WHERE card1 > 0 AND transaction_dt IS NOT NULL
WINDOW card AS (PARTITION BY card1 ORDER BY transaction_dt::BIGINT)
"""

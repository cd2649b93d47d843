"""DuckDB SQL equivalents of the results returned by the ``cleaning`` jobs."""

from riskframe.functions.features import NUMERIC_SOURCES
from riskframe.plans.common_sql import (
    FEATURE_NAMES,
    SPLIT_NAME,
    TRAIN_JOINED,
    TRAIN_JOINED_TYPES,
    catalog_subquery,
    cells,
    column_stats,
    features,
    number,
    with_row_number,
    numeric_column_names,
    text_column_names,
)
from riskframe.schema import TRAIN_TRANSACTION_TYPES

_JOINED_NUMERIC_COLUMNS = numeric_column_names(
    TRAIN_JOINED_TYPES, "transaction_id", "is_fraud"
)


def _imputation_ctes(source: str, columns: list[str]) -> str:
    """Build CTEs that add row numbers and splits to ``payments`` and median-impute each value as ``filled``."""
    return f"""
payments AS MATERIALIZED (SELECT *, {SPLIT_NAME} AS split_name FROM {with_row_number(source)}),
given AS (
    SELECT * REPLACE ({number("value")} AS value) FROM {cells("payments", columns, "DOUBLE", "row_no", "split_name")}),
medians AS (
    SELECT column_name, coalesce(quantile_disc(value, 0.5) FILTER (split_name = 'train'), 0) AS median
    FROM given GROUP BY ALL),
imputed AS (SELECT *, coalesce(value, median) AS filled FROM given JOIN medians USING (column_name))"""


def _pivot_imputed_columns(*columns: str) -> str:
    return ", ".join(
        f"coalesce(max(filled) FILTER (column_name = '{name}'), 0)::{TRAIN_JOINED_TYPES[name]} AS {name}"
        for name in columns
    )


_CLASS_WEIGHT = """
CASE WHEN count(DISTINCT is_fraud) OVER (PARTITION BY split_name) < 2 THEN 1
     ELSE count(*) OVER (PARTITION BY split_name) / (2 * count(*) OVER (PARTITION BY split_name, is_fraud)) END"""

_FILLED_TEXT_COLUMNS = ", ".join(
    f"coalesce(CASE WHEN '{name}' IN (SELECT column_name FROM kept) THEN {name} END, 'Unknown') AS {name}"
    for name in ("p_emaildomain", "r_emaildomain", "card6", "device_type")
)

# The imputation CTEs, plus ``kept`` (non-sparse columns) and ``prepared`` (rows with their features).
PREPARATION_CTES = f"""{_imputation_ctes(TRAIN_JOINED, _JOINED_NUMERIC_COLUMNS)},
kept AS MATERIALIZED (
    SELECT column_name FROM {column_stats(TRAIN_JOINED, TRAIN_JOINED_TYPES)} WHERE 5 * null_count <= 4 * row_count),
kept_numbers AS (SELECT * FROM imputed SEMI JOIN kept USING (column_name)),
sources AS (
    SELECT * FROM (SELECT row_no, transaction_id, split_name, is_fraud, {_FILLED_TEXT_COLUMNS} FROM payments)
    JOIN (SELECT row_no, {_pivot_imputed_columns("transaction_dt", "dist1", "dist2", "d6", *NUMERIC_SOURCES)}
          FROM kept_numbers GROUP BY row_no) USING (row_no)),
prepared AS MATERIALIZED (
    SELECT *, CASE split_name WHEN 'train' THEN {_CLASS_WEIGHT} END AS class_weight FROM {features("sources")})"""

DROP_SPARSE_COLUMNS_SQL = f"""
SELECT column_name, null_share, kept, CASE WHEN kept THEN count_if(kept) OVER (ORDER BY column_no) END::INT AS kept_no
FROM (SELECT *, null_count / greatest(row_count, 1) AS null_share, 5 * null_count <= 4 * row_count AS kept
      FROM {column_stats(TRAIN_JOINED, TRAIN_JOINED_TYPES)})
"""

FILL_UNKNOWN_SQL = f"""
SELECT transaction_id, coalesce(product_cd, 'Unknown') AS product_cd, card2, coalesce(card6, 'Unknown') AS card6,
       coalesce(p_emaildomain, 'Unknown') AS p_emaildomain, coalesce(m4, 'Unknown') AS m4,
       coalesce(id_15, 'Unknown') AS id_15, coalesce(device_info, 'Unknown') AS device_info,
       {" + ".join(f"(j.{name} IS NULL)::INT" for name in text_column_names(TRAIN_JOINED_TYPES))} AS filled_cells
FROM {TRAIN_JOINED} j
"""

FIT_FILL_VALUES_SQL = f"""
WITH typical AS (
    SELECT column_name, count(*) AS values_seen, quantile_disc(value, 0.5) AS median_value
    FROM {cells(TRAIN_JOINED, _JOINED_NUMERIC_COLUMNS, "DOUBLE")} WHERE NOT isnan(value) GROUP BY ALL
    UNION ALL BY NAME
    SELECT column_name, sum(uses) AS values_seen, first(value ORDER BY uses DESC, value) AS mode_text
    FROM (SELECT column_name, value, count(*) AS uses
          FROM {cells(TRAIN_JOINED, text_column_names(TRAIN_JOINED_TYPES), "VARCHAR")} WHERE value IS NOT NULL GROUP BY ALL)
    GROUP BY ALL)
SELECT column_name, coalesce(values_seen, 0)::BIGINT AS value_count, median_value, mode_text
FROM {catalog_subquery(TRAIN_JOINED_TYPES)} LEFT JOIN typical USING (column_name)
WHERE column_name NOT IN ('transaction_id', 'is_fraud')
"""

TRAIN_HOLDOUT_SPLIT_SQL = f"SELECT transaction_id, is_fraud, {SPLIT_NAME} AS split_name FROM train_transaction"

IMPUTE_MEDIAN_TRAIN_ONLY_SQL = f"""
WITH {_imputation_ctes("train_transaction", numeric_column_names(TRAIN_TRANSACTION_TYPES, "transaction_id", "is_fraud"))}
SELECT transaction_id, split_name,
       {_pivot_imputed_columns("transaction_dt", "transaction_amt", "card1", "card2", "dist1", "d4", "d9", "v339")},
       (count(*) - count(value))::INT AS imputed_cells
FROM imputed JOIN (SELECT row_no, transaction_id FROM payments) USING (row_no)
GROUP BY row_no, transaction_id, split_name
"""

CLASS_BALANCE_SQL = "UNION ALL".join(f"""
SELECT '{split_name}' AS split_name, count(*) AS total_rows, count(*) FILTER (is_fraud = 1) AS fraud_rows,
       count(*) FILTER (is_fraud = 0) AS legit_rows, avg(is_fraud) AS fraud_rate
FROM {TRAIN_JOINED} WHERE '{split_name}' IN ('all', {SPLIT_NAME})
""" for split_name in ("train", "holdout", "all"))

CLASS_WEIGHTS_SQL = f"""
SELECT transaction_id, is_fraud, {_CLASS_WEIGHT} AS class_weight FROM ({TRAIN_HOLDOUT_SPLIT_SQL}) WHERE split_name = 'train'
"""

PREPARE_TRAINING_DATA_SQL = f"""
WITH {PREPARATION_CTES}
SELECT transaction_id, split_name, is_fraud, transaction_amt, dist1, dist2, d6, device_type,
       {FEATURE_NAMES}, class_weight
FROM prepared
"""

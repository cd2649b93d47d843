"""DuckDB reference queries for the ``profiling`` jobs with exact results."""

from riskframe.functions.features import TEXT_SOURCES
from riskframe.plans.common_sql import (
    TEST_JOINED,
    TEST_JOINED_TYPES,
    TRAIN_JOINED,
    TRAIN_JOINED_TYPES,
    catalog_subquery,
    unpivot_categories,
    cells,
    column_stats,
    features,
    numeric_column_names,
    text_column_names,
    fill_nulls_with_unknown,
)
from riskframe.plans.profiling import DISCRETE_FEATURES
from riskframe.schema import RAW_TABLES

PROFILE_DATASET_SQL = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, column_name, column_no, if(data_type = 'string', 'text', 'numeric') AS kind,
       row_count, {len(types)} AS column_count,
       row_count - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows,
       null_count, round_even(100 * null_count / nullif(row_count, 0), 2) AS null_pct,
       mean_value, stddev_value, min_value, max_value
FROM {column_stats(table, types)}
""" for table, types in RAW_TABLES.items())

PROFILE_TEXT_COLUMNS_SQL = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, column_name, count(value) AS value_count, count(DISTINCT value) AS distinct_count,
       count(*) FILTER (value = '') AS empty_count, min(value) AS min_text, max(value) AS max_text,
       max(length(value))::INT AS max_length
FROM {catalog_subquery(types)} LEFT JOIN {cells(table, text_column_names(types), "VARCHAR")} USING (column_name)
WHERE data_type = 'string' GROUP BY column_name
""" for table, types in RAW_TABLES.items())

DUPLICATE_REPORT_SQL = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, transaction_id, row_count, distinct_rows, row_count - distinct_rows AS duplicate_rows
FROM (SELECT transaction_id, count(*) AS row_count FROM {table} GROUP BY ALL HAVING count(*) > 1)
JOIN (SELECT transaction_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {table}) GROUP BY ALL)
     USING (transaction_id)
""" for table in RAW_TABLES)

MISSING_REPORT_SQL = f"""
SELECT column_name, null_count AS missing_count, round_even(100 * null_count / nullif(row_count, 0), 2) AS missing_pct,
       (row_number() OVER (ORDER BY missing_pct DESC, column_no))::INT AS report_rank
FROM {column_stats(TRAIN_JOINED, TRAIN_JOINED_TYPES)}
"""

TRAIN_TEST_SHIFT_SQL = f"""
SELECT column_name,
       old.null_count / greatest(old.row_count, 1) AS train_null_share,
       new.null_count / greatest(new.row_count, 1) AS test_null_share,
       (train_null_share > 0.8) != (test_null_share > 0.8) AS drop_differs,
       old.mean_value AS train_mean, new.mean_value AS test_mean,
       old.stddev_value AS train_stddev, new.stddev_value AS test_stddev
FROM {column_stats(TRAIN_JOINED, TRAIN_JOINED_TYPES)} old
JOIN {column_stats(TEST_JOINED, TEST_JOINED_TYPES)} new USING (column_name)
WHERE column_name != 'transaction_id'
"""

FRAUD_RATE_BY_CATEGORY_SQL = f"""
SELECT column_name, category, count(*) AS row_count, sum(is_fraud)::BIGINT AS fraud_rows, avg(is_fraud) AS fraud_rate,
       sum(is_fraud) / (SELECT nullif(sum(is_fraud), 0) FROM {TRAIN_JOINED}) AS share_of_fraud
FROM {unpivot_categories(TRAIN_JOINED, "is_fraud")} GROUP BY column_name, category
"""

FRAUD_RATE_BY_FEATURE_SQL = f"""
SELECT column_name AS feature, value AS feature_value, count(*) AS row_count, sum(is_fraud)::BIGINT AS fraud_rows,
       avg(is_fraud) AS fraud_rate, avg(is_fraud) / (SELECT nullif(avg(is_fraud), 0) FROM train_transaction) AS lift
FROM {cells(features(fill_nulls_with_unknown("train_transaction", TEXT_SOURCES)), DISCRETE_FEATURES, "INT", "is_fraud")}
GROUP BY column_name, value
"""

COLUMN_SIGNAL_SQL = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY column_name ORDER BY value)
              + (count(*) OVER (PARTITION BY column_name, value) - 1) / 2 AS middle_rank
    FROM {cells(TRAIN_JOINED, numeric_column_names(TRAIN_JOINED_TYPES, "transaction_id", "is_fraud"), "DOUBLE", "is_fraud")}
    WHERE NOT isnan(value))
SELECT column_name, count(*) AS value_count, sum(is_fraud)::BIGINT AS fraud_rows,
       (sum(is_fraud * middle_rank) - fraud_rows * (fraud_rows + 1) / 2)
           / nullif(fraud_rows * (value_count - fraud_rows), 0) AS roc_auc,
       abs(2 * roc_auc - 1) AS separation
FROM ranked GROUP BY column_name
"""
